import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from jobscope.llm.language import identify_languages, learn_languages
from jobscope.llm.pieces import decode_pieces, default_model, encode_pieces


def test_held_out_languages(documents):
    held_out = F.col("doc_id") % 5 == 0
    model = learn_languages(documents.where(~held_out))
    assert model.languages == ["de", "en", "es", "fr"]
    found = identify_languages(documents.where(held_out), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    assert found["score"].between(0, 1).all()


def test_odd_texts_get_a_language(odd_docs, no_docs, documents):
    model = learn_languages(documents)
    found = {r["doc_id"]: r for r in identify_languages(odd_docs.withColumn("Score", F.lit("clash")), model).collect()}
    for i in (0, 1, 2, 5, 10):
        assert (found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0)
    assert "und" not in {found[i]["lang_pred"] for i in (3, 6, 8, 9)}
    nothing = learn_languages(no_docs)
    assert {r["lang_pred"] for r in identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert identify_languages(no_docs, model).count() == 0


def test_pieces_equal_the_library_and_decode(odd_docs, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rows = documents.select("doc_id", "text").limit(300).union(odd_docs.select("doc_id", "text"))
    rows = rows.select("text", encode_pieces("text").alias("ids")).withColumn("back", decode_pieces("ids")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for row in rows:
        assert row["ids"] == (None if row["text"] is None else library.encode(row["text"]))
        assert row["back"] == row["text"]
