"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with frozen
counts. A text costs so many bits under each tree; the cheapest language wins.
What a context has not seen escapes to the next shorter context, see
``contexts``. The trees learn from a bounded number of labelled rows per
language, and scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrowtext import in_slices, spaced_words, text_bytes
from jobscope.llm.contexts import END, ContextAutomaton, compile_contexts, gram_counts, summed
from jobscope.llm.quality import spare_name

UNKNOWN = "und"
ORDER = 4
#: A context is kept if it makes up this share of a language's bytes.
LEAST_SHARE = 1e-5


#: The row counts of languages are sent to every executor up to this number of labels.
MOST_LANGUAGES = 10_000


@dataclass
class LanguageModel:
    languages: list[str]
    automaton: ContextAutomaton | None


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return spaced_words(*text_bytes(pc.utf8_lower(column.cast(pa.large_string()))), END)


def _counts(batches):
    """(lang, text) batches to (lang, gram, n): windows of bytes and their counts."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(languages.indices, code))
            grams, n = gram_counts(_bytes_of(texts)[0], ORDER)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"],
            )


def learn_languages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 2000,
) -> LanguageModel:
    """Learn every language that labels a row with text.

    About ``rows_per_language`` rows of each language are used, drawn by a hash of
    their id, or all if there are fewer. Rows without text or label teach
    nothing. With no labelled row, the model knows no language.
    """
    labelled = docs.select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)).alias("draw")
    ).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    if sizes.count() <= MOST_LANGUAGES:
        sizes = F.broadcast(sizes)  # so that the texts stay where they are
    drawn = labelled.join(sizes, "lang").where(F.col("draw") * F.col("rows") < (1 << 30) * rows_per_language)
    counts = (
        drawn.select("lang", "text")
        .mapInArrow(_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    if not languages:
        return LanguageModel([], None)
    grams = []
    for language in languages:
        own = counts.filter(pc.equal(counts["lang"], language))
        grams.append(summed(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()))
    del counts, own  # compiling needs the memory
    pa.default_memory_pool().release_unused()
    return LanguageModel(languages, compile_contexts(grams, ORDER, LEAST_SHARE))


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``score`` is the probability of the language given the text, if all learned
    languages are equally likely beforehand. Text that is null, empty or without
    any letter is ``und`` with score 0, and so is every text if the model knows
    no language. Between equally cheap languages the first by name wins.
    """

    def judged(texts: pa.Array) -> pa.Array:
        known = np.array([has_letters(t) for t in texts.to_pylist()], bool)
        if not model.languages or not len(texts):
            none = np.zeros(len(texts))
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(none), pa.string()), pa.array(none)], ["lang", "score"])
        bits = model.automaton.log2(*_bytes_of(texts))
        best = bits.argmax(1)
        score = 1 / np.exp2(np.maximum(bits - bits.max(1, keepdims=True), -1000)).sum(1)
        lang = pd.Series(np.array(model.languages, object)[best]).where(known, UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))], ["lang", "score"]
        )

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return in_slices(judged, texts)

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    found = language_of(F.col(text), model)
    kept = docs.drop("lang_pred", "score")
    name = spare_name(kept, "_language")
    return (
        kept.withColumn(name, found)
        .select(*[F.col(f"`{c}`") for c in kept.columns], f"{name}.lang", f"{name}.score")
        .toDF(*kept.columns, "lang_pred", "score")
    )
