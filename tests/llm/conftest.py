import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, note string"


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that are easy to get wrong, by id; all made up for the tests."""
    sentence = "the quick brown fox jumps over the lazy dog near the old river bank. "
    texts = [
        None,
        "",
        " \t\n",
        "word",
        "four words are here",
        "12345 67890 !!! ---",
        sentence * 3,
        sentence * 3,
        "Ünïcödé täxt 梦 😀 mit Wörtern\n\n" * 4,
        "a" * 60_000,
        "1" * 60_000,
        "a@b" + ".c" * 20_000,
        "x y " * 20_000,
        "<|end|> <\\|turn|> \\ <|| |> $& \\1",
        "mail bob.smith@example.com, bob@x or a@b.c_d@e.fg; ip 10.0.0.255 or 1.2.3.256 or 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112, call +49 (30) 1234-5678. or +1 2",
        "phone: (030) 1234 56789 and 555 0100 22222",
    ]
    return dict(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", None, None) for i, t in odd_texts.items()]
    rows += [(None, "a row without an id", None, None, None, None), rows[6]]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
