import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts or (id, text, lang, source) rows, in several partitions."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS).repartition(3)

    return make


#: Texts made up for the tests: nulls, blanks, copies, control characters and very long ones.
ODD = [
    None, "", " ", "\n\t", "a", "A", "a  b", "a b", "a b", "one two three four five six seven eight nine ten",
    "one two three four five six seven eight nine ten", "x" * 40_000, "wort " * 9_000, "日本語 のテキスト", "é\n\né\r\n",
    "<|endoftext|> ends", "1234 5678 !!! ???",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD
