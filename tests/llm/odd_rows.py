"""Made-up documents that are hard to handle, shared by the tests of the text operators."""

from pyspark.sql import DataFrame, SparkSession

#: Null and empty texts, blanks only, one word, repeats, accents, other scripts, one very long line, one very long word.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "same text here " * 40,
    "same text here " * 40,
    "Élan déjà vu, ça va où? ñandú größer",
    "日本語 😀 \x0b mixed\x0cspaces\r\nend",
    "lorem ipsum dolor " * 20_000,
    "x" * 50_000,
]

SCHEMA = "doc_id long, text string, lang string, ids string, text_ string, found_ string, n long"


def odd_documents(spark: SparkSession) -> DataFrame:
    """One row per odd text, with a null id, and with columns named like the operators' own."""
    rows = [(None if i == 6 else i, text, None, "a", "b", "c", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
