"""Small made-up documents for the tests of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Among them nulls, empty and blank texts, repeated rows, ties, a null id and a long text.
ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One two three four."),
    (4, "One two three four."),
    (5, "ONE two THREE four."),
    (6, "École ÉCOLE, naïve 'x' 12\x0b34\x00 end"),
    (None, "a text without an id"),
    (7, "long " * 9000 + "end"),
    (8, "LONG " * 9000 + "end"),
    (9, "long " * 9000 + "END."),
    (10, "the same start of a sentence\n" * 40),
]


def documents(spark: SparkSession, rows: list[tuple] = ODD_TEXTS) -> DataFrame:
    """Documents with further columns whose names jobs may use themselves."""
    full = [(i, t, "x", None, "spans", 3) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, name string, level int, row string, slot int").repartition(3)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)
