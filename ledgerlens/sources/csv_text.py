"""Parse CSV files held as text, one uploaded file per row, with Spark expressions.

Each upload's ``content`` is split into records and fields by Java regular
expressions evaluated inside the JVM, bound to columns by the names in its own
header record, and cleared of missing-value tokens. A file is the unit of
parallelism: uploads spread over tasks, and each task parses whole files.

Rules: fields are comma-separated; a field that starts with a double quote runs to
the matching closing quote and may hold commas, quotes written as ``""`` and line
breaks; records end with LF or CRLF; blank lines are skipped; the first record is
the header; unknown columns are dropped, absent ones are NULL, and a short record
has NULLs for its missing trailing fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.sources import cells

_QUOTED = r'"(?:[^"]++|"")*+"'
# A record: fields separated by commas, a quoted field possibly followed by stray text.
RECORD = rf"(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)(?:,(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+))*+"
# A field starts at the record start or right after a comma.
FIELD = rf"(?<=^|,)(?:{_QUOTED}[^,]*+|[^,]*+)"

# Cell texts read as missing values (the common spreadsheet and dataframe NA spellings).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _unquote(field: Column) -> Column:
    """Field text with enclosing quotes removed and doubled quotes undone."""
    inner = F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)"', 1)
    tail = F.regexp_extract(field, r'\A"(?:[^"]++|"")*+"(.*)\z', 1)
    return F.when(field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), tail)).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD), 0), _unquote)


def records(uploads: DataFrame) -> DataFrame:
    """One row per data record: upload_id, record (1-based), header and fields.

    ``header`` and ``fields`` are arrays of unquoted texts; NA tokens are still text.
    Splitting a file into records is one pass over its text in one task; the records
    are then hash-partitioned by (upload, record), so field parsing, typing and all
    later work spread across the cluster even when one file holds most of the rows.
    """
    recs = F.filter(F.regexp_extract_all(F.col("content"), F.lit(RECORD), 0), lambda r: r != "")
    split = uploads.select("upload_id", "kind", recs.alias("_recs"))
    header = F.regexp_replace(F.try_element_at(F.col("_recs"), F.lit(1)), "\\A\ufeff", "")
    body = F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    spread = split.select(
        "upload_id",
        "kind",
        header.alias("_header"),
        F.posexplode(body).alias("_pos", "_text"),
    ).repartition("upload_id", "_pos")
    return spread.select(
        "upload_id",
        "kind",
        (F.col("_pos") + 1).cast("long").alias("record"),
        _fields(F.col("_header")).alias("header"),
        _fields(F.col("_text")).alias("fields"),
    )


def _cell(name: str) -> Column:
    """The named cell of a record, NULL when absent, short or a missing-value token."""
    pos = F.array_position(F.col("header"), F.lit(name))
    text = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    return F.when(~text.isin(MISSING_TOKENS), text).alias(name)


def bind(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Project parsed records onto named text columns by header name."""
    return recs.select("upload_id", "record", *[_cell(c) for c in columns])


def scan_invoice_text(uploads: DataFrame) -> DataFrame:
    """Invoice uploads as untyped text cells: upload_id, record, seven columns."""
    recs = records(uploads.where(F.col("kind") == "invoice"))
    return bind(recs, S.INVOICE_CELLS)


def scan_line_item_text(uploads: DataFrame) -> DataFrame:
    recs = records(uploads.where(F.col("kind") == "line_item"))
    return bind(recs, S.LINE_ITEM_CELLS)


def scan_invoices(uploads: DataFrame) -> DataFrame:
    """Invoice uploads typed like the invoice table."""
    return cells.type_invoice_cells(scan_invoice_text(uploads))


def scan_line_items(uploads: DataFrame) -> DataFrame:
    return cells.type_line_item_cells(scan_line_item_text(uploads))
