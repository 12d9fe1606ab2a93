"""Write alert feeds as a folder of headed CSV part files, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.sources.publish import replace_folder

# Quote with '"' and double inner quotes, as spreadsheet tools expect.
# Keep blanks at the ends of fields: ids and texts are written exactly as they are.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
                "dateFormat": "yyyy-MM-dd", "lineSep": "\n", "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Records may hold line breaks, so one task reads a file whole.
MAX_FILE_ROWS = 500_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Replace ``path`` with ``rows`` as headed CSV part files; without rows, one file has the header.

    A run that fails leaves what was there before. No file has more than ``MAX_FILE_ROWS`` records.
    """
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS)
    replace_folder(rows.sparkSession, path, writer.csv)


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Replace ``path`` with the feed, columns in feed order."""
    write_csv(feed.select(*S.FEED_COLUMNS).sortWithinPartitions("glean_id"), path)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text; empty fields are NULL."""
    schema = ", ".join(f"{c} string" for c in S.FEED_COLUMNS)
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in S.FEED_COLUMNS])
