"""The shared alert row shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S


def alert_projection(
    df: DataFrame,
    *,
    glean_date: Column,
    glean_text: Column,
    glean_type: int,
    glean_location: int,
    invoice_id: Column | None,
    vendor: Column,
    detector: int | None = None,
) -> DataFrame:
    """Select the six alert columns with their exact types, optionally tagging the detector."""
    cols = [
        glean_date.cast(T.DateType()).alias("glean_date"),
        glean_text.cast(T.StringType()).alias("glean_text"),
        F.lit(glean_type).cast(T.IntegerType()).alias("glean_type"),
        F.lit(glean_location).cast(T.IntegerType()).alias("glean_location"),
        (invoice_id if invoice_id is not None else F.lit(None)).cast(T.StringType()).alias("invoice_id"),
        vendor.cast(T.StringType()).alias(S.VENDOR),
    ]
    if detector is not None:
        cols.append(F.lit(detector).cast(T.IntegerType()).alias("detector"))
    return df.select(*cols)


def without_detector(alerts: DataFrame) -> DataFrame:
    return alerts.select(*S.ALERT_COLUMNS)
