"""Column names, schemas and codes shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

VENDOR = "canonical_vendor_id"
INVOICE_ID = "invoice_id"
INVOICE_DATE = "invoice_date"

# Invoice cells as exported; all are text until typed.
INVOICE_CELLS = [
    "invoice_id",
    "canonical_vendor_id",
    "invoice_date",
    "due_date",
    "period_start_date",
    "period_end_date",
    "total_amount",
]
INVOICE_DATE_CELLS = ["invoice_date", "due_date", "period_start_date", "period_end_date"]
INVOICE_AMOUNT_CELL = "total_amount"

LINE_ITEM_CELLS = [
    "line_item_id",
    "invoice_id",
    "canonical_line_item_id",
    "description",
    "period_start_date",
    "period_end_date",
    "amount",
]
LINE_ITEM_DATE_CELLS = ["period_start_date", "period_end_date"]
LINE_ITEM_AMOUNT_CELL = "amount"

AMOUNT_TYPE = T.DecimalType(18, 2)
SPEND_TYPE = T.DecimalType(28, 2)

RAW_INVOICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INVOICE_CELLS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)
RAW_LINE_ITEM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LINE_ITEM_CELLS]
    + [T.StructField("extracted_at", T.TimestampNTZType())]
)
CSV_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

# Alert types (glean_type) and where an alert points (glean_location).
TYPE_VENDOR_NOT_SEEN = 1
TYPE_ACCRUAL = 2
TYPE_LARGE_MONTH_INCREASE = 3
TYPE_NO_INVOICE_RECEIVED = 4
LOCATION_INVOICE = 1
LOCATION_VENDOR = 2

# Detector numbers fix the order of the feed; monthly and quarterly overdue
# alerts share a type but are separate detectors.
DETECTOR_VENDOR_NOT_SEEN = 1
DETECTOR_ACCRUAL = 2
DETECTOR_LARGE_MONTH_INCREASE = 3
DETECTOR_NO_INVOICE_MONTHLY = 4
DETECTOR_NO_INVOICE_QUARTERLY = 5

ALERT_COLUMNS = [
    "glean_date",
    "glean_text",
    "glean_type",
    "glean_location",
    "invoice_id",
    "canonical_vendor_id",
]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("glean_date", T.DateType()),
        T.StructField("glean_text", T.StringType()),
        T.StructField("glean_type", T.IntegerType()),
        T.StructField("glean_location", T.IntegerType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("canonical_vendor_id", T.StringType()),
    ]
)
FEED_COLUMNS = ALERT_COLUMNS + ["glean_id"]
