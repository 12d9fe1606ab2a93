"""Reading ledgers: parquet tables, raw CSV uploads, lenient typing, and the CSV sink."""
