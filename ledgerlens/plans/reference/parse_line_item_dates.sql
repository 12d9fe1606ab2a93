-- parse_line_item_dates: reference result over the typed ledger.
SELECT line_item_id, invoice_id, canonical_line_item_id, description, period_start_date, period_end_date, amount, extracted_at FROM tl
