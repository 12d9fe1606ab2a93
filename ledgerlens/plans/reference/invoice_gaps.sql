-- invoice_gaps: reference result over the typed ledger.
SELECT canonical_vendor_id, invoice_id, invoice_date, gap_days FROM gaps
