-- repeated_invoices: reference result over the typed ledger.
SELECT invoice_id, count(*)::BIGINT AS rows,
    count(DISTINCT (invoice_id, canonical_vendor_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, source_file, extracted_at))::BIGINT AS versions,
    min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted
FROM invoice WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
