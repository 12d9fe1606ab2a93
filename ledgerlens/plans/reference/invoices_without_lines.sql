-- invoices_without_lines: reference result over the typed ledger.
SELECT invoice_id, count(*)::BIGINT AS rows FROM invoice i
WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM line_item l WHERE l.invoice_id = i.invoice_id) GROUP BY 1
