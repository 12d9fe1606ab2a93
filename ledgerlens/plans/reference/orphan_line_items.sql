-- orphan_line_items: reference result over the typed ledger.
SELECT line_item_id, invoice_id, canonical_line_item_id, extracted_at FROM line_item l
WHERE l.invoice_id IS NULL OR NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = l.invoice_id)
