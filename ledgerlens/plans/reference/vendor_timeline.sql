-- vendor_timeline: reference result over the typed ledger.
SELECT canonical_vendor_id,
    row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY invoice_date NULLS LAST, invoice_id NULLS LAST)::BIGINT AS position,
    invoice_id, invoice_date
FROM ti WHERE canonical_vendor_id IS NOT NULL
