-- invoice_quarantine: reference result over the typed ledger.
SELECT r.invoice_id, r.source_file, r.extracted_at, c.field, c.value
FROM invoice r
CROSS JOIN LATERAL (
    SELECT * FROM (VALUES
        ('invoice_id', r.invoice_id),
        ('canonical_vendor_id', r.canonical_vendor_id),
        ('invoice_date', r.invoice_date),
        ('due_date', r.due_date),
        ('period_start_date', r.period_start_date),
        ('period_end_date', r.period_end_date),
        ('total_amount', r.total_amount)
    ) v(field, value)
) c
WHERE CASE
    WHEN c.field IN ('invoice_id', 'canonical_vendor_id') THEN c.value IS NULL
    WHEN c.value IS NULL OR trim(c.value) = '' THEN FALSE
    WHEN c.field = 'total_amount' THEN NOT regexp_full_match(c.value, '-?[0-9]+(\.[0-9]{1,2})?')
        OR try_cast(c.value AS DECIMAL(18, 2)) IS NULL
    ELSE NOT regexp_full_match(c.value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        OR try_strptime(c.value, '%Y-%m-%d') IS NULL
        OR NOT (try_strptime(c.value, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11')
END
