-- vendor_cadence_class: reference result over the typed ledger.
SELECT canonical_vendor_id,
       CASE WHEN months_billed >= 3 AND months_billed / span_months >= 0.8 THEN 'monthly'
            WHEN quarters_billed >= 2 AND quarters_billed / span_quarters >= 0.8 AND months_billed / span_months <= 0.5 THEN 'quarterly'
            ELSE 'irregular' END AS cadence,
       months_billed, span_months, quarters_billed, span_quarters
FROM (
    SELECT canonical_vendor_id,
           count(DISTINCT date_trunc('month', invoice_date))::BIGINT AS months_billed,
           count(DISTINCT date_trunc('quarter', invoice_date))::BIGINT AS quarters_billed,
           (datediff('month', date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date))) + 1)::BIGINT AS span_months,
           (datediff('quarter', date_trunc('quarter', min(invoice_date)), date_trunc('quarter', max(invoice_date))) + 1)::BIGINT AS span_quarters
    FROM dated GROUP BY 1
)
