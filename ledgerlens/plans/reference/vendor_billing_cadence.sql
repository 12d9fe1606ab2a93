-- vendor_billing_cadence: reference result over the typed ledger.
SELECT v.canonical_vendor_id,
    coalesce(s.invoices, 0)::BIGINT AS invoices, s.first_date, s.last_date,
    coalesce(s.months_billed, 0)::BIGINT AS months_billed, coalesce(s.quarters_billed, 0)::BIGINT AS quarters_billed,
    coalesce(um.usual_day, 0)::INTEGER AS usual_day_month, coalesce(uq.usual_day, 0)::INTEGER AS usual_day_quarter,
    g.longest::INTEGER AS longest_gap_days
FROM vendors v
LEFT JOIN (SELECT canonical_vendor_id, count(*) AS invoices, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
                  count(DISTINCT date_trunc('month', invoice_date)) AS months_billed,
                  count(DISTINCT date_trunc('quarter', invoice_date)) AS quarters_billed
           FROM dated GROUP BY 1) s USING (canonical_vendor_id)
LEFT JOIN usual_m um USING (canonical_vendor_id)
LEFT JOIN usual_q uq USING (canonical_vendor_id)
LEFT JOIN (SELECT canonical_vendor_id, max(gap_days) AS longest FROM gaps GROUP BY 1) g USING (canonical_vendor_id)
