-- date_features: reference result over the typed ledger.
SELECT invoice_id, invoice_date,
    date_trunc('month', invoice_date)::DATE AS month_start,
    date_trunc('quarter', invoice_date)::DATE AS quarter_start,
    (date_trunc('month', invoice_date) + INTERVAL 1 MONTH)::DATE AS next_month,
    year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month, quarter(invoice_date)::INTEGER AS quarter,
    day(invoice_date)::INTEGER AS day_of_month,
    (datediff('day', date_trunc('quarter', invoice_date)::DATE, invoice_date) + 1)::INTEGER AS day_of_quarter,
    datediff('day', invoice_date, period_end_date)::INTEGER AS days_to_period_end
FROM ti WHERE invoice_date IS NOT NULL
