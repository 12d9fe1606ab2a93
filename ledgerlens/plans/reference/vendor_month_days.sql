-- vendor_month_days: reference result over the typed ledger.
SELECT m.canonical_vendor_id, d.day, m.month_start, m.billed = 1 AS billed, m.first_date
FROM cal_days d JOIN mstate m ON m.month_start = date_trunc('month', d.day)::DATE
