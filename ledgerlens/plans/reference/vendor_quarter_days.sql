-- vendor_quarter_days: reference result over the typed ledger.
SELECT q.canonical_vendor_id, d.day, q.quarter_start, q.billed = 1 AS billed, q.first_date
FROM cal_days d JOIN qstate q ON q.quarter_start = date_trunc('quarter', d.day)::DATE
