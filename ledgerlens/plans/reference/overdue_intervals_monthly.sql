-- overdue_intervals_monthly: reference result over the typed ledger.
SELECT a.canonical_vendor_id, date_trunc('month', a.glean_date)::DATE AS month_start, u.usual_day,
    min(a.glean_date) AS first_alert, max(a.glean_date) AS last_alert, count(*)::INTEGER AS days
FROM d4 a JOIN usual_m u USING (canonical_vendor_id) GROUP BY 1, 2, 3
