-- overdue_intervals_quarterly: reference result over the typed ledger.
SELECT a.canonical_vendor_id, date_trunc('quarter', a.glean_date)::DATE AS quarter_start, u.usual_day,
    min(a.glean_date) AS first_alert, max(a.glean_date) AS last_alert, count(*)::INTEGER AS days
FROM d5 a JOIN usual_q u USING (canonical_vendor_id) GROUP BY 1, 2, 3
