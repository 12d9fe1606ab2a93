-- overdue_vendors_at_end: reference result over the typed ledger.
SELECT canonical_vendor_id, cadence, usual_day, min(glean_date) AS overdue_since FROM (
    SELECT a.canonical_vendor_id, 'month' AS cadence, u.usual_day, a.glean_date,
           date_trunc('month', a.glean_date) AS p, date_trunc('month', b.hi - 1) AS p_end, b.hi
    FROM d4 a JOIN usual_m u USING (canonical_vendor_id) CROSS JOIN bounds b
    UNION ALL
    SELECT a.canonical_vendor_id, 'quarter', u.usual_day, a.glean_date,
           date_trunc('quarter', a.glean_date), date_trunc('quarter', b.hi - 1), b.hi
    FROM d5 a JOIN usual_q u USING (canonical_vendor_id) CROSS JOIN bounds b
) WHERE p = p_end
GROUP BY canonical_vendor_id, cadence, usual_day, hi
HAVING bool_or(glean_date = hi - 1)
