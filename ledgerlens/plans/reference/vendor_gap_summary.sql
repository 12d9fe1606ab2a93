-- vendor_gap_summary: reference result over the typed ledger.
SELECT canonical_vendor_id, count(*) FILTER (WHERE gap_days > 90)::BIGINT AS gaps_over_90,
    max(gap_days)::INTEGER AS longest_gap_days, max(invoice_date) FILTER (WHERE gap_days > 90) AS last_return
FROM gaps GROUP BY 1 HAVING count(gap_days) > 0
