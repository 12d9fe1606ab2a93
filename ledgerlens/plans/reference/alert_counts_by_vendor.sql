-- alert_counts_by_vendor: reference result over the typed ledger.
SELECT canonical_vendor_id, glean_type::INTEGER AS glean_type, count(*)::BIGINT AS alerts,
    min(glean_date) AS first_date, max(glean_date) AS last_date
FROM alerts GROUP BY 1, 2
