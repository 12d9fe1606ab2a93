-- alert_daily_counts: reference result over the typed ledger.
SELECT glean_date, glean_type::INTEGER AS glean_type, count(*)::BIGINT AS alerts,
    count(DISTINCT canonical_vendor_id)::BIGINT AS vendors
FROM alerts GROUP BY 1, 2
