-- usual_billing_day_month: reference result over the typed ledger.
SELECT v.canonical_vendor_id, coalesce(u.usual_day, 0)::INTEGER AS usual_day,
    coalesce(u.occurrences, 0)::BIGINT AS occurrences FROM vendors v LEFT JOIN usual_m u USING (canonical_vendor_id)
