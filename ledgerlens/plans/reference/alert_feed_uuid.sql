-- alert_feed_uuid: reference result over the typed ledger.
SELECT glean_date, glean_text, glean_type::INTEGER AS glean_type, glean_location::INTEGER AS glean_location, invoice_id, canonical_vendor_id,
    lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS glean_id
FROM (SELECT *, md5(detector::VARCHAR || '|' || coalesce(canonical_vendor_id, '') || '|' || coalesce(strftime(glean_date, '%Y-%m-%d'), '')
                    || '|' || coalesce(invoice_id, '') || '|' || coalesce(glean_text, '') || '|'
                    || (row_number() OVER (PARTITION BY detector, canonical_vendor_id, glean_date, invoice_id, glean_text) - 1)::VARCHAR) AS h
      FROM alerts)
