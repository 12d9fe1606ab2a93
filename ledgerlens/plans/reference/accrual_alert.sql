-- accrual_alert: reference result over the typed ledger.
SELECT glean_date, glean_text, glean_type::INTEGER AS glean_type, glean_location::INTEGER AS glean_location, invoice_id, canonical_vendor_id FROM d2
