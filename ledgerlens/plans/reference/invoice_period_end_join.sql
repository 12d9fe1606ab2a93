-- invoice_period_end_join: reference result over the typed ledger.
SELECT invoice_id, canonical_vendor_id, invoice_date, latest, days_ahead FROM ends_join
