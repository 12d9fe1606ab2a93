-- latest_period_end: reference result over the typed ledger.
SELECT invoice_id, latest FROM latest
