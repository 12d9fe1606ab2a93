-- distinct_billing_dates: reference result over the typed ledger.
SELECT DISTINCT canonical_vendor_id, invoice_date FROM dated
