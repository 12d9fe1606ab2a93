-- monthly_spend: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, spend, invoices FROM mbilled
