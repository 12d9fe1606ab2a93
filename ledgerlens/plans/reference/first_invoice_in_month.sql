-- first_invoice_in_month: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, first_date FROM mbilled
