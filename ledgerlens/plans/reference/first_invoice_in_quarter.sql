-- first_invoice_in_quarter: reference result over the typed ledger.
SELECT canonical_vendor_id, quarter_start, first_date FROM qbilled
