-- vendor_month_profile: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, spend, invoices, s12::DOUBLE / 12 AS avg12, billed, armed, first_date
FROM mtrail
