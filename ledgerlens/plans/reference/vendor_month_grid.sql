-- vendor_month_grid: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start FROM mgrid
