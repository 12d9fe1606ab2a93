-- vendor_quarter_grid: reference result over the typed ledger.
SELECT canonical_vendor_id, quarter_start FROM qgrid
