-- vendor_day_grid: reference result over the typed ledger.
SELECT v.canonical_vendor_id, d.day FROM vendors v CROSS JOIN cal_days d
