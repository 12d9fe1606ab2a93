-- calendar_bounds: reference result over the typed ledger.
SELECT lo, hi FROM bounds
