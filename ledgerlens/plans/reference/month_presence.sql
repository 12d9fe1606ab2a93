-- month_presence: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, billed FROM mstate
