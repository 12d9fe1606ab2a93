-- monthly_spend_filled: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, spend FROM mstate
