-- spend_tiers: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, x, s12, tier, fires FROM tiers_fired
