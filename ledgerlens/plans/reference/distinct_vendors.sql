-- distinct_vendors: reference result over the typed ledger.
SELECT canonical_vendor_id FROM vendors
