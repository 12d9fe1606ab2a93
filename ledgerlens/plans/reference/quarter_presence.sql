-- quarter_presence: reference result over the typed ledger.
SELECT canonical_vendor_id, quarter_start, billed FROM qstate
