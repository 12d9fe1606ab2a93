-- trailing_12m_average: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, s12, s12::DOUBLE / 12 AS avg12 FROM mtrail
