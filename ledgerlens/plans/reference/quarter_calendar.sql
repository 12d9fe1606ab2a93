-- quarter_calendar: reference result over the typed ledger.
SELECT quarter_start FROM cal_quarters
