-- day_calendar: reference result over the typed ledger.
SELECT day FROM cal_days
