-- month_calendar: reference result over the typed ledger.
SELECT month_start FROM cal_months
