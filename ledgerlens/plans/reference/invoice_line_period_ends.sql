-- invoice_line_period_ends: reference result over the typed ledger.
SELECT t.invoice_id, t.period_end_date AS header_end, l.period_end_date AS line_end,
    CASE WHEN t.period_end_date IS NULL THEN l.period_end_date
         WHEN l.period_end_date IS NULL THEN t.period_end_date
         ELSE greatest(t.period_end_date, l.period_end_date) END AS later_end
FROM ti t LEFT JOIN tl l ON t.invoice_id = l.invoice_id
