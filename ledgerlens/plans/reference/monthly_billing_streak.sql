-- monthly_billing_streak: reference result over the typed ledger.
SELECT canonical_vendor_id, month_start, billed, streak,
    coalesce(lag(streak) OVER (PARTITION BY canonical_vendor_id ORDER BY month_start) >= 3, FALSE) AS armed
FROM (SELECT *, CASE WHEN billed = 0 THEN 0 ELSE
        (row_number() OVER w - coalesce(max(CASE WHEN billed = 0 THEN row_number_v END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))
      END::INTEGER AS streak
      FROM (SELECT *, row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY month_start) AS row_number_v FROM mstate)
      WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY month_start))
