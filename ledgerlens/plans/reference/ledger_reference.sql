-- Shared CTEs for the reference queries: the typed ledger and a dense formulation
-- of every detector, written for DuckDB over views invoice, line_item, csv_upload.
ti AS (
    SELECT
        invoice_id,
        canonical_vendor_id,
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(invoice_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(invoice_date, '%Y-%m-%d')::DATE END AS invoice_date,
        CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(due_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(due_date, '%Y-%m-%d')::DATE END AS due_date,
        CASE WHEN regexp_full_match(period_start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(period_start_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(period_start_date, '%Y-%m-%d')::DATE END AS period_start_date,
        CASE WHEN regexp_full_match(period_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(period_end_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(period_end_date, '%Y-%m-%d')::DATE END AS period_end_date,
        CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?')
             THEN try_cast(total_amount AS DECIMAL(18, 2)) END AS total_amount,
        source_file,
        extracted_at
    FROM invoice
),
tl AS (
    SELECT
        line_item_id,
        invoice_id,
        canonical_line_item_id,
        description,
        CASE WHEN regexp_full_match(period_start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(period_start_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(period_start_date, '%Y-%m-%d')::DATE END AS period_start_date,
        CASE WHEN regexp_full_match(period_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND try_strptime(period_end_date, '%Y-%m-%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN try_strptime(period_end_date, '%Y-%m-%d')::DATE END AS period_end_date,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]{1,2})?')
             THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount,
        extracted_at
    FROM line_item
),
bounds AS (
    SELECT lo, hi FROM (
        SELECT date_trunc('month', min(invoice_date))::DATE AS lo,
               (date_trunc('month', max(invoice_date)) + INTERVAL 1 MONTH)::DATE AS hi
        FROM ti
    ) WHERE lo IS NOT NULL
),
cal_months AS (
    SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start FROM bounds
),
cal_quarters AS (
    SELECT month_start AS quarter_start FROM cal_months WHERE month(month_start) IN (1, 4, 7, 10)
),
cal_days AS (
    SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM bounds
),
vendors AS (
    SELECT DISTINCT canonical_vendor_id FROM ti WHERE canonical_vendor_id IS NOT NULL
),
dated AS (
    SELECT * FROM ti WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
),
gaps AS (
    SELECT canonical_vendor_id, invoice_id, invoice_date,
           datediff('day', lag(invoice_date) OVER (
               PARTITION BY canonical_vendor_id ORDER BY invoice_date, invoice_id NULLS LAST), invoice_date)::INTEGER AS gap_days
    FROM dated
),
d1 AS (
    SELECT invoice_date AS glean_date,
           'First new bill in '
             || regexp_replace(((gap_days * 200 + 30) // 60 // 100)::VARCHAR || '.'
                  || lpad((((gap_days * 200 + 30) // 60) % 100)::VARCHAR, 2, '0'), '(\.[0-9])0$', '\1')
             || ' months from vendor ' || canonical_vendor_id AS glean_text,
           1 AS glean_type, 1 AS glean_location, invoice_id, canonical_vendor_id
    FROM gaps WHERE gap_days > 90
),
period_ends AS (
    SELECT invoice_id, period_end_date AS e, TRUE AS on_invoice FROM ti WHERE invoice_id IS NOT NULL
    UNION ALL
    SELECT invoice_id, period_end_date AS e, FALSE AS on_invoice FROM tl WHERE invoice_id IS NOT NULL
),
latest AS (
    SELECT invoice_id, max(e) AS latest FROM period_ends GROUP BY invoice_id HAVING bool_or(on_invoice)
),
ends_join AS (
    SELECT t.invoice_id, t.canonical_vendor_id, t.invoice_date, l.latest,
           datediff('day', t.invoice_date, l.latest)::INTEGER AS days_ahead
    FROM ti t JOIN latest l ON t.invoice_id = l.invoice_id
),
d2 AS (
    SELECT invoice_date AS glean_date,
           'Line items from vendor ' || coalesce(canonical_vendor_id, 'nan')
             || ' in this invoice cover future periods (through ' || strftime(latest, '%Y-%m-%d') || ')' AS glean_text,
           2 AS glean_type, 1 AS glean_location, invoice_id, canonical_vendor_id
    FROM ends_join WHERE days_ahead > 90
),
mgrid AS (
    SELECT v.canonical_vendor_id, m.month_start FROM vendors v CROSS JOIN cal_months m
),
mbilled AS (
    SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS month_start,
           sum(coalesce(total_amount, 0))::DECIMAL(28, 2) AS spend, count(*)::BIGINT AS invoices,
           min(invoice_date) AS first_date
    FROM dated GROUP BY ALL
),
mstate AS (
    SELECT g.canonical_vendor_id, g.month_start,
           coalesce(b.spend, 0)::DECIMAL(28, 2) AS spend, coalesce(b.invoices, 0)::BIGINT AS invoices,
           (b.first_date IS NOT NULL)::INTEGER AS billed, b.first_date
    FROM mgrid g LEFT JOIN mbilled b USING (canonical_vendor_id, month_start)
),
mtrail AS (
    SELECT *,
           CASE WHEN row_number() OVER w >= 12
                THEN (sum(spend) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))::DECIMAL(28, 2) END AS s12,
           coalesce(sum(billed) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) = 3 AS armed
    FROM mstate
    WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY month_start)
),
tiers AS (
    SELECT canonical_vendor_id, month_start, spend AS x, s12,
           CASE WHEN spend > 10000 THEN 'top'
                WHEN spend > 1000 AND spend < 10000 THEN 'middle'
                WHEN spend >= 100 AND spend < 1000 THEN 'low'
                ELSE 'none' END AS tier
    FROM mtrail WHERE billed = 1 AND s12 IS NOT NULL
),
tiers_fired AS (
    SELECT *, coalesce((tier = 'top' AND 24 * x > s12) OR (tier = 'middle' AND 6 * x > s12)
                       OR (tier = 'low' AND 12 * x > 5 * s12), FALSE) AS fires
    FROM tiers
),
pct AS (
    SELECT *, (x * 100)::HUGEINT * 120000 AS num, (s12 * 100)::HUGEINT AS den FROM tiers_fired WHERE fires
),
pct_q AS (
    SELECT *, abs(num) // nullif(abs(den), 0) AS q, abs(num) - (abs(num) // nullif(abs(den), 0)) * abs(den) AS r FROM pct
),
pct_r AS (
    SELECT *, sign(num) * sign(den) * (q + CASE WHEN 2 * r > abs(den) OR (2 * r = abs(den) AND q % 2 = 1) THEN 1 ELSE 0 END) AS h
    FROM pct_q
),
d3 AS (
    SELECT month_start AS glean_date,
           'Monthly spend with ' || canonical_vendor_id || ' is $'
             || regexp_replace(x::VARCHAR, '(\.[0-9])0$', '\1') || ' ('
             || CASE WHEN den = 0 THEN 'inf' ELSE
                  regexp_replace(CASE WHEN h < 0 THEN '-' ELSE '' END || (abs(h) // 100)::VARCHAR || '.'
                                 || lpad((abs(h) % 100)::VARCHAR, 2, '0'), '(\.[0-9])0$', '\1') END
             || '%) higher than average.' AS glean_text,
           3 AS glean_type, 2 AS glean_location, NULL::VARCHAR AS invoice_id, canonical_vendor_id
    FROM pct_r
),
usual_m AS (
    SELECT canonical_vendor_id, usual_day, occurrences FROM (
        SELECT canonical_vendor_id, day(invoice_date)::INTEGER AS usual_day, count(*)::BIGINT AS occurrences,
               row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY count(*) DESC, day(invoice_date)) AS rn
        FROM dated GROUP BY canonical_vendor_id, day(invoice_date)
    ) WHERE rn = 1
),
usual_q AS (
    SELECT canonical_vendor_id, usual_day, occurrences FROM (
        SELECT canonical_vendor_id, dq AS usual_day, count(*)::BIGINT AS occurrences,
               row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY count(*) DESC, dq) AS rn
        FROM (SELECT canonical_vendor_id,
                     (datediff('day', date_trunc('quarter', invoice_date)::DATE, invoice_date) + 1)::INTEGER AS dq
              FROM dated)
        GROUP BY canonical_vendor_id, dq
    ) WHERE rn = 1
),
d4 AS (
    SELECT d.day AS glean_date,
           m.canonical_vendor_id || ' generally charges between on ' || u.usual_day::VARCHAR
             || ' day of each month invoices are sent. On ' || strftime(d.day, '%Y-%m-%d')
             || ', an invoice from ' || m.canonical_vendor_id || ' has not been received' AS glean_text,
           4 AS glean_type, 2 AS glean_location, NULL::VARCHAR AS invoice_id, m.canonical_vendor_id
    FROM cal_days d
    JOIN mtrail m ON m.month_start = date_trunc('month', d.day)::DATE
    JOIN usual_m u ON u.canonical_vendor_id = m.canonical_vendor_id
    WHERE m.armed AND day(d.day) > u.usual_day AND (m.billed = 0 OR d.day < m.first_date)
),
qgrid AS (
    SELECT v.canonical_vendor_id, q.quarter_start FROM vendors v CROSS JOIN cal_quarters q
),
qbilled AS (
    SELECT canonical_vendor_id, date_trunc('quarter', invoice_date)::DATE AS quarter_start, min(invoice_date) AS first_date
    FROM dated GROUP BY ALL
),
qstate AS (
    SELECT g.canonical_vendor_id, g.quarter_start, (b.first_date IS NOT NULL)::INTEGER AS billed, b.first_date
    FROM qgrid g LEFT JOIN qbilled b USING (canonical_vendor_id, quarter_start)
),
qarmed AS (
    SELECT *, coalesce(sum(billed) OVER (PARTITION BY canonical_vendor_id ORDER BY quarter_start
                                         ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), 0) = 2 AS armed
    FROM qstate
),
d5 AS (
    SELECT d.day AS glean_date,
           q.canonical_vendor_id || ' generally charges between on ' || u.usual_day::VARCHAR
             || ' day of each quarter invoices are sent. On ' || strftime(d.day, '%Y-%m-%d')
             || ', an invoice from ' || q.canonical_vendor_id || ' has not been received' AS glean_text,
           4 AS glean_type, 2 AS glean_location, NULL::VARCHAR AS invoice_id, q.canonical_vendor_id
    FROM cal_days d
    JOIN qarmed q ON q.quarter_start = date_trunc('quarter', d.day)::DATE
    JOIN usual_q u ON u.canonical_vendor_id = q.canonical_vendor_id
    WHERE q.armed AND datediff('day', q.quarter_start, d.day) + 1 > u.usual_day
      AND (q.billed = 0 OR d.day < q.first_date)
),
alerts AS (
    SELECT 1 AS detector, * FROM d1
    UNION ALL SELECT 2, * FROM d2
    UNION ALL SELECT 3, * FROM d3
    UNION ALL SELECT 4, * FROM d4
    UNION ALL SELECT 5, * FROM d5
),
feed AS (
    SELECT detector, glean_date, glean_text, glean_type::INTEGER AS glean_type, glean_location::INTEGER AS glean_location,
           invoice_id, canonical_vendor_id,
           (row_number() OVER (ORDER BY detector, canonical_vendor_id NULLS LAST, glean_date NULLS LAST,
                                        invoice_id NULLS LAST, glean_text NULLS LAST) - 1)::BIGINT AS glean_id
    FROM alerts
)
