-- Card spending per household, cycle, bucket and category over the rolling 13 months.
WITH ledger AS (
    WITH typed AS (
        SELECT DISTINCT ledger_id, export_id, row_no, file_time, description, type,
            CASE WHEN regexp_matches(transaction_date, '^\d{2}/\d{2}/\d{4}$')
                 THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END AS date,
            TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
        FROM card_rows
    ), good AS (
        SELECT *, trim(description) AS k FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
    ), kept AS (
        SELECT * FROM (
            SELECT *, first_value(export_id) OVER (PARTITION BY ledger_id, date, k, amount ORDER BY file_time, export_id) AS fe
            FROM good) WHERE export_id = fe
    ), titled AS (
        SELECT *, array_to_string(list_transform(range(1, length(lower(description)) + 1), lambda i:
            CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(description), i - 1, 1), '^\p{L}$')
                 THEN upper(substr(lower(description), i, 1)) ELSE substr(lower(description), i, 1) END), '') AS title
        FROM kept
    ), txt AS (
        SELECT *, trim(regexp_replace(title, 'Tst\*|Sq \*|Til\*', '', 'g')) AS text FROM titled
    ), rules AS (
        SELECT ledger_id, store, category, sub_category, note, lower(store) AS s FROM merchant_rules WHERE trim(store) <> ''
    ), hits AS (
        SELECT t.export_id, t.row_no, r.store, r.category, r.sub_category, r.note,
            row_number() OVER (PARTITION BY t.export_id, t.row_no
                ORDER BY r.category NULLS FIRST, r.store NULLS FIRST, r.sub_category NULLS FIRST, r.note NULLS FIRST) AS rn
        FROM txt t JOIN rules r ON r.ledger_id = t.ledger_id AND trim(t.text) <> ''
            AND (contains(lower(t.text), r.s) OR contains(r.s, lower(t.text)))
    ), matched AS (
        SELECT t.ledger_id, t.export_id, t.row_no, t.date, -t.amount AS amount,
            coalesce(h.store, t.text) AS store, h.category, h.sub_category, h.note AS notes, h.export_id IS NOT NULL AS matched
        FROM txt t LEFT JOIN hits h ON h.export_id = t.export_id AND h.row_no = t.row_no AND h.rn = 1
    ), tr AS (
        SELECT ledger_id, label,
            try_strptime(trim(regexp_replace(start_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y')::DATE AS s,
            try_strptime(trim(regexp_replace(end_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y')::DATE AS e
        FROM trips
    ), tdays AS (
        SELECT ledger_id, CAST(d AS DATE) AS date, label, s,
            row_number() OVER (PARTITION BY ledger_id, CAST(d AS DATE) ORDER BY s, label) AS rn
        FROM tr, generate_series(tr.s, tr.e, INTERVAL 1 DAY) AS g(d)
        WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
    ), travel AS (
        SELECT m.*, td.label AS trip,
            td.label IS NOT NULL
            AND coalesce(m.category IN ('Drinks', 'Event', 'Food', 'Gas', 'Self Care', 'Splurging', 'Travel', 'Hotel'), false)
            AND NOT coalesce(m.sub_category IN ('Home Improvement', 'Pet', 'Science Center', 'Games', 'Car Insurance'), false) AS eligible
        FROM matched m LEFT JOIN tdays td ON td.ledger_id = m.ledger_id AND td.date = m.date AND td.rn = 1
    ), moved AS (
        SELECT ledger_id, export_id, row_no, date, amount, store, notes, matched,
            CASE WHEN eligible THEN 'Travel' ELSE category END AS category,
            CASE WHEN eligible THEN CASE WHEN sub_category IS NULL OR trim(sub_category) = '' THEN category
                                         ELSE category || ' - ' || sub_category END
                 ELSE sub_category END AS sub_category,
            CASE WHEN eligible THEN trip END AS travel
        FROM travel
    ), closing AS (
        SELECT ledger_id, min(TRY_CAST(trim(day_of_month) AS INTEGER)) AS c
        FROM key_days WHERE category = 'Credit Card' GROUP BY ledger_id
    )
    SELECT m.ledger_id, export_id, row_no, date, store,
        CASE WHEN amount >= 0 THEN amount END AS spent,
        CASE WHEN amount < 0 THEN -amount END AS refunded,
        CASE WHEN category = 'Food' AND sub_category = 'In' THEN 'Food' WHEN category = 'Gas' THEN 'Gas'
             WHEN category = 'Bills' THEN 'Bills' ELSE 'Open Spending' END AS general,
        category, sub_category, notes, travel,
        strftime(CASE WHEN day(date) > coalesce(c, 0) THEN date_trunc('month', date) + INTERVAL 1 MONTH
                      ELSE date_trunc('month', date) END, '%Y-%m') AS cycle,
        date_trunc('month', date) >= max(date_trunc('month', date)) OVER (PARTITION BY m.ledger_id) - INTERVAL 12 MONTH AS rolling12,
        matched
    FROM moved m LEFT JOIN closing USING (ledger_id)
)
SELECT ledger_id, cycle, general, category, CAST(coalesce(sum(spent), 0) AS DECIMAL(18,2)) AS spent,
    CAST(coalesce(sum(refunded), 0) AS DECIMAL(18,2)) AS refunded, count(*) AS n_txns
FROM ledger WHERE rolling12 GROUP BY ALL
