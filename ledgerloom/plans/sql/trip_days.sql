-- One row per household, trip day and label.
WITH t AS (
    SELECT ledger_id, label,
        try_strptime(trim(regexp_replace(start_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y')::DATE AS s,
        try_strptime(trim(regexp_replace(end_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y')::DATE AS e
    FROM trips
)
SELECT DISTINCT ledger_id, CAST(d AS DATE) AS date, label
FROM t, generate_series(t.s, t.e, INTERVAL 1 DAY) AS g(d)
WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
