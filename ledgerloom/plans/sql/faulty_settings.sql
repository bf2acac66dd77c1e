-- Settings rows that the jobs would ignore or misread, per household, table and problem.
WITH days AS (
    SELECT ledger_id,
        try_strptime(trim(regexp_replace(start_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y') AS first_day,
        try_strptime(trim(regexp_replace(end_date, '^\s*[A-Za-z]+\s*,', '')), '%m/%d/%y') AS last_day
    FROM trips
), splits AS (
    SELECT ledger_id, TRY_CAST(share AS DECIMAL(9,6)) AS share FROM savings_splits
    QUALIFY try_strptime(date_started, '%m/%d/%y') = max(try_strptime(date_started, '%m/%d/%y')) OVER (PARTITION BY ledger_id)
), found AS (
    SELECT ledger_id, 'merchant_rules' AS table_name, 'blank store' AS problem FROM merchant_rules WHERE coalesce(trim(store), '') = ''
    UNION ALL SELECT ledger_id, 'trips', 'no days' FROM days WHERE coalesce(last_day < first_day, TRUE)
    UNION ALL SELECT ledger_id, 'budget_lines', 'unknown type' FROM budget_lines WHERE coalesce(type NOT IN ('Static', 'Varies'), TRUE)
    UNION ALL SELECT ledger_id, 'budget_lines', 'no amount' FROM budget_lines
        WHERE TRY_CAST(regexp_replace(budget, '[$, ]', '', 'g') AS DECIMAL(18,2)) IS NULL
    UNION ALL SELECT ledger_id, 'key_days', 'no day' FROM key_days
        WHERE coalesce(TRY_CAST(trim(day_of_month) AS INTEGER) NOT BETWEEN 1 AND 31, TRUE)
    UNION ALL SELECT ledger_id, 'savings_splits', 'total not 1' FROM splits QUALIFY coalesce(sum(share) OVER (PARTITION BY ledger_id), 0) <> 1
    UNION ALL SELECT ledger_id, 'goal_lines', 'no amount' FROM goal_lines
        WHERE TRY_CAST(regexp_replace(monthly, '[$, ]', '', 'g') AS DECIMAL(18,2)) IS NULL
    UNION ALL SELECT ledger_id, 'description_aliases', 'unknown category' FROM description_aliases
        WHERE NOT EXISTS (SELECT 1 FROM category_paths WHERE mapping IN (level1, level2, level3))
    UNION ALL SELECT a.ledger_id, 'description_aliases', 'several mappings' FROM description_aliases a
        WHERE EXISTS (SELECT 1 FROM description_aliases b WHERE a.ledger_id = b.ledger_id AND a.description = b.description AND a.mapping <> b.mapping)
)
SELECT ledger_id, table_name, problem, count(*) AS n_rows FROM found GROUP BY ALL
