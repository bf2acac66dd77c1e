-- Yearly plan per household and group, with its percentage of gross pay.
WITH g AS (
    SELECT ledger_id, CASE WHEN category = 'Monthly' THEN 'Paycheck' ELSE category END AS category, bucket,
        TRY_CAST(regexp_replace(monthly, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS monthly
    FROM goal_lines WHERE category IS DISTINCT FROM 'Yearly'
), c AS (
    SELECT ledger_id, monthly * 12 AS yearly,
        CASE WHEN category = 'Paycheck' AND bucket = 'Total' THEN 'Gross Pay'
             WHEN category IN ('Retirement', 'Extra Investing', 'Crypto') THEN 'Investing'
             WHEN category = 'Cash Savings' THEN 'Savings'
             WHEN category IN ('Needs', 'Wants') THEN category END AS grp
    FROM g WHERE monthly IS NOT NULL
), s AS (
    SELECT ledger_id, grp, CAST(sum(yearly) AS DECIMAL(18,2)) AS yearly FROM c GROUP BY ALL
)
SELECT s.ledger_id, s.grp AS category, s.yearly,
    CASE WHEN gp.yearly <> 0 THEN CAST(s.yearly AS DOUBLE) * 100 / CAST(gp.yearly AS DOUBLE) END AS percentage
FROM s LEFT JOIN s gp ON gp.ledger_id = s.ledger_id AND gp.grp = 'Gross Pay'
WHERE s.grp IS DISTINCT FROM 'Gross Pay'
