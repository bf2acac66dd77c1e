-- Monthly electric and water bills per household: each month's sum from the latest download holding it.
WITH typed AS (
    SELECT DISTINCT ledger_id, utility, export_id, row_no, file_time,
        CASE WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(bill_date, '%m/%d/%Y')::DATE
             WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{2}$') THEN try_strptime(bill_date, '%m/%d/%y')::DATE END AS date,
        coalesce(TRY_CAST(regexp_replace(charges, '[$, ]', '', 'g') AS DECIMAL(18,2)), 0) AS charges
    FROM utility_rows
), sums AS (
    SELECT ledger_id, utility, CAST(date_trunc('month', date) AS DATE) AS month, export_id, file_time, sum(charges) AS amount
    FROM typed WHERE date IS NOT NULL GROUP BY ALL
), final AS (
    SELECT ledger_id, utility, month, arg_max(amount, (file_time, export_id)) AS amount FROM sums GROUP BY ALL
)
SELECT e.ledger_id, e.month, CAST(e.amount AS DECIMAL(18,2)) AS electric, CAST(w.amount AS DECIMAL(18,2)) AS water
FROM final e LEFT JOIN final w ON w.ledger_id = e.ledger_id AND w.month = e.month AND w.utility = 'water'
WHERE e.utility = 'electric'
