-- Utility cost per household, utility and year from each month's final download, with the year before.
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
), yearly AS (
    SELECT ledger_id, utility, CAST(year(month) AS INTEGER) AS year, sum(amount) AS total, count(*) AS n_months
    FROM final GROUP BY ALL
)
SELECT y.ledger_id, y.utility, y.year, CAST(y.total AS DECIMAL(18,2)) AS total, y.n_months,
    CAST(p.total AS DECIMAL(18,2)) AS prev_total
FROM yearly y
LEFT JOIN yearly p ON p.ledger_id = y.ledger_id AND p.utility = y.utility AND p.year = y.year - 1
