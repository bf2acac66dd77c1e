-- Statement cycle (yyyy-MM) of each card transaction from the household's smallest closing day (0 if none).
WITH typed AS (
    SELECT DISTINCT ledger_id, export_id, row_no, file_time, description,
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
), closing AS (
    SELECT ledger_id, min(TRY_CAST(trim(day_of_month) AS INTEGER)) AS c
    FROM key_days WHERE category = 'Credit Card' GROUP BY ledger_id
)
SELECT export_id, row_no,
    strftime(CASE WHEN day(date) > coalesce(c, 0) THEN date_trunc('month', date) + INTERVAL 1 MONTH
                  ELSE date_trunc('month', date) END, '%Y-%m') AS cycle
FROM kept LEFT JOIN closing USING (ledger_id)
