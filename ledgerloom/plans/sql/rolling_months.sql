-- Whether each card transaction lies within the 13 calendar months ending at its household's latest month.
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
)
SELECT export_id, row_no,
    date_trunc('month', date) >= max(date_trunc('month', date)) OVER (PARTITION BY ledger_id) - INTERVAL 12 MONTH AS rolling12
FROM kept
