-- Brokerage activity: rows of a (date, account, action, symbol, quantity, amount) key only from its first file.
WITH typed AS (
    SELECT DISTINCT ledger_id, export_id, row_no, file_time, account, action, symbol,
        CASE WHEN regexp_matches(run_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(run_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(quantity, '[$, ]', '', 'g') AS DECIMAL(18,6)) AS quantity,
        TRY_CAST(regexp_replace(price, '[$, ]', '', 'g') AS DECIMAL(18,6)) AS price,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM broker_rows
), good AS (
    SELECT * FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
), ranked AS (
    SELECT *, first_value(export_id) OVER (
        PARTITION BY ledger_id, date, account, action, symbol, quantity, amount ORDER BY file_time, export_id) AS first_export
    FROM good
)
SELECT ledger_id, export_id, row_no, date, account, action, symbol, quantity, price, amount
FROM ranked WHERE export_id = first_export
