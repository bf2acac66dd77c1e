-- Card transactions per household: resent files once, rows of a key only from its first file.
WITH typed AS (
    SELECT DISTINCT ledger_id, export_id, row_no, file_time, description, type,
        CASE WHEN regexp_matches(transaction_date, '^\d{2}/\d{2}/\d{4}$')
             THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM card_rows
), good AS (
    SELECT *, trim(description) AS k FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
), ranked AS (
    SELECT *, first_value(export_id) OVER (
        PARTITION BY ledger_id, date, k, amount ORDER BY file_time, export_id) AS first_export
    FROM good
)
SELECT ledger_id, export_id, row_no, date, description, type, amount, file_time
FROM ranked WHERE export_id = first_export
