-- Export files that arrived more than 30 days after their latest parsable transaction date.
WITH f AS (
    SELECT 'card' AS source, export_id, ledger_id, file_time,
        CASE WHEN regexp_matches(transaction_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END AS d
    FROM card_rows
    UNION ALL
    SELECT 'bank', export_id, ledger_id, file_time,
        CASE WHEN regexp_matches(date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END
    FROM bank_rows
    UNION ALL
    SELECT 'broker', export_id, ledger_id, file_time,
        CASE WHEN regexp_matches(run_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(run_date, '%m/%d/%Y')::DATE END
    FROM broker_rows
), per AS (
    SELECT source, export_id, min(ledger_id) AS ledger_id, min(file_time) AS file_time, max(d) AS last_date
    FROM f GROUP BY source, export_id
)
SELECT source, export_id, ledger_id, file_time, last_date, CAST(date_diff('day', last_date, CAST(file_time AS DATE)) AS INTEGER) AS lag_days
FROM per WHERE last_date IS NOT NULL AND date_diff('day', last_date, CAST(file_time AS DATE)) > 30
