-- Lines each load sets aside for a bad date or amount, per household, source and export file.
WITH card AS (
    SELECT DISTINCT ledger_id, export_id, row_no, 'card' AS source,
        CASE WHEN regexp_matches(transaction_date, '^\d{2}/\d{2}/\d{4}$')
             THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM card_rows
), bank AS (
    SELECT DISTINCT ledger_id, export_id, row_no, 'bank' AS source,
        CASE WHEN regexp_matches(date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM bank_rows
), broker AS (
    SELECT DISTINCT ledger_id, export_id, row_no, 'broker' AS source,
        CASE WHEN regexp_matches(run_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(run_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM broker_rows
), lines AS (
    SELECT * FROM card UNION ALL SELECT * FROM bank UNION ALL SELECT * FROM broker
)
SELECT ledger_id, source, export_id,
    count(*) AS n_lines,
    count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
    count(*) FILTER (WHERE amount IS NULL) AS n_bad_amount
FROM lines
WHERE date IS NULL OR amount IS NULL
GROUP BY ledger_id, source, export_id
