-- Days whose dividends and reinvestment legs do not cancel out, per household, account and symbol.
WITH typed AS (
    SELECT DISTINCT ledger_id, export_id, row_no, file_time, account, action, symbol,
        CASE WHEN regexp_matches(run_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(run_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(quantity, '[$, ]', '', 'g') AS DECIMAL(18,6)) AS quantity,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM broker_rows
), ranked AS (
    SELECT *, first_value(export_id) OVER (
        PARTITION BY ledger_id, date, account, action, symbol, quantity, amount ORDER BY file_time, export_id) AS first_export
    FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
), words AS (
    SELECT *, regexp_split_to_array(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+') AS w
    FROM ranked WHERE export_id = first_export
), named AS (
    SELECT *,
        CASE WHEN lower(w[1]) = 'reinvestment' THEN 'Dividend Reinvested'
             WHEN len(w) >= 2 AND lower(w[1] || ' ' || w[2]) = 'dividend reinvested' THEN 'Dividend Reinvested'
             WHEN len(w) >= 2 AND lower(w[1] || ' ' || w[2]) = 'dividend received' THEN 'Dividend Received' END AS activity
    FROM words
)
SELECT ledger_id, date, account, symbol,
    CAST(coalesce(sum(amount) FILTER (WHERE activity = 'Dividend Received'), 0) AS DECIMAL(18,2)) AS received,
    CAST(coalesce(sum(amount) FILTER (WHERE activity = 'Dividend Reinvested'), 0) AS DECIMAL(18,2)) AS reinvested
FROM named
WHERE activity IS NOT NULL
GROUP BY ledger_id, date, account, symbol
HAVING coalesce(sum(amount) FILTER (WHERE activity = 'Dividend Received'), 0)
     + coalesce(sum(amount) FILTER (WHERE activity = 'Dividend Reinvested'), 0) <> 0
