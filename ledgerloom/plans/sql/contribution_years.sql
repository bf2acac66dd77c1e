-- Contributions, transfers and dividends per household, calendar year, holder, account and action.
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
        CASE WHEN len(w) >= 4 AND lower(array_to_string(w[1:4], ' ')) = 'electronic funds transfer paid' THEN 'Transfer Out'
             WHEN len(w) >= 4 AND lower(array_to_string(w[1:4], ' ')) = 'electronic funds transfer received' THEN 'Transfer In'
             WHEN lower(w[1]) = 'reinvestment' THEN 'Reinvestment Leg'
             WHEN len(w) >= 2 AND lower(w[1] || ' ' || w[2]) = 'dividend reinvested' THEN 'Reinvestment Leg'
             WHEN len(w) >= 2 AND lower(w[1] || ' ' || w[2]) = 'dividend received' THEN 'Dividend Reinvested'
             WHEN len(w) >= 2 AND lower(w[1] || ' ' || w[2]) = 'cash contribution' THEN 'Added Money' END AS activity,
        CASE WHEN starts_with(account, 'PA ') THEN 'PA' WHEN starts_with(account, 'PB ') THEN 'PB' ELSE 'Both' END AS holder,
        CASE WHEN starts_with(account, 'PA ') THEN replace(account, 'PA ', '')
             WHEN starts_with(account, 'PB ') THEN replace(account, 'PB ', '') ELSE account END AS account_name
    FROM words
)
SELECT ledger_id, CAST(year(date) AS INTEGER) AS year, holder, account_name AS account, activity AS action,
    CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(*) AS n_rows
FROM named
WHERE activity IN ('Added Money', 'Transfer In', 'Transfer Out', 'Dividend Reinvested')
GROUP BY ledger_id, CAST(year(date) AS INTEGER), holder, account_name, activity
