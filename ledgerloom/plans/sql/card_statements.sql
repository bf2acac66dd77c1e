-- Card statements per household and statement cycle, from opening to closing balance.
WITH typed AS (
    SELECT DISTINCT ledger_id, export_id, row_no, file_time, description, type,
        CASE WHEN regexp_matches(transaction_date, '^\d{2}/\d{2}/\d{4}$')
             THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM card_rows
), kept AS (
    SELECT * FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
    QUALIFY export_id = first_value(export_id) OVER (PARTITION BY ledger_id, date, trim(description), amount ORDER BY file_time, export_id)
), closing_day AS (
    SELECT ledger_id, min(TRY_CAST(trim(day_of_month) AS INTEGER)) AS c
    FROM key_days WHERE category = 'Credit Card' GROUP BY ledger_id
), lines AS (
    SELECT ledger_id, type, amount,
        date_trunc('month', date) + CASE WHEN day(date) > coalesce(c, 0) THEN INTERVAL 1 MONTH ELSE INTERVAL 0 MONTH END AS month
    FROM kept LEFT JOIN closing_day USING (ledger_id)
), sums AS (
    SELECT ledger_id, month, count(*) AS n_txns,
        coalesce(sum(-amount) FILTER (type IS DISTINCT FROM 'Payment' AND amount < 0), 0) AS charges,
        coalesce(sum(amount) FILTER (type IS DISTINCT FROM 'Payment' AND amount > 0), 0) AS credits,
        coalesce(sum(amount) FILTER (type = 'Payment'), 0) AS payments
    FROM lines GROUP BY ALL
), months AS (
    SELECT ledger_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sums GROUP BY ledger_id
), every AS (
    SELECT ledger_id, month, coalesce(n_txns, 0) AS n_txns, coalesce(charges, 0) AS charges, coalesce(credits, 0) AS credits, coalesce(payments, 0) AS payments
    FROM months LEFT JOIN sums USING (ledger_id, month)
), closed AS (
    SELECT *, sum(charges - credits - payments) OVER (PARTITION BY ledger_id ORDER BY month) AS closing FROM every
)
SELECT ledger_id, strftime(month, '%Y-%m') AS cycle, closing - charges + credits + payments AS opening, charges, credits, payments, closing, n_txns
FROM closed
