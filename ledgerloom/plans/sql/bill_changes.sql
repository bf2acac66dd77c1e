-- Utility bill months whose download sums differ, with the first and final sum.
WITH typed AS (
    SELECT DISTINCT ledger_id, utility, export_id, row_no, file_time,
        CASE WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(bill_date, '%m/%d/%Y')::DATE
             WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{2}$') THEN try_strptime(bill_date, '%m/%d/%y')::DATE END AS date,
        coalesce(TRY_CAST(regexp_replace(charges, '[$, ]', '', 'g') AS DECIMAL(18,2)), 0) AS charges
    FROM utility_rows
), sums AS (
    SELECT ledger_id, utility, CAST(date_trunc('month', date) AS DATE) AS month, export_id, file_time, sum(charges) AS amount
    FROM typed WHERE date IS NOT NULL GROUP BY ALL
)
SELECT ledger_id, utility, month,
    CAST(arg_min(amount, (file_time, export_id)) AS DECIMAL(18,2)) AS first_amount,
    CAST(arg_max(amount, (file_time, export_id)) AS DECIMAL(18,2)) AS final_amount,
    count(*) AS n_downloads
FROM sums GROUP BY ALL HAVING min(amount) <> max(amount)
