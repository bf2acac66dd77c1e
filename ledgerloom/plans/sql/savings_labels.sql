-- Labelled savings rows: descriptions kept, matched when they hold a kept text.
WITH typed AS (
    SELECT DISTINCT ledger_id, account_kind, export_id, row_no, file_time, description, type,
        CASE WHEN regexp_matches(date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM bank_rows
), ranked AS (
    SELECT *, first_value(export_id) OVER (
        PARTITION BY ledger_id, account_kind, date, amount ORDER BY file_time, export_id) AS first_export
    FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL
)
SELECT ledger_id, export_id, row_no, date, amount, type, description,
    coalesce(contains(description, 'ATM Fee Reimbursement') OR contains(description, 'Interest Paid'), false) AS matched
FROM ranked WHERE export_id = first_export AND account_kind = 'savings'
