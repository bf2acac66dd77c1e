-- Bank rows of files from 2024-01-01 on that equal no earlier row in every data column.
WITH typed AS (
    SELECT ledger_id, account_kind, export_id, row_no, file_time, description, type,
        CASE WHEN regexp_matches(date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
        TRY_CAST(regexp_replace(amount, '[$, ]', '', 'g') AS DECIMAL(18,2)) AS amount
    FROM bank_rows
), good AS (SELECT * FROM typed WHERE date IS NOT NULL AND amount IS NOT NULL)
SELECT i.export_id, i.row_no, i.ledger_id, i.account_kind, i.date, i.description, i.amount, i.type
FROM good i
WHERE i.file_time >= TIMESTAMP '2024-01-01 00:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM good h WHERE h.file_time < TIMESTAMP '2024-01-01 00:00:00'
      AND h.ledger_id IS NOT DISTINCT FROM i.ledger_id AND h.account_kind IS NOT DISTINCT FROM i.account_kind
      AND h.date IS NOT DISTINCT FROM i.date AND h.description IS NOT DISTINCT FROM i.description
      AND h.amount IS NOT DISTINCT FROM i.amount AND h.type IS NOT DISTINCT FROM i.type)
