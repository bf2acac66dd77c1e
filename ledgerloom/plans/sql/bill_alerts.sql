-- Utilities whose bill day has passed on 2024-06-25 without a bill from June 2024.
WITH bills AS (
    SELECT ledger_id, lower(utility) AS u,
        max(CASE WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(bill_date, '%m/%d/%Y')::DATE
                 WHEN regexp_matches(bill_date, '^\d{1,2}/\d{1,2}/\d{2}$') THEN try_strptime(bill_date, '%m/%d/%y')::DATE END) AS latest_bill
    FROM utility_rows GROUP BY ALL
), days AS (
    SELECT ledger_id, category AS utility, TRY_CAST(trim(day_of_month) AS INTEGER) AS bill_day
    FROM key_days WHERE category IN ('Electric', 'Water')
)
SELECT d.ledger_id, d.utility, min(d.bill_day) AS bill_day, max(b.latest_bill) AS latest_bill
FROM days d LEFT JOIN bills b ON b.ledger_id = d.ledger_id AND b.u = lower(d.utility)
WHERE d.bill_day IS NOT NULL AND 25 > d.bill_day
  AND (b.latest_bill IS NULL OR date_trunc('month', b.latest_bill) <> DATE '2024-06-01')
GROUP BY d.ledger_id, d.utility
