-- Each household's current savings split rows, with their total and whether it is exactly 1.
WITH s AS (
    SELECT ledger_id, bucket, TRY_CAST(regexp_replace(share, '[$, ]', '', 'g') AS DECIMAL(9,6)) AS share,
        try_strptime(date_started, '%m/%d/%y')::DATE AS date_started
    FROM savings_splits
), latest AS (
    SELECT * FROM s WHERE date_started = (SELECT max(date_started) FROM s s2 WHERE s2.ledger_id = s.ledger_id)
)
SELECT ledger_id, bucket, share, date_started,
    CAST(sum(share) OVER (PARTITION BY ledger_id) AS DECIMAL(9,6)) AS total,
    coalesce(sum(share) OVER (PARTITION BY ledger_id) = 1, false) AS valid
FROM latest
