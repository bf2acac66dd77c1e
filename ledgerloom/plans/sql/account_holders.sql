-- Holder and plain account name of every distinct account text.
SELECT account,
    CASE WHEN starts_with(account, 'PA ') THEN 'PA' WHEN starts_with(account, 'PB ') THEN 'PB' ELSE 'Both' END AS holder,
    CASE WHEN starts_with(account, 'PA ') THEN replace(account, 'PA ', '')
         WHEN starts_with(account, 'PB ') THEN replace(account, 'PB ', '') ELSE account END AS account_name
FROM (SELECT DISTINCT account FROM broker_rows)
