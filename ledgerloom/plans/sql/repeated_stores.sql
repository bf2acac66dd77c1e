-- Stores listed more than once in a household's rules (after dropping repeated rows), with their categories.
SELECT ledger_id, store, count(*) AS n_rules, list_sort(list_distinct(list(category))) AS categories
FROM (SELECT DISTINCT ledger_id, store, category, sub_category, note FROM merchant_rules)
GROUP BY ledger_id, store HAVING count(*) > 1
