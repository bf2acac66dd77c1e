-- Numbered distinct merchant categories per household, without blanks and Shopping.
SELECT ledger_id, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY category COLLATE "binary") AS INTEGER) AS choice_no, category
FROM (SELECT DISTINCT ledger_id, category FROM merchant_rules
      WHERE category IS NOT NULL AND trim(category) <> '' AND category <> 'Shopping')
