-- Every version of every balance-sheet and income-statement line that has a key.
SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
FROM (SELECT 'balance' AS statement, loan_code, date, level_3 AS label, value, created_time FROM balance_sheet
      UNION ALL
      SELECT 'income', loan_code, date, level_2, value, created_time FROM income_statement)
WHERE loan_code IS NOT NULL AND date IS NOT NULL AND label IS NOT NULL
