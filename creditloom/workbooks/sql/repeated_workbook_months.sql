-- Account months that several files report. It needs workbook_account_months as a table.
SELECT bank_name, account_number, date_trunc('month', date)::DATE AS month_start, count(DISTINCT path) AS n_files,
       count(DISTINCT credit_officer) AS n_officers, min(total_amt_credit_txn) AS min_credit,
       max(total_amt_credit_txn) AS max_credit, last(path ORDER BY modified_at, path) AS latest_path
FROM workbook_account_months JOIN bank_workbooks USING (path)
WHERE bank_name IS NOT NULL AND account_number IS NOT NULL
GROUP BY ALL
HAVING n_files > 1
