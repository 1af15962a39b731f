-- Statement deposits against workbook credits per cohort loan and lookback month.
-- uses: development_base, bank_statement_rollup, workbook_loan_months
SELECT *, CASE WHEN workbook_credit IS NULL THEN 'statement_only' WHEN statement_deposit IS NULL THEN 'workbook_only'
               WHEN abs(statement_deposit - workbook_credit)
                    <= 0.01 * greatest(abs(statement_deposit), abs(workbook_credit)) THEN 'agree'
               ELSE 'differ' END AS outcome
FROM (SELECT loan_code, month_offset, sum(deposit_sgd) AS statement_deposit
      FROM bank_statement_rollup SEMI JOIN development_base USING (loan_code) GROUP BY ALL)
FULL JOIN (SELECT loan_code, month_offset, sum(total_amt_credit_txn_sgd) AS workbook_credit
           FROM workbook_loan_months GROUP BY ALL) USING (loan_code, month_offset)
WHERE month_offset BETWEEN 1 AND 6
