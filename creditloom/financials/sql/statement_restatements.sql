-- Lines that a borrower reported differently with different loans.
-- uses: statement_latest_lines
SELECT statement, borrower_id, date, label, count(*) AS n_loans, count(DISTINCT value) AS n_values,
       first(loan_code ORDER BY created_at, loan_code) AS earliest_loan_code,
       first(value ORDER BY created_at, loan_code) AS earliest_value,
       last(loan_code ORDER BY created_at, loan_code) AS latest_loan_code,
       last(value ORDER BY created_at, loan_code) AS latest_value,
       (latest_value - earliest_value) / nullif(abs(earliest_value), 0) AS relative_change
FROM statement_latest_lines JOIN loans USING (loan_code)
WHERE value IS NOT NULL AND country_code = 'SG' AND borrower_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY statement, borrower_id, date, label
HAVING n_values > 1
