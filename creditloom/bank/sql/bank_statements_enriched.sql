-- Statements with loan and company, less those dated after the loan.
-- uses: converted_statements
SELECT company_name, loans.id, borrower_id, dms_id, loan_code, bank, created_at::DATE AS created_at_date,
       date AS bank_statement_date, deposit, withdrawal, balance, currency, source, rate,
       deposit_sgd, withdrawal_sgd, balance_sgd
FROM converted_statements
LEFT JOIN loans USING (loan_code)
LEFT JOIN members ON members.id = borrower_id
WHERE (date > created_at::DATE) IS NOT TRUE
