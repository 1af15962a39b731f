-- Each cohort loan with all earlier workbook months of its borrower.
-- uses: development_base, workbook_borrower_months
SELECT loan_code, borrower_id, date, date_diff('month', date, created_at::DATE)::INT AS month_offset,
       months.* EXCLUDE (borrower_id, date, n_account_months)
FROM development_base JOIN workbook_borrower_months months USING (borrower_id)
WHERE month_offset >= 1
