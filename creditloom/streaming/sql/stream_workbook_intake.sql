-- The borrowers' months once all workbooks have arrived.
-- uses: workbook_borrower_months
SELECT * FROM workbook_borrower_months
