-- The workbook features beside the key statement features.
-- uses: workbook_features, bank_features
SELECT * FROM workbook_features JOIN (SELECT loan_code, COLUMNS('_l6m$') FROM bank_features) USING (loan_code)
