-- The cohort with 21 six-month features from its bank statements.
-- uses: development_base, bank_windows
SELECT * EXCLUDE (kind, as_of, n_observations)
FROM development_base LEFT JOIN (SELECT * FROM bank_windows WHERE kind = 'by_date') USING (loan_code)
