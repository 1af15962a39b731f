-- The key bank features from whole months, with resent rows counted once.
-- uses: development_base, bank_windows
SELECT loan_code, def_ind, coalesce(n_observations, 0) AS n_months, COLUMNS('_l6m$')
FROM development_base LEFT JOIN (SELECT * FROM bank_windows WHERE kind = 'by_month') USING (loan_code)
