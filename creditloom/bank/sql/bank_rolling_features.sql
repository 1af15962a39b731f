-- The key bank features as of the month after each statement month.
-- uses: bank_windows
SELECT loan_code, as_of AS as_of_month, n_observations, COLUMNS('_l6m$') FROM bank_windows WHERE kind = 'rolling'
