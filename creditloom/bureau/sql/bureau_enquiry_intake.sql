-- The status and header of every bureau report.
-- uses: bureau_reports
SELECT * EXCLUDE (accounts, balances, blob), len(accounts)::INT AS n_accounts, len(balances)::INT AS n_balances
FROM bureau_reports
