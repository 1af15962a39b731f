-- The current version of each statement line.
-- uses: statement_versions
SELECT *, count(*) OVER (PARTITION BY statement, loan_code, date, label) AS n_versions
FROM statement_versions
QUALIFY row_number() OVER (PARTITION BY statement, loan_code, date, label
                           ORDER BY created_time DESC NULLS FIRST, value DESC NULLS LAST) = 1
