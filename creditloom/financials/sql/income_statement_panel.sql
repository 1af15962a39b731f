-- Today's income statements per borrower and period.
-- uses: income_statements_on_record
SELECT * EXCLUDE (known_at) FROM income_statements_on_record WHERE isinf(known_at)
