-- Today's figure per borrower, period and metric, with its origin.
-- uses: figures_on_record
SELECT * EXCLUDE (known_at) FROM figures_on_record WHERE isinf(known_at)
