-- Today's figures and ratios per borrower and period.
-- uses: ratios_on_record
SELECT * EXCLUDE (known_at) FROM ratios_on_record WHERE isinf(known_at)
