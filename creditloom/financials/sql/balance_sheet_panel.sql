-- Today's balance sheets per borrower and period.
-- uses: balance_sheets_on_record
SELECT * EXCLUDE (known_at) FROM balance_sheets_on_record WHERE isinf(known_at)
