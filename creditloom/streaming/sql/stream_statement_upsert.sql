-- The current statement lines once all versions have arrived.
-- uses: statement_latest_lines
SELECT * FROM statement_latest_lines
