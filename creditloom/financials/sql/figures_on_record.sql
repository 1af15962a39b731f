-- One figure per borrower, period and metric as on record at each of the borrower's decisions, and today
-- (known_at is infinity).
-- uses: development_base, statement_versions, label_mappings
WITH viewpoints AS (
    SELECT borrower_id, created_at AS known_at FROM development_base
    UNION
    SELECT borrower_id, 'infinity'::TIMESTAMP FROM loans
), current_lines AS (
    SELECT known_at, statement, borrower_id, date, financial_metric, loan_code, label, value, created_at
    FROM statement_versions
    JOIN label_mappings USING (statement, label)
    JOIN loans USING (loan_code)
    JOIN viewpoints USING (borrower_id)
    WHERE financial_metric IS NOT NULL AND country_code = 'SG' AND coalesce(created_time, 'infinity') <= known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, statement, loan_code, date, label
                               ORDER BY created_time DESC NULLS FIRST, value DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (created_at)
FROM current_lines
QUALIFY row_number() OVER (
    PARTITION BY known_at, statement, borrower_id, date, financial_metric
    ORDER BY created_at DESC NULLS FIRST, loan_code DESC, label != replace(financial_metric, '_', ' '), label) = 1
