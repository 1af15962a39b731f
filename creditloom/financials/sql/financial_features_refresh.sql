-- Today's ratios of each cohort loan, beside the period that it used with only the lines entered before 2019.
-- uses: development_base, statement_versions, label_mappings, loan_ratios
WITH old_figures AS (
    SELECT borrower_id, date, value
    FROM statement_versions JOIN label_mappings USING (statement, label) JOIN loans USING (loan_code)
    WHERE financial_metric IS NOT NULL AND country_code = 'SG' AND created_time < TIMESTAMP '2019-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY statement, borrower_id, date, financial_metric
        ORDER BY created_at DESC NULLS FIRST, loan_code DESC, label != replace(financial_metric, '_', ' '), label,
                 created_time DESC, value DESC NULLS LAST) = 1
), old_periods AS (
    SELECT loan_code, max(date) AS date_before
    FROM development_base JOIN old_figures USING (borrower_id)
    WHERE value IS NOT NULL AND date <= created_at
    GROUP BY loan_code
)
SELECT loan_code, date_before, loan_ratios.* EXCLUDE (side, loan_code, def_ind)
FROM loan_ratios LEFT JOIN old_periods USING (loan_code)
WHERE side = 'hindsight'
