-- The bank features ranked by accuracy ratio.
-- uses: screening_report
SELECT * EXCLUDE (family, higher_is_better),
       (row_number() OVER (ORDER BY accuracy_ratio DESC NULLS LAST, feature))::INT AS feature_rank
FROM screening_report
WHERE family = 'bank'
