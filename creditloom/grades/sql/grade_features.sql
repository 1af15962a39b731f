-- The cohort with its worst grade scores and lowest employee count.
-- uses: development_base
WITH scored AS (
    SELECT loan_code, brc_number_of_employees AS staff, list_transform(
        [brc_credit_payment_grade, bri_payment_grade_1, bri_payment_grade_2, cbs_risk_grade_1, cbs_risk_grade_2],
        lambda grade: coalesce(
            list_position(['STRONG', 'GOOD', 'FAIR', 'MARGINAL', 'WEAK', 'POOR'], grade),
            list_position(['AA', 'BB', 'CC', 'DD', 'EE', 'FF', 'GG', 'HH'], grade),
            CASE WHEN grade IN ('CX', 'GX', 'HX', 'HZ') THEN 9 END)) AS score
    FROM grades
), worst AS (
    SELECT loan_code, max(score[1]) AS brc_credit_payment_grade_score,
           max(if(score[3] > score[2], score[3], score[2])) AS bri_payment_grade_score,
           max(if(score[5] > score[4], score[5], score[4])) AS cbs_risk_grade_score,
           min(try_cast(staff AS DOUBLE)) FILTER (regexp_full_match(staff, ' *[+-]?[0-9]+([.][0-9]+)? *'))
               AS brc_number_of_employees
    FROM scored
    GROUP BY loan_code
)
SELECT * FROM development_base LEFT JOIN worst USING (loan_code)
