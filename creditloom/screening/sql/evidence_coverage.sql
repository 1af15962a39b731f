-- Loans and defaults per combination of kinds of evidence.
-- uses: feature_values, workbook_features
SELECT has_bank, has_workbook, has_financial, has_grade, has_bureau, count(*) AS n_loans,
       sum(def_ind)::BIGINT AS n_default, avg(def_ind) AS default_rate
FROM feature_values PIVOT (
    bool_or(value IS NOT NULL) FOR family IN (
        'bank' AS has_bank, 'financial' AS has_financial, 'grade' AS has_grade, 'bureau' AS has_bureau)
    GROUP BY loan_code, def_ind)
JOIN (SELECT loan_code, list_count([*COLUMNS('^total_|^average_|^pct_')]) > 0 AS has_workbook
      FROM workbook_features) USING (loan_code)
GROUP BY ALL
