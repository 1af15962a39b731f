-- Each cohort loan with its label and the 37 screened features.
-- uses: bank_features, loan_ratios, grade_features, bureau_features
SELECT *, list_count([*COLUMNS(* EXCLUDE (loan_code, borrower_id, product_id, created_at, def_ind))])::INT AS n_features
FROM (SELECT *
      FROM (SELECT loan_code, borrower_id, product_id, created_at, def_ind, COLUMNS('_l6m$') FROM bank_features)
      JOIN (SELECT * EXCLUDE (side, def_ind, date) FROM loan_ratios WHERE side = 'hindsight') USING (loan_code)
      JOIN (SELECT loan_code, COLUMNS('_score$|_employees$') FROM grade_features) USING (loan_code)
      JOIN (SELECT loan_code, COLUMNS('_l6m$') FROM bureau_features) USING (loan_code))
