-- The screened features in long form, also turned so that higher is riskier.
-- uses: loan_feature_matrix, feature_directions
SELECT loan_code, family, feature, def_ind, value, round(value, 6) * if(higher_is_better, -1, 1) + 0 AS risk
FROM (SELECT * FROM loan_feature_matrix UNPIVOT INCLUDE NULLS (value FOR feature IN (
          COLUMNS(* EXCLUDE (loan_code, borrower_id, product_id, created_at, def_ind, n_features)))))
JOIN feature_directions USING (feature)
