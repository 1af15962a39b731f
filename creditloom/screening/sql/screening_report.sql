-- The accuracy ratio of each feature from the rank sum of the defaulted loans, with its coverage.
-- uses: feature_directions, ranked_values
SELECT family, feature, higher_is_better,
       (2 * rank_sum - n_default * (n_present + 1)) / nullif(n_default * (n_present - n_default), 0) AS accuracy_ratio,
       n_default, n_present, n_total
FROM (SELECT listed.*, sum(mid_rank * def_ind) AS rank_sum, count(risk) FILTER (def_ind = 1) AS n_default,
             count(risk) AS n_present, count(loan_code) AS n_total
      FROM feature_directions listed LEFT JOIN ranked_values USING (feature)
      GROUP BY ALL)
