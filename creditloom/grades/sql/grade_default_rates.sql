-- The default rate at each step of the grade scales.
-- uses: grade_features
SELECT *, coalesce(default_rate < lag(if(score > 0, default_rate, NULL)) OVER (PARTITION BY feature ORDER BY score),
                   FALSE) AS is_inversion
FROM (SELECT feature, coalesce(step, 0) AS score, count(*) AS n_loans, sum(def_ind)::BIGINT AS n_default,
             sum(def_ind) / count(*) AS default_rate
      FROM grade_features UNPIVOT INCLUDE NULLS (step FOR feature IN (COLUMNS('_score$')))
      GROUP BY ALL)
