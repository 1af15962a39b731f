-- The screening report with financial and bureau features from only what was entered by each decision.
-- uses: bank_features, grade_features, loan_ratios, development_base, subject_features, feature_directions
WITH risks AS (
    SELECT feature, def_ind, round(value, 6) * if(higher_is_better, -1, 1) AS risk
    FROM (SELECT *
          FROM (SELECT *
                FROM (SELECT * EXCLUDE (side, date) FROM loan_ratios WHERE side = 'known')
                JOIN (SELECT loan_code, COLUMNS('_l6m$') FROM bank_features) USING (loan_code)
                JOIN (SELECT loan_code, COLUMNS('_score$|_employees$') FROM grade_features) USING (loan_code)
                JOIN (SELECT loan_code, max(COLUMNS('_l6m$'))
                      FROM development_base LEFT JOIN subject_features ON feed = 'known' AND loan_id = id
                      GROUP BY loan_code) USING (loan_code))
          UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (loan_code, def_ind)))))
    JOIN feature_directions USING (feature)
)
SELECT family, feature, higher_is_better,
       (avg(place) FILTER (def_ind = 1) - avg(place) FILTER (def_ind = 0)) / count(place) AS accuracy_ratio,
       count(place) FILTER (def_ind = 1) AS n_default, count(place) AS n_present, count(def_ind) AS n_total
FROM feature_directions
LEFT JOIN (SELECT *, if(risk IS NULL, NULL, rank() OVER rising + count(*) OVER rising) AS place
           FROM risks WINDOW rising AS (PARTITION BY feature ORDER BY risk)) USING (feature)
GROUP BY family, feature, higher_is_better
