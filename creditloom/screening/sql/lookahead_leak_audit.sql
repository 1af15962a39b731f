-- How the financial ratios and their accuracy ratios differ with and without hindsight.
-- uses: feature_directions, loan_ratios
WITH risks AS (
    SELECT side, loan_code, def_ind, feature, round(value, 6) * if(higher_is_better, -1, 1) AS risk
    FROM (SELECT * FROM loan_ratios
          UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (side, loan_code, def_ind, date)))))
    JOIN feature_directions USING (feature)
), sides AS (
    SELECT *
    FROM (SELECT *, rank() OVER rising + count(*) OVER rising AS place
          FROM risks WINDOW rising AS (PARTITION BY side, feature ORDER BY risk))
    PIVOT (max(risk) AS risk, max(place) AS place FOR side IN ('hindsight', 'known')
           GROUP BY feature, loan_code, def_ind)
)
SELECT feature, count(hindsight_risk) FILTER (known_risk IS NULL) AS n_hindsight_only,
       count(known_risk) FILTER (hindsight_risk IS NULL) AS n_known_only,
       count(*) FILTER (hindsight_risk != known_risk) AS n_changed,
       count(*) FILTER (hindsight_risk = known_risk) AS n_same,
       (avg(hindsight_place) FILTER (def_ind = 1) - avg(hindsight_place) FILTER (def_ind = 0)) / count(hindsight_place)
           AS accuracy_ratio_hindsight,
       (avg(known_place) FILTER (def_ind = 1) - avg(known_place) FILTER (def_ind = 0)) / count(known_place)
           AS accuracy_ratio_known
FROM feature_directions LEFT JOIN sides USING (feature)
WHERE family = 'financial'
GROUP BY feature
