-- The accuracy ratio of each workbook feature, positive where higher is riskier. The blank row keeps every
-- feature listed when the cohort is empty.
-- uses: workbook_features
SELECT feature,
       (avg(place) FILTER (def_ind = 1) - avg(place) FILTER (def_ind = 0)) / count(place) AS raw_accuracy_ratio,
       count(place) FILTER (def_ind = 1) AS n_default, count(place) AS n_present, count(loan_code) AS n_total
FROM (SELECT *, if(value IS NULL, NULL, rank() OVER rising + count(*) OVER rising) AS place
      FROM (SELECT * FROM workbook_features UNION ALL BY NAME SELECT NULL AS loan_code)
      UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_l6m$')))
      WINDOW rising AS (PARTITION BY feature ORDER BY round(value, 6)))
GROUP BY feature
