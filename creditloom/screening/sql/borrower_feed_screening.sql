-- The accuracy ratio of each key bureau feature as the borrower feed gives it.
-- uses: borrower_feed_loan_features, feature_directions
SELECT feature, (avg(place) FILTER (def_ind = 1) - avg(place) FILTER (def_ind = 0)) / count(place) AS accuracy_ratio,
       count(place) FILTER (def_ind = 1) AS n_default, count(place) AS n_present, count(def_ind) AS n_total
FROM feature_directions
LEFT JOIN (SELECT *, if(value IS NULL, NULL, rank() OVER rising + count(*) OVER rising) AS place
           FROM borrower_feed_loan_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_l6m$')))
           WINDOW rising AS (PARTITION BY feature ORDER BY round(value, 6))) USING (feature)
WHERE family = 'bureau'
GROUP BY feature
