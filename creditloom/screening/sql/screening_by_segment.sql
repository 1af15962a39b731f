-- The accuracy ratio of each feature per year and per product, from the gap between the labels' mean ranks.
-- uses: development_base, feature_values
WITH segmented AS (
    SELECT unnest(['year', 'product']) AS dimension, unnest([year(created_at), product_id])::VARCHAR AS segment,
           feature, risk, def_ind
    FROM feature_values JOIN development_base USING (loan_code, def_ind)
)
SELECT dimension, segment, feature,
       (avg(place) FILTER (def_ind = 1) - avg(place) FILTER (def_ind = 0)) / count(place) AS accuracy_ratio,
       count(place) FILTER (def_ind = 1) AS n_default, count(place) AS n_present, count(*) AS n_total
FROM (SELECT *, if(risk IS NULL, NULL, rank() OVER rising + count(*) OVER rising) AS place
      FROM segmented
      WINDOW rising AS (PARTITION BY dimension, segment, feature ORDER BY risk))
GROUP BY dimension, segment, feature
