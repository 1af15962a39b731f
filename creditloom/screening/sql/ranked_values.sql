-- Feature values with the number of smaller risks and, by the mean over ties, their rank.
-- uses: feature_values
SELECT *, if(risk IS NULL, NULL, rank() OVER (PARTITION BY feature ORDER BY risk) - 1) AS n_smaller,
       n_smaller + (count(*) OVER (PARTITION BY feature, risk) + 1) / 2 AS mid_rank,
       count(risk) OVER (PARTITION BY feature) AS n_ranked
FROM feature_values
