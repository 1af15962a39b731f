-- The correlation of every two features' ranks over the loans that have both.
-- uses: feature_directions, ranked_values
WITH present AS (
    SELECT loan_code, feature, mid_rank FROM ranked_values WHERE risk IS NOT NULL
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, corr(a.mid_rank, b.mid_rank) AS pearson
    FROM present a JOIN present b ON a.loan_code = b.loan_code AND a.feature < b.feature
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_both, nullif(pearson, 'nan') AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b
      FROM feature_directions a JOIN feature_directions b ON a.feature < b.feature)
LEFT JOIN measured USING (feature_a, feature_b)
