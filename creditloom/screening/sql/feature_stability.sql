-- The population stability index of each feature, 2019 against the years before.
-- uses: development_base, feature_directions, feature_values
WITH placed AS (
    SELECT feature, risk, created_at < TIMESTAMP '2019-01-01' AS is_earlier,
           count(if(is_earlier, risk, NULL)) OVER (PARTITION BY feature ORDER BY risk)
               - count(if(is_earlier, risk, NULL)) OVER (PARTITION BY feature, risk) AS n_smaller,
           count(if(is_earlier, risk, NULL)) OVER (PARTITION BY feature) AS n_base
    FROM feature_values JOIN development_base USING (loan_code)
), bins AS (
    SELECT feature, count_if(is_earlier) AS earlier, count_if(NOT is_earlier) AS recent,
           (earlier + 0.5) / nullif(sum(earlier) OVER (PARTITION BY feature), 0) AS e,
           (recent + 0.5) / nullif(sum(recent) OVER (PARTITION BY feature), 0) AS r
    FROM placed
    GROUP BY feature, CASE WHEN risk IS NULL THEN -1 WHEN n_base = 0 THEN 0 ELSE least(10 * n_smaller // n_base, 9) END
)
SELECT feature, coalesce(sum(earlier), 0)::BIGINT AS n_earlier, coalesce(sum(recent), 0)::BIGINT AS n_recent,
       sum((r - e) * ln(r / e)) AS stability_index
FROM feature_directions LEFT JOIN bins USING (feature)
GROUP BY feature
