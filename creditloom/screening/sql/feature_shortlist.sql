-- The features from the strongest on, each weak, redundant with one selected before it, or selected.
-- uses: screening_report, feature_rank_correlations
WITH RECURSIVE ranked AS (
    SELECT feature, accuracy_ratio,
           (row_number() OVER (ORDER BY accuracy_ratio DESC NULLS LAST, feature))::INT AS feature_rank,
           (SELECT list(if(feature_a = feature, feature_b, feature_a)) FROM feature_rank_correlations
            WHERE feature IN (feature_a, feature_b) AND abs(correlation) > 0.7) AS alike
    FROM screening_report
), decided (feature_rank, selected, rival, decision) AS (
    SELECT 0, []::VARCHAR[], NULL::VARCHAR, NULL::VARCHAR
    UNION ALL
    SELECT feature_rank, if(verdict = 'selected', list_append(selected, feature), selected), first_alike, verdict
    FROM (SELECT ranked.*, selected, list_filter(selected, lambda name: list_contains(alike, name))[1] AS first_alike,
                 CASE WHEN coalesce(accuracy_ratio, 0) < 0.05 THEN 'weak' WHEN first_alike IS NULL THEN 'selected'
                      ELSE 'redundant' END AS verdict
          FROM decided JOIN ranked ON ranked.feature_rank = decided.feature_rank + 1)
)
SELECT feature, accuracy_ratio, feature_rank, decision, if(decision = 'redundant', rival, NULL) AS redundant_with
FROM ranked JOIN decided USING (feature_rank)
