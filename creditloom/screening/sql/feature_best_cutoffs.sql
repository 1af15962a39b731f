-- The cutoff with the greatest Kolmogorov-Smirnov separation per feature.
-- uses: feature_directions, feature_values
WITH candidates AS (
    SELECT feature, risk, sum(def_ind) OVER flagged AS hits, sum(1 - def_ind) OVER flagged AS false_alarms,
           sum(def_ind) OVER (PARTITION BY feature) AS bad, sum(1 - def_ind) OVER (PARTITION BY feature) AS good
    FROM feature_values
    WHERE risk IS NOT NULL
    WINDOW flagged AS (PARTITION BY feature ORDER BY risk DESC)
), best AS (
    SELECT feature, risk AS cutoff_risk, hits / bad - false_alarms / good AS separation,
           hits::BIGINT AS n_default_flagged, false_alarms::BIGINT AS n_repaid_flagged
    FROM candidates
    WHERE bad > 0 AND good > 0
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY hits * good - false_alarms * bad DESC, risk DESC) = 1
)
SELECT * EXCLUDE (family, higher_is_better) FROM feature_directions LEFT JOIN best USING (feature)
