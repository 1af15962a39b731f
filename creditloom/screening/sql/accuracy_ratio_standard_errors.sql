-- Each accuracy ratio's standard error from the variance of the loans' placements.
-- uses: feature_values, screening_report
WITH placements AS (
    SELECT feature, def_ind,
           (sum(1 - def_ind) OVER rising - sum(1 - def_ind) OVER tied / 2)
               / nullif(sum(1 - def_ind) OVER (PARTITION BY feature), 0) AS among_repaid,
           (sum(def_ind) OVER falling - sum(def_ind) OVER tied / 2)
               / nullif(sum(def_ind) OVER (PARTITION BY feature), 0) AS among_defaulted
    FROM feature_values
    WHERE risk IS NOT NULL
    WINDOW rising AS (PARTITION BY feature ORDER BY risk), falling AS (PARTITION BY feature ORDER BY risk DESC),
           tied AS (PARTITION BY feature, risk)
), errors AS (
    SELECT feature, 2 * sqrt(var_samp(among_repaid) FILTER (def_ind = 1) / sum(def_ind)
                             + var_samp(among_defaulted) FILTER (def_ind = 0) / sum(1 - def_ind)) AS standard_error
    FROM placements
    GROUP BY feature
)
SELECT feature, accuracy_ratio, standard_error,
       if(standard_error IS NULL, NULL, greatest(accuracy_ratio - 1.96 * standard_error, -1)) AS lower_95,
       if(standard_error IS NULL, NULL, least(accuracy_ratio + 1.96 * standard_error, 1)) AS upper_95
FROM screening_report LEFT JOIN errors USING (feature)
