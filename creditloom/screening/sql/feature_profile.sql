-- The distribution of each feature per label.
-- uses: feature_values
SELECT * EXCLUDE (sorted), sorted[(n_finite + 99) // 100] AS p01, sorted[(25 * n_finite + 99) // 100] AS p25,
       sorted[(50 * n_finite + 99) // 100] AS p50, sorted[(75 * n_finite + 99) // 100] AS p75,
       sorted[(99 * n_finite + 99) // 100] AS p99
FROM (SELECT feature, def_ind, count(*) FILTER (value IS NULL) AS n_missing,
             count(*) FILTER (isinf(value)) AS n_infinite, count(finite) AS n_finite, min(finite) AS min_value,
             max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_value,
             list(finite ORDER BY finite) AS sorted
      FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM feature_values)
      GROUP BY feature, def_ind)
