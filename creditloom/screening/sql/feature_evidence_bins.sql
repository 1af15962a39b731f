-- Each feature's deciles and missing bin, with weight of evidence and information value.
-- uses: development_base, ranked_values
SELECT * EXCLUDE (bad, good), ln(good / bad) AS woe,
       sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM (SELECT feature, coalesce(1 + 10 * n_smaller // n_ranked, 0)::INT AS bin_no, min(risk) AS min_risk,
             max(risk) AS max_risk, sum(def_ind)::BIGINT AS n_default, sum(1 - def_ind)::BIGINT AS n_repaid,
             (n_default + 0.5) / (SELECT nullif(sum(def_ind), 0) FROM development_base) AS bad,
             (n_repaid + 0.5) / (SELECT nullif(sum(1 - def_ind), 0) FROM development_base) AS good
      FROM ranked_values
      GROUP BY feature, bin_no)
