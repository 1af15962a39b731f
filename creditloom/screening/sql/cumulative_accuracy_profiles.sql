-- The share of defaults among each feature's riskiest 1 to 100 percent of loans.
-- uses: ranked_values
WITH tied AS (
    SELECT feature, n_ranked, n_ranked - n_smaller - count(*) AS n_riskier, count(*) AS n, sum(def_ind) AS n_default
    FROM ranked_values
    WHERE risk IS NOT NULL
    GROUP BY feature, n_ranked, n_smaller
    HAVING n_default > 0
)
SELECT feature, loan_percent,
       sum(n_default * greatest(0, least(1, (loan_percent * n_ranked / 100 - n_riskier) / n))) / sum(n_default)
           AS default_share
FROM (SELECT *, unnest(range(1, 101))::INT AS loan_percent FROM tied)
GROUP BY feature, loan_percent
