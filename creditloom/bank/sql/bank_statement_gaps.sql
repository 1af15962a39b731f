-- The missing and the split lookback months of each cohort loan.
-- uses: development_base
WITH months AS (
    SELECT loan.loan_code, age, count(DISTINCT s.date) AS n_dates
    FROM (SELECT *, unnest(range(1, 7)) AS age FROM development_base) loan
    LEFT JOIN bank_statements s ON s.loan_code = loan.loan_code AND date_diff('month', s.date, created_at::DATE) = age
    GROUP BY ALL
), runs AS (
    SELECT *, age - max(if(n_dates > 0, age, 0)) OVER (PARTITION BY loan_code ORDER BY age) AS gap FROM months
)
SELECT loan_code, string_agg(least(n_dates, 1), '' ORDER BY age DESC) AS month_pattern,
       count_if(n_dates > 0)::INT AS n_months, max(gap)::INT AS longest_gap,
       count_if(n_dates > 1)::INT AS n_split_months
FROM runs
GROUP BY loan_code
