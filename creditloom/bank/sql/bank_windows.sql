-- The 21 bank features of each six-month window: per loan by date, per loan by month, and rolling.
-- uses: development_base, converted_statements
WITH in_window AS (
    SELECT 'by_date' AS kind, created_at::DATE AS as_of, date AS observed, s.*
    FROM converted_statements s JOIN development_base USING (loan_code)
    UNION ALL
    SELECT 'by_month', created_at::DATE, date_trunc('month', date)::DATE, s.*
    FROM (SELECT DISTINCT * FROM converted_statements) s JOIN development_base USING (loan_code)
    UNION ALL
    SELECT 'rolling', as_of, date, s.*
    FROM converted_statements s
    JOIN (SELECT DISTINCT loan_code, last_day(date) + 1 AS as_of FROM converted_statements) USING (loan_code)
), observations AS (
    SELECT kind, loan_code, as_of, observed, date_diff('month', observed, as_of) AS age,
           coalesce(sum(deposit_sgd), 0) AS deposit_sgd, coalesce(sum(withdrawal_sgd), 0) AS withdrawal_sgd,
           coalesce(sum(balance_sgd), 0) AS balance_sgd
    FROM in_window
    WHERE age BETWEEN 1 AND 6
    GROUP BY ALL
), summaries AS (
    SELECT kind, loan_code, as_of, measure, count(*)::INT AS n_observations,
           avg(amount) FILTER (age > 3) AS older, avg(amount) FILTER (age <= 3) AS newer,
           max(amount) AS high, min(amount) AS low, avg(amount) AS mean
    FROM observations UNPIVOT (amount FOR measure IN (deposit_sgd, withdrawal_sgd, balance_sgd))
    GROUP BY ALL
)
SELECT * FROM summaries PIVOT (
    max(older) AS f3m, max(newer + 0 * older) AS l3m, max(nullif(newer / older, 'nan') - 1) AS trend_l6m,
    max(high) AS max, max(low) AS min, max(nullif((high - low) / high, 'nan')) AS vol_l6m, max(mean) AS avg_l6m
    FOR measure IN ('deposit_sgd', 'withdrawal_sgd', 'balance_sgd')
    GROUP BY kind, loan_code, as_of, n_observations)
