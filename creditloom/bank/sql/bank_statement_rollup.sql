-- Every loan's accounts added up per statement date.
-- uses: bank_statements_enriched
SELECT loan_code, bank_statement_date AS date, month_offset,
       CASE WHEN month_offset = 0 THEN 'current' WHEN month_offset <= 3 THEN 'l3m'
            WHEN month_offset <= 6 THEN 'f3m' ELSE 'older' END AS lookback,
       count(*) AS n_rows, coalesce(sum(deposit_sgd), 0) AS deposit_sgd,
       coalesce(sum(withdrawal_sgd), 0) AS withdrawal_sgd, coalesce(sum(balance_sgd), 0) AS balance_sgd
FROM (SELECT *, date_diff('month', bank_statement_date, created_at_date)::INT AS month_offset
      FROM bank_statements_enriched)
WHERE month_offset IS NOT NULL
GROUP BY ALL
