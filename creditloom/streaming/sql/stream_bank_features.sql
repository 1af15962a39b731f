-- The bank features once all statements have arrived.
-- uses: bank_features, bank_statement_rollup
SELECT loan_code, n_rows, COLUMNS('_sgd_')
FROM bank_features
JOIN (SELECT loan_code, sum(n_rows)::BIGINT AS n_rows FROM bank_statement_rollup
      WHERE lookback IN ('l3m', 'f3m') GROUP BY loan_code) USING (loan_code)
