-- Sums and shares per borrower and date. It needs workbook_account_months as a table.
-- uses: holder_name_resolution
SELECT *, nullif(total_amt_cash_deposits_sgd / total_amt_credit_txn_sgd, 'nan') AS pct_cash_deposit_to_total_credit,
       nullif(total_amt_cheque_deposits_sgd / total_amt_credit_txn_sgd, 'nan') AS pct_cheque_deposit_to_total_credit,
       nullif(total_amt_card_deposits_sgd / total_amt_credit_txn_sgd, 'nan') AS pct_card_deposit_to_total_credit
FROM (SELECT borrower_id, date, count(*) AS n_account_months,
             sum(coalesce(COLUMNS('^(total_amt_.*|.*balance.*)$'), 0) * if(currency = 'USD', 1.35, 1)) AS "\1_sgd",
             sum(coalesce(COLUMNS('^total_no_'), 0))
      FROM (SELECT * EXCLUDE (dates_of_min_eod_balance, dates_of_max_eod_balance) FROM workbook_account_months)
      JOIN holder_name_resolution USING (borrower_name)
      WHERE outcome = 'resolved'
      GROUP BY borrower_id, date)
