-- The cohort with 35 six-month features from the workbooks.
-- uses: development_base, workbook_loan_months
WITH summaries AS (
    SELECT loan_code, measure, avg(amount) FILTER (month_offset > 3) AS older,
           avg(amount) FILTER (month_offset <= 3) AS newer, max(amount) AS high, min(amount) AS low,
           nullif(avg(amount), 'nan') AS mean, sum(amount) AS total
    FROM workbook_loan_months UNPIVOT (amount FOR measure IN (COLUMNS('^total_|^average_|^pct_')))
    WHERE month_offset <= 6
    GROUP BY ALL
), wide AS (
    SELECT * FROM summaries PIVOT (
        max(older) AS f3m, max(newer + 0 * older) AS l3m, max(nullif(newer / older, 'nan') - 1) AS trend_l6m,
        max(high) AS max, max(low) AS min, max(nullif((high - low) / high, 'nan')) AS vol_l6m, max(mean) AS avg_l6m
        FOR measure IN ('total_amt_credit_txn_sgd', 'total_amt_debit_txn_sgd', 'average_eod_balance_sgd',
                        'average_bank_balance_sgd') GROUP BY loan_code)
), plain AS (
    SELECT * FROM summaries PIVOT (
        max(mean) AS avg_l6m, max(total) AS sum_l6m
        FOR measure IN ('total_no_credit_txn', 'total_no_debit_txn', 'total_no_inward_cheque_bounces',
                        'total_no_outward_cheque_bounces', 'pct_cash_deposit_to_total_credit',
                        'pct_cheque_deposit_to_total_credit', 'pct_card_deposit_to_total_credit') GROUP BY loan_code)
)
SELECT loan.*, COLUMNS('^total_no_.*_txn_avg'), COLUMNS('^total_amt_'), COLUMNS('bounces_sum'), COLUMNS('^average_'),
       COLUMNS('^pct_.*_avg')
FROM development_base loan LEFT JOIN wide USING (loan_code) LEFT JOIN plain USING (loan_code)
