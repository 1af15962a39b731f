-- The accounting relations that each period breaks, and the cohort loans that use the period.
-- uses: balance_sheet_panel, income_statement_panel, financial_features
WITH checks (borrower_id, date, check_name, reported, whole, less) AS (
    SELECT borrower_id, date, 'net_worth', total_net_worth, total_assets, total_liabilities FROM balance_sheet_panel
    UNION ALL SELECT borrower_id, date, 'gross_profit', gross_profit, revenue, cost_of_sales FROM income_statement_panel
    UNION ALL SELECT borrower_id, date, 'interest', interest_expenses, ebit, ebt FROM income_statement_panel
    UNION ALL SELECT borrower_id, date, 'current_assets', current_assets, total_assets, 0 FROM balance_sheet_panel
    UNION ALL
    SELECT borrower_id, date, 'current_liabilities', current_liabilities, total_liabilities, 0 FROM balance_sheet_panel
)
SELECT borrower_id, date, check_name, reported, whole - less AS expected, reported - expected AS difference,
       (SELECT count(*) FROM financial_features loan
        WHERE loan.borrower_id = checks.borrower_id AND loan.date = checks.date) AS n_cohort_loans
FROM checks
WHERE isfinite(reported) AND isfinite(whole) AND isfinite(less)
  AND (difference > 1 OR difference < -1 AND check_name NOT LIKE 'current%')
