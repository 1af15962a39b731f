-- Income statements as one row per viewpoint, borrower and period.
-- uses: figures_on_record
SELECT *, (row_number() OVER newest_first - 1)::INT AS recency_order_income_statement,
       lead(revenue) OVER newest_first AS revenue_previous,
       lead(net_profit_or_loss) OVER newest_first AS net_profit_or_loss_previous
FROM (SELECT * FROM figures_on_record WHERE statement = 'income' AND value IS NOT NULL)
PIVOT (max(value) FOR financial_metric IN (
    'revenue', 'ebit', 'ebt', 'operating_profit', 'cost_of_sales', 'depreciation_and_or_amortisation', 'gross_profit',
    'interest_and_taxes', 'interest_expenses', 'net_profit_or_loss', 'taxes') GROUP BY known_at, borrower_id, date)
WINDOW newest_first AS (PARTITION BY known_at, borrower_id ORDER BY date DESC)
