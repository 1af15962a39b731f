-- Balance sheets as one row per viewpoint, borrower and period.
-- uses: figures_on_record
SELECT *, (row_number() OVER newest_first - 1)::INT AS recency_order_balance_sheet,
       lead(inventory) OVER newest_first AS inventory_previous,
       lead(trade_receivables) OVER newest_first AS trade_receivables_previous,
       lead(trade_payables) OVER newest_first AS trade_payables_previous
FROM (SELECT * FROM figures_on_record WHERE statement = 'balance' AND value IS NOT NULL)
PIVOT (max(value) FOR financial_metric IN (
    'current_assets', 'current_liabilities', 'trade_receivables', 'trade_payables', 'inventory', 'total_liabilities',
    'total_assets', 'total_net_worth', 'property_plant_equipment', 'cash_and_cash_equivalent', 'retained_earnings',
    'share_capital') GROUP BY known_at, borrower_id, date)
WINDOW newest_first AS (PARTITION BY known_at, borrower_id ORDER BY date DESC)
