-- Both statements and the 19 ratios per viewpoint, borrower and period.
-- uses: balance_sheets_on_record, income_statements_on_record
SELECT * EXCLUDE (worth, interest, ebitda) REPLACE (worth AS total_net_worth),
       current_assets / nullif(current_liabilities, 0) AS current_ratio,
       (current_assets - coalesce(inventory, 0)) / nullif(current_liabilities, 0) AS quick_ratio,
       cash_and_cash_equivalent / nullif(current_liabilities, 0) AS cash_ratio,
       total_liabilities / nullif(total_assets, 0) AS debt_ratio,
       total_liabilities / nullif(worth, 0) AS debt_to_equity_ratio,
       ebitda / nullif(interest, 0) AS interest_coverage_ratio_ebitda,
       ebit / nullif(interest, 0) AS interest_coverage_ratio_ebit,
       operating_profit / nullif(interest, 0) AS interest_coverage_ratio_op,
       net_profit_or_loss / nullif(revenue, 0) AS net_profit_margin,
       gross_profit / nullif(revenue, 0) AS gross_margin,
       ebitda / nullif(revenue, 0) AS ebitda_margin,
       ebit / nullif(revenue, 0) AS ebit_margin,
       net_profit_or_loss / nullif(total_assets, 0) AS return_on_assets,
       net_profit_or_loss / nullif(worth, 0) AS return_on_equity,
       revenue / nullif(revenue_previous, 0) - 1 AS sales_growth,
       net_profit_or_loss / nullif(net_profit_or_loss_previous, 0) - 1 AS profit_growth,
       2 * cost_of_sales / nullif(inventory + inventory_previous, 0) AS inventory_turnover,
       2 * revenue / nullif(trade_receivables + trade_receivables_previous, 0) AS receivables_turnover
FROM (SELECT *, total_assets - total_liabilities AS worth, ebit - ebt AS interest,
             ebit + coalesce(depreciation_and_or_amortisation, 0) AS ebitda
      FROM balance_sheets_on_record FULL JOIN income_statements_on_record USING (known_at, borrower_id, date))
