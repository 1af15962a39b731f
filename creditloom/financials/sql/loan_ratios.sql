-- Each cohort loan's ratios twice: with hindsight, and as known at its decision.
-- uses: development_base, ratios_on_record
SELECT side, loan_code, def_ind, date, current_ratio, quick_ratio, cash_ratio, debt_ratio, debt_to_equity_ratio,
       total_net_worth, interest_coverage_ratio_ebitda, interest_coverage_ratio_ebit, interest_coverage_ratio_op,
       net_profit_margin, gross_margin, ebitda_margin, ebit_margin, return_on_assets, return_on_equity,
       sales_growth, profit_growth, inventory_turnover, receivables_turnover
FROM (SELECT *, unnest(['hindsight', 'known']) AS side, unnest(['infinity'::TIMESTAMP, created_at]) AS known_at
      FROM development_base) loan
ASOF LEFT JOIN ratios_on_record period
    ON loan.known_at = period.known_at AND loan.borrower_id = period.borrower_id AND loan.created_at::DATE >= date
