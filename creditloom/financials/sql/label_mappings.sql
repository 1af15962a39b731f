-- Every label of both statements with the metric of the first rule that it matches.
WITH rules (statement, priority, pattern, metric) AS (
    -- The label rules in order; a rule without a metric keeps the label under its own name.
    VALUES ('balance', 1, '^current asset', 'current_assets'),
           ('balance', 2, '^current liabilities', 'current_liabilities'),
           ('balance', 3, 'trade receivables|trade creditors', 'trade_receivables'),
           ('balance', 4, 'trade payables', 'trade_payables'),
           ('balance', 5, 'inventor', 'inventory'),
           ('balance', 6, 'total liabil', 'total_liabilities'),
           ('balance', 7, 'total asset', 'total_assets'),
           ('balance', 8, 'total net worth', 'total_net_worth'),
           ('balance', 9, 'propert|plant & equipment', 'property_plant_equipment'),
           ('balance', 10, 'cash and bank', 'cash_and_cash_equivalent'),
           ('balance', 11, 'retained profits', 'retained_earnings'),
           ('balance', 12, 'share capital', 'share_capital'),
           ('balance', 13, 'current asset|current liabil', NULL),
           ('income', 1, 'revenue', 'revenue'),
           ('income', 2, 'ebit', 'ebit'),
           ('income', 3, 'ebt', 'ebt'),
           ('income', 4, 'operating profit', 'operating_profit'),
           ('income', 5, 'cost of sales', 'cost_of_sales'),
           ('income', 6, 'depreciation', 'depreciation_and_or_amortisation'),
           ('income', 7, 'gross profit', 'gross_profit'),
           ('income', 8, 'interest & taxes|interest and taxes', 'interest_and_taxes'),
           ('income', 9, 'interest expenses', 'interest_expenses'),
           ('income', 10, 'net profit', 'net_profit_or_loss'),
           ('income', 11, 'income taxes', 'taxes'),
           ('income', 12, 'interest', NULL)
), counted AS (
    SELECT 'balance' AS statement, level_3 AS label, count(*) AS n_lines FROM balance_sheet GROUP BY ALL
    UNION ALL
    SELECT 'income', level_2, count(*) FROM income_statement GROUP BY ALL
), matched AS (
    SELECT statement, label, coalesce(metric, label) AS financial_metric, if(metric IS NULL, 'passed', 'mapped') AS kept
    FROM counted JOIN rules USING (statement)
    WHERE regexp_matches(label, pattern) AND NOT (statement = 'balance' AND label IN (
        'non-current assets', 'non-current liabilities', 'total liabilities & equities',
        'total liabilities and equity', 'investment property'))
    QUALIFY priority = min(priority) OVER (PARTITION BY statement, label)
)
SELECT statement, label, financial_metric, coalesce(kept, 'dropped') AS outcome, n_lines
FROM counted LEFT JOIN matched USING (statement, label)
WHERE label IS NOT NULL
