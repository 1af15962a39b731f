-- The screened features with their family and direction.
SELECT family, unnest(features) AS feature, higher_is_better
FROM (VALUES
    ('bank', TRUE, ['deposit_sgd_trend_l6m', 'deposit_sgd_avg_l6m', 'balance_sgd_trend_l6m', 'balance_sgd_avg_l6m']),
    ('bank', FALSE, ['deposit_sgd_vol_l6m', 'withdrawal_sgd_trend_l6m', 'withdrawal_sgd_vol_l6m',
                     'withdrawal_sgd_avg_l6m', 'balance_sgd_vol_l6m']),
    ('financial', TRUE, ['current_ratio', 'quick_ratio', 'cash_ratio', 'total_net_worth',
                         'interest_coverage_ratio_ebitda', 'interest_coverage_ratio_ebit', 'interest_coverage_ratio_op',
                         'net_profit_margin', 'gross_margin', 'ebitda_margin', 'ebit_margin', 'return_on_assets',
                         'return_on_equity', 'sales_growth', 'profit_growth', 'inventory_turnover',
                         'receivables_turnover']),
    ('financial', FALSE, ['debt_ratio', 'debt_to_equity_ratio']),
    ('grade', TRUE, ['brc_number_of_employees']),
    ('grade', FALSE, ['brc_credit_payment_grade_score', 'bri_payment_grade_score', 'cbs_risk_grade_score']),
    ('bureau', FALSE, ['unsecured_bal_int_bearing_avg_l6m', 'unsecured_bal_int_bearing_trend_l6m',
                       'partial_payment_count_l6m', 'cash_adv_ind_l6m', 'worst_dq_status_l6m'])
) AS listed (family, higher_is_better, features)
