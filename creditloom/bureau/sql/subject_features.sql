-- The 13 bureau features of every subject of the pooled reports.
-- uses: pooled_accounts, pooled_balances
SELECT feed, loan_id, borrower_id, cbs_request_date, cbs_individual_id_number,
       avg(amount) FILTER (place BETWEEN 0 AND 5) AS unsecured_bal_int_bearing_avg_l6m,
       avg(amount) FILTER (place BETWEEN 0 AND 2) AS unsecured_bal_int_bearing_f3m,
       avg(amount) FILTER (place BETWEEN 3 AND 5) AS unsecured_bal_int_bearing_l3m,
       nullif(unsecured_bal_int_bearing_l3m / unsecured_bal_int_bearing_f3m, 'nan') - 1
           AS unsecured_bal_int_bearing_trend_l6m,
       bool_or(full_payment_l6m LIKE 'n%')::INT AS month6_pp,
       bool_or(full_payment_l6m LIKE '_n%')::INT AS month5_pp,
       bool_or(full_payment_l6m LIKE '__n%')::INT AS month4_pp,
       bool_or(full_payment_l6m LIKE '___n%')::INT AS month3_pp,
       bool_or(full_payment_l6m LIKE '____n%')::INT AS month2_pp,
       bool_or(full_payment_l6m LIKE '_____n')::INT AS month1_pp,
       month1_pp + month2_pp + month3_pp + month4_pp + month5_pp + month6_pp AS partial_payment_count_l6m,
       bool_or(cash_advance_bt_l6m LIKE '%y%')::INT AS cash_adv_ind_l6m,
       1 + bool_or(payment_behaviour_l6m GLOB '*[bcdrsw]*')::INT + bool_or(payment_behaviour_l6m GLOB '*[cdrsw]*')::INT
           + bool_or(payment_behaviour_l6m GLOB '*[drsw]*')::INT AS worst_dq_status_l6m
FROM (SELECT *, if(feed = 'latest', 5 - from_newest, from_oldest) AS place FROM pooled_balances
      UNION ALL BY NAME
      SELECT * FROM pooled_accounts)
WHERE cbs_individual_id_number IS NOT NULL
  AND (loan_id IS NOT NULL OR borrower_id IS NOT NULL AND cbs_request_date IS NOT NULL)
GROUP BY feed, loan_id, borrower_id, cbs_request_date, cbs_individual_id_number
