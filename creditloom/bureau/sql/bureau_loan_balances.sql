-- The loan feed's balances per person, oldest first.
-- uses: pooled_balances
SELECT loan_id, cbs_individual_id_number, from_oldest::INT AS month_position, year_month,
       amount AS unsecured_bal_int_bearing
FROM pooled_balances
WHERE feed = 'loan'
