-- The borrower feed's balances per request and person, oldest first.
-- uses: pooled_balances
SELECT borrower_id, cbs_request_date, cbs_individual_id_number, from_oldest::INT AS month_position, year_month,
       amount AS unsecured_bal_int_bearing
FROM pooled_balances
WHERE feed = 'borrower'
