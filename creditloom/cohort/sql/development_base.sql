-- The finished business loans with their default label.
SELECT borrower_id, loan_code, id, product_id, status, (status = 'SET-DEFAULT')::INT AS def_ind, created_at,
       applied_amount, amount, applied_tenor, tenor, interest_rate, interest_rate_effective, grade, origination_fee
FROM loans
WHERE country_code = 'SG' AND product_id IN (8, 10) AND status IN ('SET-COMPLETE', 'SET-DEFAULT')
  AND created_at <= TIMESTAMP '2019-12-31 00:00:00'
