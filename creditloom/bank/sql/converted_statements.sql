-- Bank statements with NaN as null and their amounts in SGD.
SELECT *, deposit * rate AS deposit_sgd, withdrawal * rate AS withdrawal_sgd, balance * rate AS balance_sgd
FROM (SELECT * REPLACE (if(isnan(deposit), NULL, deposit) AS deposit,
                        if(isnan(withdrawal), NULL, withdrawal) AS withdrawal,
                        if(isnan(balance), NULL, balance) AS balance),
             CASE WHEN currency = 'USD' THEN 1.35::DOUBLE ELSE 1 END AS rate
      FROM bank_statements)
