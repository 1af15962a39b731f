-- The open accounts of the pooled reports.
-- uses: pooled_reports
SELECT * EXCLUDE (status, accounts, balances, blob, account),
       coalesce(account ->> 'product_bank_type', '') AS product_bank_type,
       (product_bank_type LIKE '%unsecured credit card%')::INT AS cc_ind,
       coalesce(left(account ->> 'cash_advance', 6), '') AS payment_behaviour_l6m,
       coalesce(left(account ->> 'full_payment', 6), '') AS full_payment_l6m,
       coalesce(left(account ->> 'balance_transfer', 6), '') AS cash_advance_bt_l6m
FROM (SELECT *, unnest(accounts) AS account FROM pooled_reports)
WHERE coalesce(trim(account ->> 'date_closed', ' '), '') = ''
