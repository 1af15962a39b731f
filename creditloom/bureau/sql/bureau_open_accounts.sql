-- Every open account in both feeds.
-- uses: pooled_accounts
SELECT * FROM pooled_accounts WHERE feed IN ('loan', 'borrower')
