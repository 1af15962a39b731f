-- Repeated rows, null keys, orphans and the heaviest key of each source table.
WITH linked (source_table, whole_row, key, is_known) AS (
    SELECT 'loans', t::VARCHAR, borrower_id::VARCHAR, borrower_id IN (SELECT id FROM members) FROM loans t
    UNION ALL SELECT 'bank_statements', t::VARCHAR, loan_code, loan_code IN (SELECT loan_code FROM loans)
              FROM bank_statements t
    UNION ALL SELECT 'balance_sheet', t::VARCHAR, loan_code, loan_code IN (SELECT loan_code FROM loans)
              FROM balance_sheet t
    UNION ALL SELECT 'income_statement', t::VARCHAR, loan_code, loan_code IN (SELECT loan_code FROM loans)
              FROM income_statement t
    UNION ALL SELECT 'grades', t::VARCHAR, loan_code, loan_code IN (SELECT loan_code FROM loans) FROM grades t
    UNION ALL SELECT 'bureau_loan_feed', t::VARCHAR, loan_id::VARCHAR, loan_id IN (SELECT id FROM loans)
              FROM bureau_loan_feed t
    UNION ALL SELECT 'bureau_borrower_feed', t::VARCHAR, borrower_id::VARCHAR, borrower_id IN (SELECT id FROM members)
              FROM bureau_borrower_feed t
    UNION ALL SELECT 'aliases', t::VARCHAR, id::VARCHAR, id IN (SELECT id FROM members) FROM aliases t
), audited AS (
    SELECT unnest(['loans', 'bank_statements', 'balance_sheet', 'income_statement', 'grades', 'bureau_loan_feed',
                   'bureau_borrower_feed', 'aliases']) AS source_table
)
SELECT source_table, count(whole_row) AS n_rows, count(whole_row) - count(DISTINCT whole_row) AS n_repeated,
       count(whole_row) - count(key) AS n_null_key, count(key) FILTER (NOT is_known) AS n_orphan_rows,
       count(DISTINCT key) FILTER (NOT is_known) AS n_orphan_keys, coalesce(max(with_key), 0) AS max_rows_per_key
FROM audited
LEFT JOIN (SELECT *, count(key) OVER (PARTITION BY source_table, key) AS with_key FROM linked) USING (source_table)
GROUP BY source_table
