-- The groups that chains of shared directors form, with their loans and defaults.
-- uses: borrower_links
WITH RECURSIVE reachable (origin, borrower_id) AS (
    SELECT borrower_id, borrower_id FROM borrower_links
    UNION
    SELECT origin, neighbour FROM reachable JOIN borrower_links USING (borrower_id)
), grouped AS (
    SELECT borrower_id, min(origin) AS group_id FROM reachable GROUP BY borrower_id
)
SELECT *
FROM grouped
JOIN (SELECT group_id, count(DISTINCT borrower_id) AS n_borrowers, count(id) AS n_loans,
             count(*) FILTER (status = 'SET-DEFAULT') AS n_default
      FROM grouped LEFT JOIN loans USING (borrower_id) GROUP BY group_id) USING (group_id)
