-- The nearest defaulted borrower by shared-director links. A shortest path is shorter than its group is large.
-- uses: borrower_links, connected_borrower_groups
WITH RECURSIVE walks (origin, borrower_id, steps, n_borrowers) AS (
    SELECT borrower_id, borrower_id, 0, n_borrowers
    FROM connected_borrower_groups
    WHERE borrower_id IN (SELECT borrower_id FROM loans WHERE status = 'SET-DEFAULT')
    UNION
    SELECT origin, neighbour, steps + 1, n_borrowers
    FROM walks JOIN borrower_links USING (borrower_id)
    WHERE steps + 1 < n_borrowers
)
SELECT borrower_id, min(steps) AS hops, first(origin ORDER BY steps, origin) AS nearest_default_id
FROM connected_borrower_groups LEFT JOIN walks USING (borrower_id)
GROUP BY borrower_id
