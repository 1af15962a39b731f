-- The runs of enquiries about one person that lie at most 30 days apart.
-- uses: bureau_reports
WITH enquiries AS (
    SELECT *, created_time > lag(created_time) OVER (PARTITION BY person ORDER BY created_time) + INTERVAL 720 HOUR
                  AS after_pause
    FROM (SELECT DISTINCT cbs_individual_id_number AS person, loan_id, created_time
          FROM bureau_reports WHERE status = 'ok' AND created_time IS NOT NULL)
)
SELECT person AS cbs_individual_id_number, min(created_time) AS first_time, max(created_time) AS last_time,
       count(*) AS n_enquiries, count(DISTINCT loan_id) AS n_loans
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY person ORDER BY created_time) AS burst FROM enquiries)
GROUP BY person, burst
HAVING count(*) > 1
