-- Each decision with the bureau reports of the 30 days before it.
-- uses: bureau_reports
SELECT id AS loan_id, created_at, count(DISTINCT cbs_individual_id_number) AS n_individuals,
       max(created_time) AS last_enquiry_time
FROM loans
LEFT JOIN bureau_reports report
    ON report.loan_id = id AND report.status = 'ok'
   AND created_time BETWEEN created_at - INTERVAL 720 HOUR AND created_at
WHERE created_at IS NOT NULL
GROUP BY id, created_at
