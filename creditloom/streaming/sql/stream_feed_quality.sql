-- The loan feed's reports per week and status.
-- uses: bureau_reports
SELECT date_trunc('week', created_time)::DATE AS week_start, count(*) AS n_rows,
       count(*) FILTER (report.status = 'ok') AS n_ok, count(*) FILTER (report.status = 'no_report') AS n_no_report,
       count(*) FILTER (report.status = 'bad_json') AS n_bad_json,
       count(*) FILTER (report.status = 'no_individual') AS n_no_individual, count(*) - count(id) AS n_no_loan
FROM bureau_reports report LEFT JOIN loans ON id = loan_id
WHERE created_time IS NOT NULL
GROUP BY week_start
