-- The reports of both feeds; as the feed 'known' those before a cohort decision, and as 'latest' each person's last.
-- uses: development_base, bureau_reports
SELECT * FROM bureau_reports
UNION ALL
SELECT report.* REPLACE ('known' AS feed)
FROM bureau_reports report JOIN development_base loan ON loan.id = loan_id AND created_time <= created_at
UNION ALL
SELECT report.* REPLACE ('latest' AS feed)
FROM bureau_reports report JOIN development_base loan ON loan.id = loan_id AND created_time <= created_at
WHERE report.status = 'ok'
QUALIFY row_number() OVER (PARTITION BY loan_id, cbs_individual_id_number ORDER BY created_time DESC, blob DESC) = 1
