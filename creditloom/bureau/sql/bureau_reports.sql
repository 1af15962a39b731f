-- The rows of both bureau feeds with their status, header and arrays.
WITH enquiries AS (
    SELECT *, CASE WHEN json_valid(blob) THEN if(json_type(blob) = 'OBJECT', blob, NULL) END::JSON AS report
    FROM (SELECT 'loan' AS feed, * FROM bureau_loan_feed
          UNION ALL BY NAME
          SELECT 'borrower' AS feed, * FROM bureau_borrower_feed)
)
SELECT feed, loan_id, created_time, borrower_id, cbs_request_date,
       CASE WHEN coalesce(trim(blob, ' '), '') = '' THEN 'no_report' WHEN report IS NULL THEN 'bad_json'
            WHEN json_extract_string(report, 'cbs_individual_id_number') IS NULL THEN 'no_individual'
            ELSE 'ok' END AS status,
       json_extract_string(report, 'cbs_individual_id_number') AS cbs_individual_id_number,
       json_extract_string(report, 'cbs_risk_grade') AS cbs_risk_grade,
       json_extract_string(report, 'cbs_number_of_accounts') AS cbs_number_of_accounts,
       json_extract(report, '$.cbs_account_status[*]') AS accounts,
       json_extract(report, '$.cbs_unsecured_balances_interest_bearing_l6m[*]') AS balances,
       blob
FROM enquiries
