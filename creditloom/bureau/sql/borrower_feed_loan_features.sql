-- The key bureau features from the last request about each cohort loan's borrower.
-- uses: development_base, bureau_enquiry_features
SELECT loan_code, def_ind, cbs_request_date, (created_at::DATE - cbs_request_date)::INT AS age_days,
       coalesce(n_people, 0) AS n_individuals, COLUMNS('_l6m$')
FROM development_base loan
ASOF LEFT JOIN (SELECT borrower_id, cbs_request_date, count(*) AS n_people, max(COLUMNS('_l6m$'))
                FROM bureau_enquiry_features GROUP BY borrower_id, cbs_request_date) request
    ON loan.borrower_id = request.borrower_id AND created_at::DATE >= cbs_request_date
