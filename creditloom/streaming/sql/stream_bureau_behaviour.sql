-- The conduct per loan and person once all reports have arrived.
-- uses: bureau_reports, bureau_individual_features
SELECT enquiries.*, partial_payment_count_l6m, cash_adv_ind_l6m, worst_dq_status_l6m
FROM (SELECT loan_id, cbs_individual_id_number, count(*) AS n_enquiries, max(created_time) AS last_enquiry_time
      FROM bureau_reports WHERE status = 'ok' AND loan_id IS NOT NULL GROUP BY ALL) enquiries
LEFT JOIN bureau_individual_features USING (loan_id, cbs_individual_id_number)
