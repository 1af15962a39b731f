-- The key bureau features from each person's last report before the decision.
-- uses: development_base, pooled_reports, subject_features
SELECT loan_code, def_ind,
       (SELECT count(*) FROM pooled_reports WHERE feed = 'latest' AND loan_id = loan.id) AS n_individuals,
       COLUMNS('_l6m$')
FROM development_base loan
LEFT JOIN (SELECT loan_id AS id, max(COLUMNS('_l6m$')) FROM subject_features WHERE feed = 'latest' GROUP BY loan_id)
    USING (id)
