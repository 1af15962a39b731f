-- The cohort with the worst bureau features among each loan's people.
-- uses: development_base, bureau_individual_features
SELECT *
FROM (SELECT * RENAME (id AS loan_id) FROM development_base)
LEFT JOIN (SELECT loan_id, max(COLUMNS('_[fl][36]m$|_pp$')) FROM bureau_individual_features GROUP BY loan_id)
    USING (loan_id)
