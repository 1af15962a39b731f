-- The bureau features per borrower, request date and person.
-- uses: subject_features
SELECT * EXCLUDE (feed, loan_id) FROM subject_features WHERE feed = 'borrower'
