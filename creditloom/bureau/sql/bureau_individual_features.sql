-- The bureau features per loan and person.
-- uses: subject_features
SELECT * EXCLUDE (feed, borrower_id, cbs_request_date) FROM subject_features WHERE feed = 'loan'
