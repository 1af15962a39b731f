-- The kept balances of the pooled reports, numbered within each subject from the oldest and from the newest.
-- uses: pooled_reports
WITH entries AS (
    SELECT feed, loan_id, created_time, borrower_id, cbs_request_date, cbs_individual_id_number,
           coalesce(trim(entry ->> 'year_month', ' '), '') AS month_text,
           trim(entry ->> 'unsecured_bal_int_bearing', ' ') AS amount_text,
           CASE WHEN regexp_full_match(month_text, '[A-Za-z]+ [0-9]{4}|[0-9]{4}-[0-9]{2}')
                THEN try_strptime(month_text, ['%b %Y', '%B %Y', '%Y-%m'])::DATE END AS year_month,
           CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+([.][0-9]+)?')
                THEN amount_text::DOUBLE END AS amount
    FROM (SELECT *, unnest(balances) AS entry FROM pooled_reports WHERE status = 'ok')
)
SELECT *, row_number() OVER (subject ORDER BY year_month, created_time DESC NULLS FIRST, amount) - 1 AS from_oldest,
       row_number() OVER (subject ORDER BY year_month DESC, amount DESC) - 1 AS from_newest
FROM entries
WHERE (year_month IS NOT NULL OR month_text = '' AND feed != 'latest')
  AND if(feed = 'borrower', borrower_id IS NOT NULL AND cbs_request_date IS NOT NULL,
         loan_id IS NOT NULL AND amount_text NOT LIKE '%-%')
WINDOW subject AS (PARTITION BY feed, loan_id, borrower_id, cbs_request_date, cbs_individual_id_number)
