-- Moves between a person's bureau grades on successive enquiry days.
-- uses: bureau_reports
WITH days AS (
    SELECT cbs_individual_id_number AS person, coalesce(created_time::DATE, cbs_request_date) AS day, cbs_risk_grade,
           list_position(['AA', 'BB', 'CC', 'DD', 'EE', 'FF', 'GG', 'HH', 'CX', 'GX', 'HX', 'HZ'], cbs_risk_grade)
               AS step
    FROM bureau_reports
    WHERE status = 'ok' AND day IS NOT NULL AND step IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, day ORDER BY step DESC) = 1
)
SELECT earlier.cbs_risk_grade AS from_grade, later.cbs_risk_grade AS to_grade, count(*) AS n_moves,
       count(DISTINCT later.person) AS n_people, avg(later.day - earlier.day) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.cbs_risk_grade) AS share
FROM days later ASOF JOIN days earlier ON later.person = earlier.person AND later.day > earlier.day
GROUP BY 1, 2
