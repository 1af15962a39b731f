-- Every two borrowers that share a director, and every borrower that has one with itself.
-- uses: bureau_reports
WITH ties AS (
    SELECT DISTINCT coalesce(report.borrower_id, loans.borrower_id) AS borrower, cbs_individual_id_number AS person
    FROM bureau_reports report LEFT JOIN loans ON loans.id = loan_id
    WHERE report.status = 'ok' AND borrower IS NOT NULL
)
SELECT DISTINCT one.borrower AS borrower_id, other.borrower AS neighbour FROM ties one JOIN ties other USING (person)
