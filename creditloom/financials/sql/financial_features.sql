-- The cohort with the figures and ratios of the last period up to each loan's day.
-- uses: development_base, financial_ratios
SELECT loan.*, period.* EXCLUDE (borrower_id)
FROM development_base loan
ASOF LEFT JOIN financial_ratios period ON loan.borrower_id = period.borrower_id AND loan.created_at::DATE >= period.date
