-- Each cohort loan's ratios from the lines entered by its decision.
-- uses: loan_ratios
SELECT * EXCLUDE (side) FROM loan_ratios WHERE side = 'known'
