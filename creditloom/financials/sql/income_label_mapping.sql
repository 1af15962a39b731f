-- What the rules make of every income-statement label.
-- uses: label_mappings
SELECT * EXCLUDE (statement) FROM label_mappings WHERE statement = 'income'
