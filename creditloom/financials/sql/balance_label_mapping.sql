-- What the rules make of every balance-sheet label.
-- uses: label_mappings
SELECT * EXCLUDE (statement) FROM label_mappings WHERE statement = 'balance'
