"""Reading the lender's raw inputs and publishing tables."""
