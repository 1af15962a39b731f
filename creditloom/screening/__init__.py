"""Feature screening: how well each feature separates defaulted from repaid loans, and how reliably."""
