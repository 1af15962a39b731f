"""Debt and repayment behaviour of directors, derived from the credit bureau's JSON reports."""
