"""Cell layout of a bank-analysis workbook and mappings from its labels to column names."""

ANALYSIS_SHEET = "Analysis"
LABEL_COLUMN = 2
FIRST_VALUE_COLUMN = 3

# Account header labels, as they appear in the workbooks, mapped to column names. "PAN" holds the currency.
HEADER_LABELS = {
    "Name of the Account Holder": "borrower_name",
    "Address": "address",
    "Name of the Bank": "bank_name",
    "Account Number": "account_number",
    "PAN": "currency",
}

# First label of the metric block. The month headers are in the row above it.
ANCHOR_LABEL = "Total No. of Credit Transactions"

# Metric row labels, as they appear in the workbooks, mapped to column names and grouped by value type.
AMOUNT_LABELS = {
    "Total Amount of Credit Transactions": "total_amt_credit_txn",
    "Total Amount of Debit Transactions": "total_amt_debit_txn",
    "Total Amount of Cash Deposits": "total_amt_cash_deposits",
    "Total Amount of Cash Withdrawals": "total_amt_cash_withdrawals",
    "Total Amount of Cheque Deposits": "total_amt_cheque_deposits",
    "Total Amount of Cheque Issues": "total_amt_cheque_issues",
    "Total amount of Card deposits": "total_amt_card_deposits",
    "Total amount of Card debits": "total_amt_card_debits",
    "Balance as on 1st": "balance_as_on_1st",
    "Balance as on 15th": "balance_as_on_15th",
    "Min EOD Balance": "min_eod_balance",
    "Max EOD Balance": "max_eod_balance",
    "Average EOD Balance": "average_eod_balance",
    "Average Bank Balance": "average_bank_balance",
}
COUNT_LABELS = {
    "Total No. of Credit Transactions": "total_no_credit_txn",
    "Total No. of Debit Transactions": "total_no_debit_txn",
    "Total No. of Cash Deposits": "total_no_cash_deposits",
    "Total No. of Cash Withdrawals": "total_no_cash_withdrawals",
    "Total No. of Cheque Deposits": "total_no_cheque_deposits",
    "Total No. of Cheque Issues": "total_no_cheque_issues",
    "Total number of Card deposits": "total_no_card_deposits",
    "Total number of Card debits": "total_no_card_debits",
    "Total No. of Inward Cheque Bounces": "total_no_inward_cheque_bounces",
    "Total No. of Outward Cheque Bounces": "total_no_outward_cheque_bounces",
}
PERCENT_LABELS = {
    "Percentage Swing of MoM Deposit": "pct_swing_mom_deposit",
    "% of Cash deposit amt to total credit amt": "pct_cash_deposit_amt_to_total_credit_amt",
    "% of Cheque deposit amt to total credit amt": "pct_cheque_deposit_amt_to_total_credit_amt",
    "% of Card deposit amt to total credit amt": "pct_card_deposit_amt_to_total_credit_amt",
}
TEXT_LABELS = {
    "Dates of Min EOD Balance": "dates_of_min_eod_balance",
    "Date of the Max EOD Balance": "dates_of_max_eod_balance",
}
METRIC_LABELS = AMOUNT_LABELS | COUNT_LABELS | PERCENT_LABELS | TEXT_LABELS
