"""Cash-flow features from the bank-analysis workbooks in the credit officers' folders."""
