"""Financial ratios from versioned, free-text balance sheets and income statements."""
