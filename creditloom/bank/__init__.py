"""Cash-flow features derived from the bank statements table."""
