"""Credit default models and scorecards built on the screened features."""
