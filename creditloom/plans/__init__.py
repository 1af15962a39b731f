"""The run context and the jobs that span all data sources."""
