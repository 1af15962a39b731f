"""The cohort of labelled loans used for feature development."""
