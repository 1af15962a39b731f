"""Ordinal risk scores derived from manually entered agency grades."""
