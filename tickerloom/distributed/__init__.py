"""Distributed ranking, medians, joins and graph algorithms that tolerate heavy data skew."""
