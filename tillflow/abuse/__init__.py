"""Coupon abuse detection: the alert rule, investigation cases and abuse network analysis."""
