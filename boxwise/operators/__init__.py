"""Reusable DataFrame operators: suppression, matching, ranked running totals, sampling."""
