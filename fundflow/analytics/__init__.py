"""Analytical queries on the holdings history, implemented as DataFrame transformations."""
