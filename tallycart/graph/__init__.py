"""Iterative algorithms on product graphs built from browsing and purchase data."""
