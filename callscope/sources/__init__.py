"""Readers for the proxy's tables, the cell store and cell text."""
