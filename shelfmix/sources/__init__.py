"""Readers for transactions, landed drop files and published profiles."""
