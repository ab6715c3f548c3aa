"""Publish a table as separate fragments and test whether they can be rejoined by record linkage."""
