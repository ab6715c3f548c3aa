"""Record-level data releases that satisfy k-anonymity (Sweeney, 2002).

An *equivalence class* is the set of rows that match on all quasi-identifiers; nulls compare equal.
"""
