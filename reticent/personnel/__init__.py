"""Change log, constraints and lookup tables for the employee table."""
