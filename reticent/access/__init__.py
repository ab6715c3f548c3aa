"""Effective privileges, computed from logs of grants, denials and role memberships.

An *entry* is a grant or denial for a principal, privilege, object and column; `*` is a wildcard
for the object or column. A *target* is a single operation: SELECT on a column, INSERT, UPDATE
or DELETE on an object, or CREATE VIEW. A principal *holds* itself and all of its direct and
transitive roles, and inherits their entries. Access requires a grant, denials always take
precedence, and a grant on a view is enough to read it, regardless of its underlying objects.
"""
