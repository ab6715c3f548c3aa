"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from fractions import Fraction


def bfs_depths(start: int, edges: Collection[tuple[int, int]]) -> dict[int, int]:
    """Return each reachable node's BFS depth, including `start` only if it is on a cycle."""
    depths: dict[int, int] = {}
    frontier, depth = {start}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier and dst not in depths}
        depths.update(dict.fromkeys(frontier, depth))
    return depths


def determined_by_sums(sums: Collection[Collection[int]]) -> set[int]:
    """Return the unknowns that `sums` uniquely determine, using exact Gauss-Jordan elimination."""
    unknowns = sorted({unknown for members in sums for unknown in members})
    matrix = [
        [Fraction(unknown in members) for unknown in unknowns] for members in sums
    ]
    for i, row in enumerate(matrix):
        pivot = next((column for column, value in enumerate(row) if value), None)
        if pivot is None:
            continue
        for j, other_row in enumerate(matrix):
            if j != i and other_row[pivot]:
                factor = other_row[pivot] / row[pivot]
                other_row[:] = [a - factor * b for a, b in zip(other_row, row)]
    supports = ([u for u, value in zip(unknowns, row) if value] for row in matrix)
    return {support[0] for support in supports if len(support) == 1}


def audit_sums_sequentially(sums: Sequence[Collection[int]]) -> list[int]:
    """Return the indices of sums that would determine an unknown, given those accepted so far."""
    accepted, rejected = [], []
    for index, members in enumerate(sums):
        if determined_by_sums([*accepted, members]):
            rejected.append(index)
        else:
            accepted.append(members)
    return rejected


def replay_changes(employees: list[dict], changes: list[dict]) -> tuple[dict, dict]:
    """Apply `changes` in order; return employees by ID and rejection reasons by change ID."""
    table = {row["emp_id"]: dict(row) for row in employees}
    rejected = {}
    for change in sorted(changes, key=lambda change: change["place"]):
        emp_id, op = change["emp_id"], change["op"]
        new_values = {column: change[column] for column in change["writes"]}
        if change["verdict"] != "valid":
            rejected[change["change_id"]] = change["verdict"]
        elif op == "INSERT" and emp_id in table:
            rejected[change["change_id"]] = "duplicate_key"
        elif op == "INSERT":
            table[emp_id] = {
                "emp_id": emp_id,
                **new_values,
                "label_level": None,
                "label_compartments": None,
            }
        elif op == "DELETE":
            table.pop(emp_id, None)
        elif emp_id in table:
            table[emp_id].update(new_values)
    return table, rejected


def earliest_known_times(
    facts: dict[str, int], dependencies: list[tuple[list[str], str]]
) -> dict[str, int]:
    """Return the earliest time each attribute is known, directly or through `dependencies`."""
    known_at = dict(facts)
    for _ in dependencies:
        for determinants, dependent in dependencies:
            if all(attribute in known_at for attribute in determinants):
                inferred_at = max(known_at[attribute] for attribute in determinants)
                known_at[dependent] = min(
                    inferred_at, known_at.get(dependent, inferred_at)
                )
    return known_at
