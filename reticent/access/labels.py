"""Mandatory access control (Bell and LaPadula, 1973).

A reader sees a row if their clearance is at least the row's level and they have all of the
row's compartments. Rows with a null level and readers with a null clearance never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.functions.sets import to_sorted_set
from reticent.operators.execution import checkpoint, run_concurrently, measure
from reticent.operators.joins import fan_out_join, null_safe_join, union_by_name
from reticent.operators.ordering import first_row_per_group


def visible_rows(df: DataFrame, principals: DataFrame, reader: str) -> DataFrame:
    """Filter to rows whose label `reader` dominates, looking up the reader in scalar subqueries."""
    reader_df = principals.filter(F.col("principal") == reader)
    clearance = reader_df.select("clearance").scalar()
    compartments = reader_df.select(to_sorted_set("compartments")).scalar()
    missing_compartments = F.array_except(
        to_sorted_set("label_compartments"), compartments
    )
    return df.filter(
        (F.col("label_level") <= clearance) & (F.size(missing_compartments) == 0)
    )


def _index_by_rarest_compartment(
    labels: DataFrame, clearance_index: DataFrame
) -> DataFrame:
    """Key each label by whichever of its compartments appears in the fewest clearances."""
    compartment_counts = clearance_index.groupBy("compartment").agg(
        F.expr("count(1) AS n_clearances")
    )
    exploded = labels.selectExpr("*", "explode_outer(needed) AS compartment")
    exploded = null_safe_join(exploded, compartment_counts, ["compartment"], "left")
    return first_row_per_group(exploded, labels.columns, ["n_clearances"]).drop(
        "n_clearances"
    )


def visibility_counts(df: DataFrame, readers: DataFrame) -> DataFrame:
    """Count the rows that are visible, hidden by level and hidden by compartment for each reader.

    Rows are reduced to distinct labels and readers to distinct clearances. Each label is joined
    only to clearances that have its rarest compartment, avoiding a cross join of readers and rows.
    """
    clearance_keys = ["clearance", "granted"]
    readers = readers.select(
        "principal", "clearance", to_sorted_set("compartments").alias("granted")
    )
    rows_by_label = df.groupBy(
        "label_level", to_sorted_set("label_compartments").alias("needed")
    )
    labels, clearances = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(rows_by_label.agg(F.expr("count(1) AS n_rows"))),
        lambda: checkpoint(readers.select(*clearance_keys).distinct()),
    )
    # Add a null compartment to every clearance. It is the join key for labels that require no
    # compartments and for the per-level totals.
    clearance_index = clearances.selectExpr(
        "*", "explode(array_append(granted, NULL)) AS compartment"
    )
    level_totals = labels.groupBy("label_level").agg(
        F.expr("sum(n_rows) AS n_at_level")
    )
    label_index = union_by_name(
        _index_by_rarest_compartment(labels, clearance_index), level_totals
    )
    # Wrap the join key in a struct to make the join null-safe.
    clearance_index, label_index = (
        side.withColumn("compartment", F.struct("compartment"))
        for side in (clearance_index, label_index)
    )
    counts = (
        fan_out_join(clearance_index, measure(label_index), ["compartment"])
        .filter("label_level <= clearance")
        .groupBy(*clearance_keys)
        .agg(
            F.expr(
                "sum(if(size(array_except(needed, granted)) = 0, n_rows, 0)) AS visible_rows"
            ),
            F.expr("sum(n_at_level) AS cleared_rows"),
        )
    )
    total_rows = labels.selectExpr("coalesce(sum(n_rows), 0)").scalar()
    return (
        null_safe_join(readers, counts, clearance_keys, "left")
        .fillna(0, ["visible_rows", "cleared_rows"])
        .withColumn("all_rows", total_rows)
        .selectExpr(
            "principal",
            "visible_rows",
            "all_rows - cleared_rows AS hidden_by_level",
            "cleared_rows - visible_rows AS hidden_by_compartment",
        )
    )
