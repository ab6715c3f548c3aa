"""Aggregate statistics with disclosure controls, and audits for inference attacks on them."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.aggregates import attacks, guards, sketches
from reticent.aggregates.guards import MIN_GROUP_SIZE, PUBLISHED_COLUMN_NAMES
from reticent.functions.money import money_from_double
from reticent.functions.secrets import TRIAL_SECRET
from reticent.functions.times import utc_date
from reticent.operators.execution import checkpoint
from reticent.operators.overlap import find_similar_pairs
from reticent.personnel.changes import find_new_hires
from reticent.personnel.lookups import POSITION_COLUMNS, with_grade
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

SALARY_BOUNDS = (0, 200_000)


def threshold_aggregate(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return mean salary and headcount per department and title, suppressing groups under `k`."""
    guarded = guards.guarded_averages(
        read_table(spark, data_dir, "employees"), POSITION_COLUMNS, "salary", k
    )
    return guarded.withColumnsRenamed(PUBLISHED_COLUMN_NAMES)


def guarded_department_averages(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return mean salary and headcount per department, suppressing departments under `k`."""
    employees = read_table(spark, data_dir, "employees")
    guarded = guards.guarded_averages(employees, ["dept_id"], "salary", k)
    return guarded.withColumnsRenamed(PUBLISHED_COLUMN_NAMES)


def complementary_suppression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish title and department averages so differencing cannot isolate fewer than `k` people.

    `public/averages` is written without `status`, which would reveal which groups are small.
    """
    employees = read_table(spark, data_dir, "employees")
    groups = guards.with_complementary_suppression(
        employees, "dept_id", "title", "salary", k
    )
    level_expr = "if(is_margin, 'department', 'title') AS group_level"
    result = checkpoint(
        groups.selectExpr(
            level_expr, *POSITION_COLUMNS, "status", "mean", "size"
        ).withColumnsRenamed(PUBLISHED_COLUMN_NAMES)
    )
    Store(spark, out_dir).write("public/averages", result.drop("status"))
    return result


def noisy_aggregate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str = TRIAL_SECRET,
    release: str = "department_totals",
    epsilon: float = 1.0,
) -> DataFrame:
    """Publish department headcounts and salary totals with noise that reruns cannot average out."""
    employees = read_table(spark, data_dir, "employees")
    noisy_totals = guards.noisy_totals(
        employees, ["dept_id"], "salary", SALARY_BOUNDS, epsilon, secret, release
    )
    return Store(spark, out_dir).write(f"public/{release}", noisy_totals)


def guarded_customer_balances(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (3, 10)
) -> DataFrame:
    """Return the mean customer balance per nation and segment for each suppression threshold.

    Null and invalid balances do not count toward a group's size.
    """
    customers, nations = read_tables(spark, data_dir, "customer", "nation")
    balances = customers.withColumn("balance", money_from_double("c_acctbal"))
    joined = balances.join(nations, F.expr("c_nationkey = n_nationkey"))
    averages = guards.averages(
        guards.group_totals(joined, ["n_name", "c_mktsegment"], "balance")
    )
    per_threshold = averages.withColumn("k", F.explode(F.lit(list(thresholds))))
    return guards.suppress_unless(per_threshold, "size >= k").selectExpr(
        "k", "n_name", "c_mktsegment", "mean AS safe_avg_balance", "size AS group_size"
    )


def guarded_usage_statistics(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return daily usage per object, suppressing days with fewer than `k` distinct users."""
    objects_expr = "array_distinct(touches.object_name) AS objects"
    usage = (
        read_table(spark, data_dir, "access_requests")
        .withColumn("request_date", utc_date("ts"))
        .selectExpr("request_id", "request_date", "principal", "est_rows", objects_expr)
        .distinct()
        .selectExpr("*", "explode(objects) AS object_name")
        .filter("object_name IS NOT NULL")
    )
    guarded = guards.guarded_averages(
        usage,
        ["object_name", "request_date"],
        "CAST(est_rows AS decimal(24,4))",
        k,
        person="principal",
        mean_type="decimal(38,4)",
    )
    return guarded.withColumnsRenamed({"mean": "safe_avg_rows", "size": "n_people"})


def tracker_audit(
    spark: SparkSession, data_dir: str, tracker: str = "emp_id % 2 = 0"
) -> DataFrame:
    """Run a tracker attack that recovers each suppressed group's total from four permitted sums."""
    employees = read_table(spark, data_dir, "employees")
    return attacks.run_tracker_attack(employees, POSITION_COLUMNS, "salary", tracker)


def margin_differencing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries disclosed by differencing department averages and their per-title averages."""
    employees = read_table(spark, data_dir, "employees")
    return attacks.margin_leaks(employees, "dept_id", "title", "salary")


def republication_differencing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new hires whose salary is disclosed by differencing daily department averages."""
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    hires = find_new_hires(employees, changes).withColumn("hire_date", utc_date("ts"))
    return attacks.republication_leaks(employees, hires)


def approx_column_readers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct principals requesting each column, per month and overall.

    The estimates are computed only from the stored `reader_sketches`.
    """
    requests, catalog = read_tables(
        spark, data_dir, "access_requests", "object_columns"
    )
    monthly = sketches.monthly_reader_sketches(requests, catalog)
    return sketches.reader_estimates(
        Store(spark, out_dir).write("reader_sketches", monthly)
    )


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary deciles per grade, to choose equal-frequency bands for generalization."""
    graded_employees = with_grade(*read_tables(spark, data_dir, "employees", "titles"))
    bounds = sketches.decile_bounds(graded_employees, ["grade"], "salary")
    return bounds.withColumnRenamed("size", "n_employees")
