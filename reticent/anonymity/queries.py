"""Re-identification risk audits and anonymized releases of employee records."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.aggregates.guards import MIN_GROUP_SIZE
from reticent.anonymity.classes import (
    homogeneous_classes,
    risk_per_subset,
    small_equivalence_classes,
)
from reticent.anonymity.generalization import generalize
from reticent.anonymity.recoding import microaggregate, recode_locally
from reticent.functions.money import band_number
from reticent.operators.execution import checkpoint, run_concurrently, require_empty
from reticent.personnel.lookups import POSITION_COLUMNS, with_lookups
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

QUASI_IDENTIFIERS = ["dept_id", "division", "grade", "salary_band", "title"]
PAY_BAND_WIDTHS = [1_000, 10_000, 50_000]


def _read_enriched_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lookups(
        *read_tables(spark, data_dir, "employees", "departments", "titles")
    )


def _publish_anonymous(store: Store, records: DataFrame, k: int) -> DataFrame:
    """Write `public/records` without `emp_id` and validate that it is `k`-anonymous.

    Rows are sorted by the published columns to prevent linkage by row position. `emp_id` only
    breaks ties, which lets a very large class span multiple files.
    """
    public_columns = records.drop("emp_id").columns
    with store.withdrawn_on_error("public/records"):
        published = store.write(
            "public/records",
            records.orderBy(*public_columns, "emp_id").select(*public_columns),
        )
        require_empty(
            small_equivalence_classes(published, public_columns, k),
            f"a class has fewer than {k} rows",
        )
    return published


def k_anonymity_audit(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """List the combinations of department and title that fewer than `k` employees share."""
    employees = read_table(spark, data_dir, "employees")
    return small_equivalence_classes(
        employees, POSITION_COLUMNS, k, "min(emp_id) AS first_emp_id"
    )


def class_homogeneity_audit(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE, diversity: int = 3
) -> DataFrame:
    """Find groups with at least `k` employees but fewer than `diversity` distinct salaries."""
    employees = read_table(spark, data_dir, "employees")
    return homogeneous_classes(
        employees, POSITION_COLUMNS, "salary", k, diversity
    ).withColumnsRenamed({"n_values": "n_salaries", "top_value": "top_salary"})


def quasi_identifier_risk(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Measure re-identification risk for every combination of quasi-identifiers."""
    salary_band = band_number("salary", PAY_BAND_WIDTHS[0])
    employees = _read_enriched_employees(spark, data_dir).withColumn(
        "salary_band", salary_band
    )
    return risk_per_subset(employees, QUASI_IDENTIFIERS, k)


def k_anonymize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = MIN_GROUP_SIZE,
    max_dropped: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Publish employee records with the minimal generalization that makes them `k`-anonymous.

    `max_dropped` caps the fraction of records dropped; the dropped count is written to `report`.
    """
    store = Store(spark, out_dir)
    wildcard = F.lit("*")
    bands = [
        (band_number("salary", width) * width).cast("string")
        for width in PAY_BAND_WIDTHS
    ]
    hierarchies = {
        "unit": [F.expr("string(dept_id)"), F.col("division"), wildcard],
        "post": [F.col("title"), F.col("grade"), wildcard],
        "pay_band": [*bands, wildcard],
    }
    employees = _read_enriched_employees(spark, data_dir)
    release, n_dropped = generalize(employees, "emp_id", hierarchies, k, max_dropped)
    release = release.withColumnRenamed("pay_band_level", "pay_level")
    published, _ = run_concurrently(
        spark,
        lambda: _publish_anonymous(store, release, k),
        lambda: store.write(
            "report", spark.sql(f"SELECT {n_dropped}L AS employees_dropped")
        ),
    )
    return published


def local_recoding_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish all employee records with `k`-anonymity, generalizing each only as much as needed.

    Each row has a `unit` (level 0 department, 1 division, 2 '*'), a `post` (0 title, 1 grade,
    2 '*') and the salary range of its class. `report` summarizes the information loss.
    """
    store = Store(spark, out_dir)
    employees = _read_enriched_employees(spark, data_dir).select(
        "emp_id", *POSITION_COLUMNS, "division", "grade", "salary"
    )
    published = _publish_anonymous(store, checkpoint(recode_locally(employees, k)), k)
    report = published.groupBy("unit_level", "post_level").agg(
        F.expr("count(1) AS employees"),
        F.expr("avg(salary_high - salary_low) AS mean_salary_range"),
    )
    store.write("report", report)
    return published


def microaggregate_salaries(
    spark: SparkSession, data_dir: str, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Replace each salary with the mean of at least `k` adjacent salaries in its department."""
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "dept_id", "salary"
    )
    masked = microaggregate(employees, ["dept_id"], "salary", "emp_id", k)
    return masked.drop("salary").withColumnRenamed("masked", "masked_salary")
