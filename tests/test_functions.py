from __future__ import annotations

import hashlib
import hmac
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reticent.functions.money import band_number, money_from_double, truncated_mean
from reticent.functions.secrets import hmac_sha256, random_id
from reticent.functions.sets import to_sorted_set, fingerprint_without, set_fingerprint
from reticent.functions.times import time_bucket_start, utc_date
from tests.support import make_dataframe, money, collect_rows

MAX_MONEY = "999999999999999.9999"


def test_means_are_truncated_toward_zero_at_any_magnitude(spark):
    cases = {
        "91666.6666": [120000, 90000, 65000],
        "-0.6666": [-1, -1, 0],
        "0": ["-0.0001", 0, 0],
        "999999999999999.9998": [MAX_MONEY, MAX_MONEY, "999999999999999.9998"],
        f"-{MAX_MONEY}": [f"-{MAX_MONEY}"] * 2,
    }
    rows = [
        (mean, money(amount)) for mean, amounts in cases.items() for amount in amounts
    ]
    amounts_df = make_dataframe(
        spark, [*rows, (None, None)], "expected string, amount decimal(19,4)"
    )
    means_df = amounts_df.groupBy("expected").agg(
        truncated_mean("sum(amount)", "count(amount)")
    )
    assert dict(collect_rows(means_df)) == {
        None: None,
        **{mean: money(mean) for mean in cases},
    }


def test_band_number_rounds_toward_negative_infinity(spark):
    amounts = [
        "-50000.0001",
        "-50000",
        "-0.0001",
        "0",
        "49999.9999",
        "50000",
        MAX_MONEY,
    ]
    df = make_dataframe(
        spark, [(money(amount),) for amount in amounts], "amount decimal(19,4)"
    )
    bands = [band for (band,) in collect_rows(df.select(band_number("amount", 50_000)))]
    assert bands == [-2, -1, -1, 0, 0, 1, 19_999_999_999]


def test_money_from_double_uses_shortest_decimal_representation(spark):
    values = [0.00005, -0.00005, 1.00115, float("nan"), float("-inf"), 1e14, None]
    df = make_dataframe(spark, [(value,) for value in values], "value double")
    converted = [
        amount for (amount,) in collect_rows(df.select(money_from_double("value")))
    ]
    assert converted == [
        Decimal("0.0001"),
        Decimal("-0.0001"),
        Decimal("1.0012"),
        *[None] * 4,
    ]


# Dummy secrets: short, non-ASCII, exactly one SHA-256 block, and longer than one block.
@pytest.mark.parametrize("secret", ["k", "gehëim", "s" * 64, "s" * 65])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, secret):
    messages = ["", "name:0:17", "ünï" * 50]
    df = make_dataframe(spark, [(message,) for message in messages], "message string")
    digests_df = df.select(hmac_sha256(spark, secret, F.col("message")).alias("digest"))
    assert collect_rows(digests_df) == [
        (hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest(),)
        for message in messages
    ]
    assert "0x" not in digests_df._jdf.queryExecution().toString()


def test_random_ids_differ_between_rows_and_between_calls(spark):
    rows = collect_rows(
        spark.range(500).select(random_id().alias("a"), random_id().alias("b"))
    )
    ids = [value for row in rows for value in row]
    assert len(set(ids)) == 1000
    assert {uuid.UUID(value).version for value in ids} == {4}


def test_fingerprints_distinguish_sets_and_support_element_removal(spark):
    sets = {"a": [1, 2, 3], "b": [3, 1, 2], "c": [1, 2], "d": [0, 1, 2]}
    df = make_dataframe(
        spark, [(n, x) for n, xs in sets.items() for x in xs], "name string, x bigint"
    )
    fingerprints_df = df.groupBy("name").agg(set_fingerprint("x").alias("whole"))
    fingerprints = {
        row[0]: row[1:]
        for row in collect_rows(
            fingerprints_df.select("*", fingerprint_without("whole", "3L"))
        )
    }
    assert fingerprints["a"][0] == fingerprints["b"][0] != fingerprints["d"][0]
    assert fingerprints["a"][1] == fingerprints["c"][0]


def test_to_sorted_set_deduplicates_and_drops_nulls(spark):
    df = make_dataframe(
        spark, [(None,), ([None],), (["b", None, "B", "b"],)], "names array<string>"
    )
    assert collect_rows(df.select(to_sorted_set("names"))) == [
        ([],),
        ([],),
        (["B", "b"],),
    ]


def test_dates_and_time_buckets_use_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=timezone.utc) for year in (1969, 2025)
    ]
    df = make_dataframe(spark, [(ts,) for ts in timestamps], "ts timestamp")
    assert collect_rows(
        df.select(utc_date("ts"), time_bucket_start("ts", timedelta(minutes=10)))
    ) == [(date(ts.year, 12, 31), ts.replace(minute=50, second=0)) for ts in timestamps]
