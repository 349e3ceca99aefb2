"""Check the join, ordering, component, scaling and statistics operators against reference results."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starcast.operators.components import connected_components
from starcast.operators.joins import join_lookups, find_skewed_keys, tiled_join
from starcast.operators.ordering import latest_per_key, add_row_numbers
from starcast.operators.scaling import scale_features
from starcast.operators.statistics import pairwise_correlations
from starcast.sources.tables import create_literal_df
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def wide_session(spark):
    """Return a session with 16 shuffle partitions, and with AQE and auto-broadcast disabled.

    This leaves skew handling entirely to the operators under test.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def create_skewed_df(session, n_rows, value_col):
    """Create a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    return session.range(n_rows).selectExpr(key_expr, f"id AS {value_col}")


def get_max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookups_matches_plain_join(wide_session, how):
    skewed_df = create_skewed_df(wide_session, 3000, "row")
    lookup_df = wide_session.range(2000).selectExpr(
        "id DIV 2 AS key", "id AS looked_up"
    )
    assert_same_rows(
        join_lookups(skewed_df, {"key": lookup_df}, how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_join_lookups_distributes_skewed_key_across_partitions(wide_session):
    skewed_df = create_skewed_df(wide_session, 30_000, "row")
    lookup_df = wide_session.range(30_000).selectExpr("id AS key", "id AS looked_up")
    assert len(find_skewed_keys(skewed_df, ["key"])) == 1
    assert (
        get_max_partition_fraction(join_lookups(skewed_df, {"key": lookup_df})) < 0.15
    )


def test_find_skewed_keys_handles_sampling_and_inflated_size_estimate(wide_session):
    large_df = create_skewed_df(wide_session, 1_000_000, "row")
    overestimated_df = create_skewed_df(wide_session, 30_000, "row").join(
        large_df.select("row"), "row"
    )
    for df in (large_df, overestimated_df):
        assert list(find_skewed_keys(df, ["key"]).values()) == [22]


def test_tiled_join_matches_plain_join_and_balances_partitions(wide_session):
    left_df = create_skewed_df(wide_session, 600, "left")
    right_df = create_skewed_df(wide_session, 450, "right")
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=16)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.15


def test_add_row_numbers_follows_sort_order_with_many_ties(spark_at_scale):
    values = [5] * 500 + random.Random(1).sample(range(-(2**40), 2**40), 500)
    df = spark_at_scale.createDataFrame([(value,) for value in values], "value bigint")
    assert sorted(add_row_numbers(df, "value").collect()) == list(
        enumerate(sorted(values), 1)
    )


def test_latest_per_key_keeps_entire_record_including_nulls(spark):
    records = [("a", 9, None), ("a", 2, "old"), ("A", 1, "other"), (None, 3, "no id")]
    df = create_literal_df(spark, records, "id string, line_no int, text string")
    latest_df = latest_per_key(df, "id")
    assert_same_rows(latest_df, [("a", 9, None), ("A", 1, "other")])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1999))]
    edges += [(5000, 5001), (5001, 5002), (5002, 5000), (5001, 5000), (7000, 7000)]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in range(1000, 2000)
    ]
    expected += [(node, 5000) for node in range(5000, 5003)]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


def test_scale_features_fills_nulls_after_scaling_and_does_not_clip(spark):
    ranges = [
        ("flag", -1, 1),
        ("constant", 7, 7),
        ("unseen", None, None),
        ("tiny", 0, 1e-7),
    ]
    rows = [
        (-1.0, 7.0, 3.0, 1e-7),
        (0.0, 9.0, None, 0.0),
        (3.0, 7.0, 3.0, 0.0),
        (None,) * 4,
    ]
    scaled_df = scale_features(
        create_literal_df(
            spark, rows, "flag double, constant double, unseen double, tiny double"
        ),
        create_literal_df(
            spark, ranges, "feature string, min_value double, max_value double"
        ),
    )
    expected = [
        (0.0, 0.0, -1.0, 1.0),
        (0.5, 2.0, -1.0, 0.0),
        (2.0, 0.0, -1.0, 0.0),
        (-1.0,) * 4,
    ]
    assert_same_rows(scaled_df, expected)


def test_pairwise_correlations_handle_nulls_large_offsets_and_constants(spark):
    rng = np.random.default_rng(3)
    base = np.sort(rng.normal(size=600))
    pdf = pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + np.round(base * 8 + rng.normal(size=600)),
            "late": np.where(base > 0.5, -base + rng.normal(size=600), np.nan),
            "stepped": np.where(base > 0.5, 0.1, base),
            "void": np.nan,
        }
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    df = session.createDataFrame(pdf).replace(float("nan"), None).coalesce(3)

    def compute_expected_row(col_a, col_b):
        pair_pdf = pdf[[col_a, col_b]].dropna()
        has_variance = len(pair_pdf) > 1 and pair_pdf.nunique().min() > 1
        return (
            col_a,
            col_b,
            len(pair_pdf),
            float(np.corrcoef(pair_pdf.T)[0, 1]) if has_variance else None,
        )

    expected = [
        compute_expected_row(col_a, col_b)
        for col_a in pdf
        for col_b in pdf
        if col_a < col_b
    ]
    assert_same_rows(pairwise_correlations(df, list(pdf)), expected)
