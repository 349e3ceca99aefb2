"""Tests for approximation error bounds, persisted side outputs and physical query plans."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from starcast.plans import (
    baselines,
    baselines_sql,
    coverage,
    feature_reports,
    matrices,
    matrices_sql,
    rating_reports,
    rating_reports_sql,
    similarity,
)
from starcast.sources.schemas import ENTITIES
from starcast.sources.tables import read_table
from tests.helpers import assert_same_rows, read_export, run_sql


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_accurate(rows, values_sql, data_dir):
    values_by_group = defaultdict(list)
    for group, value in run_sql(values_sql, data_dir)[1]:
        values_by_group[group].append(value)
    assert set(values_by_group) <= {row[0] for row in rows}
    for group, pct, n, estimate in rows:
        values = np.array(values_by_group[group])
        assert n == len(values)
        if not n:
            assert estimate is None
            continue
        assert np.isclose(values, estimate, rtol=0, atol=1e-12).any()
        assert np.sum(values < estimate) <= (pct / 100 + 0.001) * n + 1
        assert np.sum(values <= estimate) >= (pct / 100 - 0.001) * n - 1


def test_feature_quantiles(spark, data_dir):
    rows = feature_reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 38 * 5
    unpivoted_sql = matrices_sql.unpivot_features_sql(matrices_sql.TRAINING_ROWS)
    non_null_sql = f"SELECT feature, value FROM {unpivoted_sql} WHERE value IS NOT NULL"
    assert_quantiles_accurate(rows, non_null_sql, data_dir)


def test_error_quantiles(spark, data_dir):
    rows = baselines.approx_error_quantiles(spark, data_dir).collect()
    errors_sql = f"SELECT floor(stars)::INT, miss FROM {baselines_sql.BASELINE_ERRORS}"
    assert_quantiles_accurate(rows, errors_sql, data_dir)


def test_distinct_counts(spark, data_dir):
    approx_rows = sorted(
        rating_reports.approx_distinct_by_state(spark, data_dir).collect()
    )
    exact_rows = sorted(
        run_sql(rating_reports_sql.EXACT_DISTINCT_BY_STATE, data_dir)[1]
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_training_matrix_writes_features_as_vector_column(
    spark, awkward_data, tmp_path
):
    matrices.training_matrix(spark, awkward_data, str(tmp_path))
    written_rows = spark.read.parquet(str(tmp_path / "training_matrix")).collect()
    flattened_rows = [
        (*ids, *features.toArray().tolist(), stars)
        for *ids, features, stars in written_rows
    ]
    assert_same_rows(
        flattened_rows, run_sql(matrices_sql.TRAINING_MATRIX, awkward_data)[1]
    )


def test_prune_profiles_writes_used_records_with_all_columns(
    spark, awkward_data, tmp_path
):
    status_df = coverage.prune_profiles(spark, awkward_data, str(tmp_path))
    for entity in ENTITIES:
        used_df = status_df.where(f"kind = '{entity.kind}' AND verdict = 'used'")
        profiles_df = read_table(spark, awkward_data, entity.profile_table)
        written_df = spark.read.parquet(str(tmp_path / f"used_{entity.profile_table}"))
        assert_same_rows(written_df, profiles_df.join(used_df, "line_no", "left_semi"))


def test_baseline_predictions_are_exported_in_line_order(spark, awkward_data, tmp_path):
    predictions_df = baselines.profile_baseline_predictions(
        spark, awkward_data, str(tmp_path)
    )
    rows = sorted(predictions_df.collect())
    _, exported_rows = read_export(tmp_path / "baseline_predictions")
    expected = [(row.user_id, row.business_id, row.prediction) for row in rows]
    assert [(*ids, float(value)) for *ids, value in exported_rows] == expected


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_user_features_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_data, capsys
):
    plan = get_query_plan(matrices.user_features(spark, small_data), capsys)
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1
    assert "Python" not in plan
    assert "friends#" not in plan[plan.index(") Exchange") :]


def test_rating_totals_use_column_pruning_and_predicate_pushdown(
    spark, small_data, capsys
):
    plan = get_query_plan(rating_reports.rating_totals(spark, small_data), capsys)
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
    assert "GreaterThanOrEqual(stars,1.0)" in plan


def test_top_similar_businesses_apply_top_k_limit_before_shuffle(
    spark, small_data, capsys
):
    plan = get_query_plan(similarity.top_similar_businesses(spark, small_data), capsys)
    assert "row_number(), 10, Partial" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan
