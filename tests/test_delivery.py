"""End-to-end tests for the main job, from raw text files to exported predictions."""

from __future__ import annotations

import math
import shutil
from dataclasses import astuple
from pathlib import Path

import pytest

from starcast import cli
from starcast.models.boosting import (
    FULL_MODELS,
    BoostingConfig,
    score,
    with_min_leaf_rows,
)
from starcast.plans import similarity_sql
from starcast.sources.inputs import BUSINESSES_JSON, PAIRS_CSV, RATINGS_CSV, USERS_JSON
from tests.helpers import (
    read_export,
    run_sql,
)

MODELS = (
    BoostingConfig(6, 4, 0.4, feature_share=0.7, min_leaf_rows=4),
    BoostingConfig(8, 3, 0.5),
)


@pytest.fixture(scope="module")
def files(medium_data, tmp_path_factory) -> Path:
    """Write the medium dataset as raw input text files and return their directory."""
    input_dir = tmp_path_factory.mktemp("delivery")
    for input_file in (RATINGS_CSV, PAIRS_CSV, USERS_JSON, BUSINESSES_JSON):
        _, lines = run_sql(
            f"SELECT raw_line FROM {input_file.name} ORDER BY line_no", medium_data
        )
        (input_dir / input_file.text_file).write_text(
            "".join(f"{line}\n" for (line,) in lines), "utf-8"
        )
    return input_dir


def test_production_model_hyperparameters():
    assert [astuple(config) for config in FULL_MODELS] == [
        (325, 8, 0.07, 0.7, 4, 555),
        (525, 10, 0.1, 1.0, 1, 555),
    ]
    assert [config.min_leaf_rows for config in with_min_leaf_rows(FULL_MODELS, 3)] == [
        4,
        3,
    ]


def test_predict_command_scores_pairs_without_profiles(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("user_id,business_id,stars\nu,b,4\nv,b,5\n")
    (tmp_path / "wanted.csv").write_text('user_id,business_id\nnew,"odd"\nu,b\n')
    (tmp_path / "user.json").write_text("")
    (tmp_path / "business.json").write_text("\n")
    paths = [str(tmp_path / name) for name in (".", "wanted.csv", "out")]
    cli.main(["predict", *paths, "--compact", "--min-leaf-rows", "30"], spark)
    _, exported = read_export(tmp_path / "out" / "predictions")
    assert exported == [["new", '"odd"', "4.5"], ["u", "b", "4.5"]]


def test_similar_command_exports_sorted_pairs(spark, files, medium_data, tmp_path):
    cli.main(["similar", str(files / "ratings.csv"), str(tmp_path)], spark)
    _, expected = run_sql(similarity_sql.EXPORTED_SIMILAR_BUSINESSES, medium_data)
    _, exported = read_export(tmp_path / "similar_businesses")
    assert exported == [
        [id_a, id_b, str(similarity)] for _, id_a, id_b, similarity in sorted(expected)
    ]


def test_cli_runs_job_by_name_with_options(spark, small_data, tmp_path):
    options = ["--top", "3", "--result", str(tmp_path / "worst")]
    cli.main(["worst_predicted_businesses", small_data, *options], spark)
    assert spark.read.parquet(str(tmp_path / "worst")).count() == 3
