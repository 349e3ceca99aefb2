"""Tests that shuffle volume scales linearly with input and skew handling preserves results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from starcast.models.ranking import take_first_unrated
from starcast.operators.features import enrich
from starcast.operators.keys import HashKeys
from starcast.plans import (
    rating_reports,
    similarity,
    similarity_sql,
)
from starcast.plans.history import History
from tests.helpers import (
    assert_matches_sql,
    create_data_dir,
    with_line_numbers,
    get_shuffle_write_counts,
    collect_stage_metrics,
)

N_USERS, N_RATED = 40, 60


@pytest.fixture(scope="module")
def busy_users(tmp_path_factory):
    """Create highly active users, with enough filler ratings that none qualifies as a hub."""
    active_ratings = [
        (f"u{u}", f"b{50 * u + n}", 5.0) for u in range(N_USERS) for n in range(N_RATED)
    ]
    filler_ratings = [(f"v{n}", f"c{n % 7}", 3.0) for n in range(N_USERS * N_RATED)]
    base_dir = tmp_path_factory.mktemp("busy")
    return create_data_dir(
        base_dir,
        ratings=with_line_numbers(active_ratings + filler_ratings),
        holdout_pairs=with_line_numbers(active_ratings),
    )


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the per-task limits so popular businesses in a small table trigger skew handling."""
    monkeypatch.setattr("starcast.operators.similarity.index.MAX_SORTED_SET", 12)
    monkeypatch.setattr("starcast.operators.similarity.overlaps.MAX_PLAIN_SIZE", 15)
    monkeypatch.setattr("starcast.models.neighbors.MAX_BLOCK_ASKERS", 3)


def test_hash_keys_stay_unique_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr("starcast.operators.keys._hash", F.length)
    df = spark.range(30).selectExpr("string(id % 20) AS name")
    assert df.select(HashKeys.of(df, "name").key("name")).distinct().count() == 20


def test_top_similar_businesses_shuffle_only_top_k_candidates(spark, busy_users):
    shuffle_counts = get_shuffle_write_counts(
        spark, similarity.top_similar_businesses, busy_users
    )
    assert max(shuffle_counts) < 15 * N_USERS * N_RATED


def test_top_similar_businesses_match_sql_with_skew_handling(
    spark, small_data, low_limits
):
    nearest_df = similarity.top_similar_businesses(spark, small_data)
    assert_matches_sql(nearest_df, similarity_sql.NEAREST_BUSINESSES, small_data)


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark, tmp_path):
    ratings = [
        (f"u{u}", f"b{(u + n * n) % 97}", 5.0) for u in range(200) for n in range(20)
    ]
    data_dir = create_data_dir(tmp_path, ratings=with_line_numbers(ratings))
    shuffle_counts = get_shuffle_write_counts(
        spark, similarity.recommend_similar_businesses, data_dir
    )
    assert max(shuffle_counts) <= len(ratings)


def test_recommendation_quality_does_not_shuffle_business_pairs(spark, busy_users):
    shuffle_counts = get_shuffle_write_counts(
        spark, similarity.recommendation_quality, busy_users
    )
    assert max(shuffle_counts) < 15 * N_USERS * N_RATED


def test_threshold_sweep_does_not_shuffle_pairs_below_min_threshold(spark, tmp_path):
    rng = random.Random(3)
    ratings = [
        (f"u{u}", f"b{b}", 5.0) for u in range(600) for b in rng.sample(range(400), 20)
    ]
    data_dir = create_data_dir(tmp_path, ratings=with_line_numbers(ratings))
    shuffle_counts = get_shuffle_write_counts(
        spark, similarity.similarity_threshold_sweep, data_dir
    )
    assert max(shuffle_counts) <= len(ratings)


def measure_shuffled_ids_per_rating(spark, job, base_dir):
    """Estimate IDs shuffled per rating, using IDs long enough to dominate the shuffle bytes."""
    rng = random.Random(8)
    users, businesses = (
        [rng.randbytes(5000).hex() for _ in range(100)] for _ in range(2)
    )
    ratings = [
        (user, business, 4.0)
        for user in users
        for business in rng.sample(businesses, 30)
    ]
    stages = collect_stage_metrics(
        spark, job, create_data_dir(base_dir, ratings=with_line_numbers(ratings))
    )
    return (
        sum(stage.shuffleWriteBytes() for stage in stages)
        / len(ratings)
        / len(users[0])
    )


def test_similar_pairs_approx_shuffles_surrogate_keys_instead_of_ids(spark, tmp_path):
    assert (
        measure_shuffled_ids_per_rating(
            spark, similarity.similar_pairs_approx, tmp_path
        )
        < 0.5
    )


def test_similar_user_pairs_shuffle_surrogate_keys_instead_of_ids(spark, tmp_path):
    assert (
        measure_shuffled_ids_per_rating(spark, similarity.similar_user_pairs, tmp_path)
        < 0.5
    )


def test_category_summary_does_not_shuffle_one_row_per_rater_and_category(
    spark, tmp_path
):
    profile = {"line_no": 1, "business_id": "b", "categories": "a, b, c, d, e"}
    ratings = [(f"u{n}", "b", 4.0) for n in range(2000)]
    data_dir = create_data_dir(
        tmp_path, ratings=with_line_numbers(ratings), business_profiles=[profile]
    )
    shuffle_counts = get_shuffle_write_counts(
        spark, rating_reports.category_rating_summary, data_dir
    )
    assert max(shuffle_counts) < 2 * len(ratings)


def test_enrich_uses_shuffled_hash_joins_without_sorting(
    spark_at_scale, awkward_data, capsys
):
    history = History(spark_at_scale, awkward_data)
    enrich(history.ratings, history.users, history.businesses).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_business_groups_shuffle_surrogate_keys_instead_of_user_ids(spark, tmp_path):
    rng = random.Random(8)
    users = [rng.randbytes(5000).hex() for _ in range(100)]
    ratings = [
        (user, f"b{b}", 4.0) for user in users for b in rng.sample(range(100), 30)
    ]
    data_dir = create_data_dir(tmp_path, ratings=with_line_numbers(ratings))
    stages = collect_stage_metrics(spark, similarity.similar_business_groups, data_dir)
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < len(ratings) * len(users[0]) / 2
    )


def test_similar_pairs_refresh_shuffles_at_most_one_id_per_rating(spark, tmp_path):
    rng = random.Random(8)
    users, businesses = (
        [rng.randbytes(5000).hex() for _ in range(100)] for _ in range(2)
    )
    ratings = [
        (user, business, 4.0)
        for user in users
        for business in rng.sample(businesses, 30)
    ]
    new_ratings = [("newcomer", business, 4.0) for business in businesses[::2]]
    data_dir = create_data_dir(
        tmp_path,
        ratings=with_line_numbers(ratings),
        rating_feed=with_line_numbers(new_ratings),
    )
    stages = collect_stage_metrics(spark, similarity.similar_pairs_refresh, data_dir)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2 * len(ratings) * len(
        users[0]
    )


def test_business_groups_shuffle_surrogate_keys_instead_of_business_ids(
    spark, tmp_path
):
    assert (
        measure_shuffled_ids_per_rating(
            spark, similarity.similar_business_groups, tmp_path
        )
        < 0.5
    )


def test_shared_candidate_list_is_not_fully_replicated_per_user(spark_at_scale):
    spark_range = spark_at_scale.range
    n_users = 200
    n_candidates = 500
    queries_df = spark_range(n_users).selectExpr("string(id) AS user_id", "1L AS query")
    candidate_exprs = (
        "1L AS query",
        "string(id) AS candidate",
        "double(-id) AS score",
        "int(id) AS rank_no",
    )
    candidates_df = spark_range(1, n_candidates + 1).selectExpr(*candidate_exprs)
    rated_df = queries_df.selectExpr("user_id", "user_id AS business_id")

    def job(*_):
        return take_first_unrated(queries_df, candidates_df, rated_df, 2)

    top_by_user = {
        user: [n for n in (1, 2, 3) if n != user][:2] for user in range(n_users)
    }
    expected = [
        (str(u), rank, str(n), -n)
        for u in top_by_user
        for rank, n in enumerate(top_by_user[u], 1)
    ]
    assert sorted(job().collect()) == sorted(expected)
    assert max(get_shuffle_write_counts(spark_at_scale, job, "")) < 10 * n_users
