"""Tests for reports on small tables with hand-computed expected rows."""

from __future__ import annotations

import math

import pytest

from starcast.plans import coverage, feature_reports, rating_reports, similarity
from tests.helpers import assert_same_rows, create_data_dir, with_line_numbers

# The raters are {ann, bob} for the bar, {ann, bob, cat} for the cafe and {cat, dan} for the deli.
RATINGS = [
    ("ann", "bar", 5.0),
    ("ann", "bar", 3.0),
    ("ann", "cafe", 2.0),
    ("bob", "bar", 1.0),
    ("bob", "cafe", 4.0),
    ("cat", "cafe", 3.0),
    ("cat", "deli", 2.0),
    ("dan", "deli", 5.0),
    ("dan", "bar", 9.0),
    (None, "bar", 4.0),
]
PAIRS = [
    ("dan", "bar", 4.0),
    ("dan", "cafe", 5.0),
    ("ann", "bar", 5.0),
    ("eve", "deli", 4.0),
    ("eve", "inn", None),
    ("eve", None, 4.0),
]
USERS = [
    {"user_id": "dan", "friends": "cat", "fans": 99},
    {"user_id": "dan", "friends": "ann, bob,ann, dan, None, , zed", "fans": 4},
    {"user_id": "ann", "friends": "None", "fans": 2},
    {"user_id": "eve", "friends": "cat", "fans": 7},
]
BUSINESSES = [
    {"business_id": "bar", "categories": "Old", "attributes": {"Old": "True"}},
    {
        "business_id": "bar",
        "categories": "Food, Beer,Food",
        "attributes": {"Wifi": "True"},
    },
    {
        "business_id": "cafe",
        "categories": "Food,",
        "attributes": {"Wifi": "False", "Dogs": None},
    },
    {"business_id": "inn", "categories": "Beds"},
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("worked"),
        ratings=with_line_numbers(RATINGS),
        holdout_pairs=with_line_numbers(PAIRS),
        user_profiles=[{"line_no": n, **user} for n, user in enumerate(USERS)],
        business_profiles=[
            {"line_no": n, **business} for n, business in enumerate(BUSINESSES)
        ],
    )


def test_history_features_exclude_all_ratings_of_current_pair(spark, data_dir):
    features = [
        (1, 2.0, 1, 1.0),
        (1, 2.0, 1, 1.0),
        (2, 4.0, 2, 3.5),
        (1, 4.0, 2, 4.0),
        (1, 1.0, 2, 2.5),
        (1, 2.0, 2, 3.0),
        (1, 3.0, 1, 5.0),
        (0, None, 1, 2.0),
    ]
    expected = with_line_numbers(
        rating + values for rating, values in zip(RATINGS, features)
    )
    assert_same_rows(rating_reports.history_features(spark, data_dir), expected)


def test_friend_features_deduplicate_friends_and_use_mean_ratings(spark, data_dir):
    features = [(3, 2, 2.5), (3, 2, 3.0), (0, 0, None), (1, 1, 2.0), (1, 0, None)]
    expected = with_line_numbers(
        pair[:2] + values for pair, values in zip(PAIRS, features)
    )
    assert_same_rows(rating_reports.friend_rating_features(spark, data_dir), expected)


def test_cold_start_coverage(spark, data_dir):
    expected = [
        (True, True, True, True, False, 2, 0.4),
        (True, True, True, True, True, 1, 0.2),
        (True, False, False, True, False, 1, 0.2),
        (True, True, False, False, False, 1, 0.2),
    ]
    assert_same_rows(coverage.cold_start_coverage(spark, data_dir), expected)


def test_attribute_coverage(spark, data_dir):
    expected = [("Wifi", 1, 1, 0, 1, 3.0, 3.0), ("Dogs", 0, 0, 1, 2, None, None)]
    assert_same_rows(feature_reports.attribute_coverage(spark, data_dir), expected)


def test_category_summary(spark, data_dir):
    expected = [("Food", 2, 6, 3, 3.0), ("Beer", 1, 3, 2, 3.0), ("Beds", 1, 0, 0, None)]
    assert_same_rows(rating_reports.category_rating_summary(spark, data_dir), expected)


def test_range_drift(spark, data_dir):
    drift_df = feature_reports.feature_range_drift(spark, data_dir)
    expected = [
        ("u_fans", 2.0, 4.0, 2.5, 0.5, 2.0, 7.0, 4.8, 0.0, 2),
        ("b_stars", None, None, None, 1.0, None, None, None, 1.0, 0),
    ]
    assert_same_rows(drift_df.where("feature IN ('u_fans', 'b_stars')"), expected)


def test_recommendations_are_seeded_only_by_liked_businesses(spark, data_dir):
    expected = [("bob", 1, "deli", 0.25, "cafe"), ("dan", 1, "cafe", 0.25, "deli")]
    assert_same_rows(similarity.recommend_similar_businesses(spark, data_dir), expected)


def test_recommendation_quality(spark, data_dir):
    """Dan's relevant items are the bar and the cafe. Eve's is the deli, the third most popular."""
    expected = [
        ("similar", 2, 1, 1, 1, 0.25, 1 / (1 + 1 / math.log2(3)) / 2),
        ("popular", 2, 2, 3, 3, 1.0, 0.75),
    ]
    assert_same_rows(similarity.recommendation_quality(spark, data_dir), expected)
