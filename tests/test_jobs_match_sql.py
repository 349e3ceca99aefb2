"""Check that every job with an exact result returns the same rows as its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.plans import (
    baselines,
    baselines_sql,
    coverage,
    coverage_sql,
    feature_reports,
    feature_reports_sql,
    loading,
    loading_sql,
    matrices,
    matrices_sql,
    merging,
    merging_sql,
    rating_reports,
    rating_reports_sql,
    similarity,
    similarity_sql,
)
from starcast.streaming import feed, feed_sql, profiles, profiles_sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    loading.load_ratings_csv: loading_sql.LOADED_RATINGS,
    loading.load_pairs_csv: loading_sql.LOADED_PAIRS,
    loading.load_user_json: loading_sql.LOADED_USERS,
    loading.load_business_json: loading_sql.LOADED_BUSINESSES,
    loading.input_file_audit: loading_sql.LINE_COUNTS,
    merging.upsert_user_profiles: merging_sql.MERGED_USER_PROFILES,
    merging.upsert_business_features: merging_sql.MERGED_BUSINESS_FEATURES,
    merging.merge_rating_totals: merging_sql.MERGED_RATING_TOTALS,
    coverage.entity_universe: coverage_sql.ENTITY_UNIVERSE,
    coverage.prune_profiles: coverage_sql.PROFILE_PRUNING_STATUS,
    coverage.cold_start_coverage: coverage_sql.COLD_START_COVERAGE,
    matrices.user_features: matrices_sql.ENCODED_USERS,
    matrices.business_features: matrices_sql.ENCODED_BUSINESSES,
    matrices.opening_day_counts: matrices_sql.OPENING_DAY_COUNTS,
    matrices.entity_feature_table: matrices_sql.ENTITY_FEATURES,
    matrices.enrich_ratings: matrices_sql.ENRICHED_RATINGS,
    matrices.enrich_pairs: matrices_sql.ENRICHED_PAIRS,
    matrices.feature_ranges: matrices_sql.FEATURE_RANGES,
    matrices.training_matrix: matrices_sql.TRAINING_MATRIX,
    matrices.scoring_matrix: matrices_sql.SCORING_MATRIX,
    matrices.scoring_matrix_train_ranges: matrices_sql.SCORING_MATRIX_TRAIN_RANGES,
    feature_reports.feature_range_drift: feature_reports_sql.FEATURE_RANGE_DRIFT,
    feature_reports.feature_label_correlation: feature_reports_sql.FEATURE_LABEL_CORRELATION,
    feature_reports.feature_pair_correlation: feature_reports_sql.FEATURE_PAIR_CORRELATION,
    feature_reports.text_code_collisions: feature_reports_sql.TEXT_CODE_COLLISIONS,
    feature_reports.attribute_coverage: feature_reports_sql.ATTRIBUTE_COVERAGE,
    rating_reports.rating_totals: rating_reports_sql.RATING_TOTALS,
    rating_reports.profile_average_gap: rating_reports_sql.PROFILE_AVERAGE_GAPS,
    rating_reports.history_features: rating_reports_sql.LEAVE_PAIR_OUT_MEANS,
    rating_reports.friend_rating_features: rating_reports_sql.FRIEND_OPINIONS,
    rating_reports.category_rating_summary: rating_reports_sql.CATEGORY_RATING_SUMMARY,
    baselines.profile_baseline_predictions: baselines_sql.BASELINE_PREDICTIONS,
    baselines.baseline_rmse: baselines_sql.BASELINE_RMSE,
    baselines.baseline_error_histogram: baselines_sql.BASELINE_ERROR_HISTOGRAM,
    baselines.error_by_history: baselines_sql.ERROR_BY_HISTORY,
    baselines.worst_predicted_businesses: baselines_sql.WORST_PREDICTED_BUSINESSES,
    baselines.prediction_calibration: baselines_sql.PREDICTION_CALIBRATION,
    similarity.similar_businesses_export: similarity_sql.EXPORTED_SIMILAR_BUSINESSES,
    similarity.similar_pairs_with_profiles: similarity_sql.SIMILAR_PAIRS_WITH_PROFILES,
    similarity.similar_user_pairs: similarity_sql.SIMILAR_USERS,
    similarity.similar_business_groups: similarity_sql.SIMILAR_BUSINESS_GROUPS,
    similarity.similarity_threshold_sweep: similarity_sql.THRESHOLD_SWEEP,
    similarity.top_similar_businesses: similarity_sql.NEAREST_BUSINESSES,
    similarity.recommend_similar_businesses: similarity_sql.RECOMMENDED_NEIGHBORS,
    similarity.recommendation_quality: similarity_sql.RECOMMENDATION_QUALITY,
    similarity.similar_pairs_refresh: similarity_sql.SIMILAR_PAIR_CHANGES,
    feed.stream_append_ratings: feed_sql.APPENDED_RATINGS,
    feed.stream_business_totals: feed_sql.BUSINESS_TOTALS,
    feed.stream_training_rows: feed_sql.FEED_TRAINING_ROWS,
    feed.stream_daily_error: feed_sql.DAILY_ERROR,
    feed.stream_new_entities: feed_sql.NEW_ENTITIES,
    profiles.stream_user_feature_upserts: profiles_sql.UPSERTED_USER_FEATURES,
}

# The edge-case dataset runs with broadcast joins disabled to exercise the salted joins.
SESSION_FIXTURE_BY_DATASET = {
    "small_data": "spark",
    "awkward_data": "spark_at_scale",
    "empty_data": "spark",
}


def _compare(job, session, data_dir):
    assert_matches_sql(job(session, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since serial execution leaves most cores idle."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["data"]): pool.submit(
            _compare,
            case["job"],
            request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["data"]]),
            request.getfixturevalue(case["data"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
