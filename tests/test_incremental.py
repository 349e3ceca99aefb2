"""Tests for streaming and merge jobs across runs: late data, duplicates, failures and restarts."""

from __future__ import annotations

import json
import random

import pytest

from starcast.plans import merging, merging_sql, similarity, similarity_sql
from starcast.sources.keyed_table import KeyedTable
from starcast.streaming import feed, feed_sql, profiles, profiles_sql
from starcast.streaming.scoring import stream_score_pairs
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    get_file_mtimes,
    with_line_numbers,
    run_sql,
)


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that fails a job just before or just after its first table write.

    The write that creates a table does not trigger the failure.
    """

    def run_with_failure(job, after_writing):
        def inject_failure(write_method):
            def failing_write(table, *args, **kwargs):
                is_creation = args[0] == "start"
                if after_writing or is_creation:
                    write_method(table, *args, **kwargs)
                if not is_creation:
                    raise RuntimeError("stopped on purpose")

            return failing_write

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            for method_name in ("append", "merge", "add"):
                patch.setattr(
                    KeyedTable,
                    method_name,
                    inject_failure(getattr(KeyedTable, method_name)),
                )
            job()

    return run_with_failure


@pytest.fixture
def stream_in_pieces(spark, stopped, tmp_path):
    """Return a runner that streams a table in three shuffled batches.

    A failure is injected into the run that follows each of the first two batches.
    """

    def run_in_batches(job, table_name):
        tables = generate_edge_case_tables()
        rows = tables.pop(table_name)
        random.Random(8).shuffle(rows)
        data_dir = create_data_dir(tmp_path / "data", **tables)
        output_dir = str(tmp_path / "output")
        for batch_index, after_writing in enumerate((True, False)):
            add_rows(tmp_path / "data", table_name, rows[batch_index::3])
            stopped(lambda: job(spark, data_dir, output_dir), after_writing)
        job(spark, data_dir, output_dir)
        add_rows(tmp_path / "data", table_name, rows[2::3])
        return job(spark, data_dir, output_dir), data_dir, output_dir

    return run_in_batches


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.stream_business_totals, feed_sql.BUSINESS_TOTALS),
        (feed.stream_training_rows, feed_sql.FEED_TRAINING_ROWS),
        (feed.stream_daily_error, feed_sql.DAILY_ERROR),
        (feed.stream_new_entities, feed_sql.NEW_ENTITIES),
    ],
    ids=["totals", "training rows", "daily error", "new entities"],
)
def test_feed_jobs_process_records_exactly_once(stream_in_pieces, job, sql):
    result_df, data_dir, _ = stream_in_pieces(job, "rating_feed")
    assert_matches_sql(result_df, sql, data_dir)


def test_feed_ratings_are_appended_or_quarantined_exactly_once(spark, stream_in_pieces):
    result_df, data_dir, output_dir = stream_in_pieces(
        feed.stream_append_ratings, "rating_feed"
    )
    assert_matches_sql(result_df, feed_sql.APPENDED_RATINGS, data_dir)
    quarantine_df = KeyedTable(
        spark, f"{output_dir}/quarantine/rating_feed", ["rating_id"]
    ).read()
    invalid_ratings_sql = f"""
        SELECT DISTINCT rating_id,
               if(user_id || business_id IS NULL, 'no_id', 'bad_value') AS reason
        FROM rating_feed ANTI JOIN ({feed_sql.APPENDED_RATINGS}) USING (rating_id)"""
    assert_matches_sql(
        quarantine_df.select("rating_id", "reason"), invalid_ratings_sql, data_dir
    )


def test_user_upsert_keeps_latest_profile_regardless_of_arrival_order(stream_in_pieces):
    result_df, data_dir, _ = stream_in_pieces(
        profiles.stream_user_feature_upserts, "user_lines"
    )
    assert_matches_sql(result_df, profiles_sql.UPSERTED_USER_FEATURES, data_dir)


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    assert feed.stream_append_ratings(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (
            merging.upsert_user_profiles,
            merging_sql.MERGED_USER_PROFILES,
            "user_profiles",
        ),
        (
            merging.upsert_business_features,
            merging_sql.MERGED_BUSINESS_FEATURES,
            "business_features",
        ),
        (merging.merge_rating_totals, merging_sql.MERGED_RATING_TOTALS, "user_totals"),
    ],
    ids=["users", "businesses", "totals"],
)
def test_file_merge_is_idempotent(
    spark, awkward_data, stopped, tmp_path, job, sql, table
):
    for after_writing in (False, True):
        stopped(lambda: job(spark, awkward_data, str(tmp_path)), after_writing)
    mtimes_before = get_file_mtimes(tmp_path / table)
    report_df = job(spark, awkward_data, str(tmp_path))
    assert_matches_sql(report_df, sql, awkward_data)
    assert get_file_mtimes(tmp_path / table) == mtimes_before
    stored_df = KeyedTable(spark, str(tmp_path / table), report_df.columns[:1]).read()
    assert_same_rows(stored_df, report_df.select(*stored_df.columns))


@pytest.mark.parametrize(
    ("job", "table", "key", "field", "column"),
    [
        (merging.upsert_user_profiles, "user_profiles", "user_id", "fans", "fans"),
        (
            merging.upsert_business_features,
            "business_features",
            "business_id",
            "is_open",
            "b_is_open",
        ),
    ],
    ids=["users", "businesses"],
)
def test_upsert_can_revert_profile_to_earlier_value(
    spark, tmp_path, job, table, key, field, column
):
    data_dir = create_data_dir(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for file_name, value in (("monday", 1), ("tuesday", 0), ("wednesday", 1)):
        (tmp_path / file_name).write_text(json.dumps({key: "x", field: value}))
    for file_name, value in (
        ("monday", 1),
        ("tuesday", 0),
        ("wednesday", 1),
        ("tuesday", 1),
    ):
        (report_row,) = job(
            spark, data_dir, output_dir, str(tmp_path / file_name)
        ).collect()
        (stored_row,) = (
            KeyedTable(spark, f"{output_dir}/{table}", [key]).read().collect()
        )
        assert report_row[column] == stored_row[column] == value
    assert report_row.change_kind == "kept"


def test_merge_rating_totals_deduplicates_files_by_content(spark, tmp_path):
    data_dir = create_data_dir(tmp_path / "data", ratings=[(1, "u", "b", 1.0)])
    for file_name, stars in (("monday", 2), ("tuesday", 4), ("monday again", 2)):
        (tmp_path / file_name).write_text(f"header\nu,b,{stars}\n")
        merging.merge_rating_totals(
            spark, data_dir, str(tmp_path / "out"), str(tmp_path / file_name)
        )
    totals_table = KeyedTable(spark, str(tmp_path / "out" / "user_totals"), ["user_id"])
    assert_same_rows(totals_table.read(), [("u", 3, 7.0)])


def test_incremental_pair_refresh_matches_full_recompute(spark, stopped, tmp_path):
    tables = generate_edge_case_tables()
    feed_rows = tables.pop("rating_feed")
    data_dir = create_data_dir(tmp_path / "data", **tables, rating_feed=feed_rows[:100])

    def refresh():
        return similarity.similar_pairs_refresh(spark, data_dir, str(tmp_path / "out"))

    stopped(refresh, after_writing=True)
    add_rows(tmp_path / "data", "rating_feed", feed_rows[100:])
    refresh()
    mtimes_before = get_file_mtimes(tmp_path / "out")
    refresh()
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    _, changes = run_sql(similarity_sql.SIMILAR_PAIR_CHANGES, data_dir)
    pairs_table = KeyedTable(
        spark, str(tmp_path / "out" / "similar_pairs"), similarity.BUSINESS_PAIR_COLUMNS
    )
    assert_same_rows(
        pairs_table.read(),
        [(a, b, new_score) for a, b, _, new_score, _ in changes if new_score],
    )


def test_refresh_indexes_only_businesses_with_new_raters(spark, tmp_path):
    ratings = [
        (user, business, 4.0) for business in "abcd" for user in (business, "all")
    ]
    feed_rows = [(1, "a", "b", 5.0), (2, "all", "c", 5.0)]
    data_dir = create_data_dir(
        tmp_path / "data", ratings=with_line_numbers(ratings), rating_feed=feed_rows
    )
    changes_df = similarity.similar_pairs_refresh(spark, data_dir, str(tmp_path))
    assert_same_rows(changes_df, [("a", "b", None, 2 / 3, "added")])
    (written_dir,) = (tmp_path / "business_raters").glob("*1/*/")
    assert [row.set_id for row in spark.read.parquet(str(written_dir)).collect()] == [
        "b"
    ] * 3
