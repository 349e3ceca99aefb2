"""Jaccard similarity jobs: compare businesses by their raters and users by their businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.stars import is_valid_rating
from starcast.models.popularity import recommend_popular_unrated
from starcast.operators.joins import join_lookups, expand_per_key, hint_shuffle_hash
from starcast.operators.keys import HashKeys, build_ordered_keys, restore_ids
from starcast.operators.ordering import add_row_numbers, top_k_per_group
from starcast.operators.similarity.graph import find_similar_groups, sweep_thresholds
from starcast.operators.similarity.index import (
    SetIndex,
    select_join_side,
    build_index,
    build_index_with_order,
    build_memberships,
    order_members,
)
from starcast.operators.similarity.minhash import find_approximate_pairs
from starcast.operators.similarity.nearest import find_nearest_sets
from starcast.operators.similarity.threshold import (
    Threshold,
    similar_pairs,
    find_similar_pairs_involving,
)
from starcast.plans.history import History
from starcast.sources.exports import read_similar_pairs, write_similar_pairs
from starcast.sources.inputs import RATINGS_CSV
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.schemas import BUSINESS, PAIR_KEY
from starcast.sources.storage import (
    content_digest,
    resolve_output_dir,
    materialize,
    release,
    write_if_absent,
)
from starcast.sources.tables import read_table

BUSINESS_PAIR_COLUMNS = ["business_id_1", "business_id_2"]
MIN_LIKED_STARS = 4


def _build_rater_sets(ratings: DataFrame) -> DataFrame:
    return build_memberships(ratings, "business_id", "user_id")


def _build_business_index(spark: SparkSession, data_dir: str) -> SetIndex:
    ratings = History(spark, data_dir).ratings
    user_keys = HashKeys.of(ratings, "user_id")
    return build_index(
        _build_rater_sets(ratings.withColumn("user_id", user_keys.key("user_id")))
    )


def _load_keyed_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HashKeys, HashKeys]:
    """Return the ratings with both ids replaced by keys, plus the user and business key maps."""
    ratings = History(spark, data_dir).ratings
    keys = {name: HashKeys.of(ratings, name) for name in PAIR_KEY}
    return (
        ratings.withColumns({name: keys[name].key(name) for name in keys}),
        *keys.values(),
    )


def _restore_ordered_ids(pairs: DataFrame, keys: HashKeys) -> DataFrame:
    return restore_ids(pairs, id_1=keys.table, id_2=keys.table).withColumns(
        {"id_1": F.least("id_1", "id_2"), "id_2": F.greatest("id_1", "id_2")}
    )


def _as_business_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("id_1", "id_2", "similarity").toDF(
        *BUSINESS_PAIR_COLUMNS, "similarity"
    )


def export_similar_businesses(
    spark: SparkSession, ratings_file: str, output_dir: str
) -> DataFrame:
    """Write a ratings file's similar pairs to ``output_dir`` and return them with row numbers."""
    ratings = RATINGS_CSV.load(spark, ratings_file, output_dir)
    pairs = _as_business_pairs(similar_pairs(build_index(_build_rater_sets(ratings))))
    numbered_pairs = add_row_numbers(pairs, *BUSINESS_PAIR_COLUMNS)
    write_similar_pairs(numbered_pairs, f"{output_dir}/similar_businesses")
    return numbered_pairs


def similar_businesses_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ratings file's business pairs with Jaccard similarity >= 0.5, in sorted order.

    Similarity is the size of the intersection of two rater sets divided by the size of their
    union. Each pair appears once, smaller id first, and ``row_pos`` follows the export order.
    """
    ratings_file = RATINGS_CSV.path_in(spark, data_dir)
    return export_similar_businesses(
        spark, ratings_file, resolve_output_dir(spark, output_dir)
    )


def similar_pairs_with_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the similar businesses, read the file back and compare their locations and stars.

    ``same_city`` requires both city and state to match, and is null if any of the four is null.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/similar_businesses"
    write_similar_pairs(
        _as_business_pairs(similar_pairs(_build_business_index(spark, data_dir))), path
    )
    profiles = History(spark, data_dir).current_profiles(
        BUSINESS, "city", "state", "stars"
    )
    lookups = {
        f"business_id_{side}": select_join_side(profiles, side, *profiles.columns)
        for side in "12"
    }
    has_locations = "concat(city_1, city_2, state_1, state_2) IS NOT NULL"
    return join_lookups(read_similar_pairs(spark, path), lookups).selectExpr(
        *BUSINESS_PAIR_COLUMNS,
        "similarity",
        "city_1",
        "city_2",
        "stars_1",
        "stars_2",
        f"CASE WHEN {has_locations} THEN city_1 = city_2 AND state_1 = state_2 END AS same_city",
    )


def similar_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar businesses with MinHash: high recall, exact similarities, no false positives."""
    ratings, user_keys, business_keys = _load_keyed_ratings(spark, data_dir)
    pairs = find_approximate_pairs(
        _build_rater_sets(ratings), members_are_hashes=user_keys.is_hashed
    )
    return _as_business_pairs(_restore_ordered_ids(pairs, business_keys))


def similar_user_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find user pairs whose rated businesses have a Jaccard similarity of at least 0.5.

    Requiring ``min_shared`` businesses in common avoids matching users on one popular business.
    """
    ratings, user_keys, _ = _load_keyed_ratings(spark, data_dir)
    index = build_index(build_memberships(ratings, "user_id", "business_id"))
    pairs = _restore_ordered_ids(
        similar_pairs(index, Threshold(min_shared=min_shared)), user_keys
    )
    return pairs.withColumnsRenamed({"id_1": "user_id_1", "id_2": "user_id_2"})


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into the connected components of the similarity graph.

    Returns one row per business that has a similar neighbor. ``group_id`` is the smallest business
    id in the component, and ``n_links`` is the number of direct neighbors.
    """
    ratings, _, business_keys = _load_keyed_ratings(spark, data_dir)
    keyed_groups = find_similar_groups(build_index(_build_rater_sets(ratings)))
    groups = materialize(restore_ids(keyed_groups, set_id=business_keys.table))
    min_ids = groups.groupBy("group_id").agg(F.min("set_id").alias("smallest"))
    return join_lookups(groups, {"group_id": min_ids}).selectExpr(
        "set_id AS business_id", "smallest AS group_id", "group_size", "n_links"
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and businesses that meet each similarity threshold from 10% to 100%.

    ``n_at_threshold`` counts the pairs exactly at the threshold, which a strict inequality would
    exclude.
    """
    return sweep_thresholds(
        _build_business_index(spark, data_dir), steps=10
    ).selectExpr(
        "step * 10 AS threshold_pct",
        "n_pairs",
        "n_at_threshold",
        "n_sets AS n_businesses",
    )


def top_similar_businesses(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` nearest neighbors of each business, with no minimum similarity.

    Any business that shares a rater is a candidate, and ties go to the smaller ``neighbor_id``.
    """
    neighbors = find_nearest_sets(_build_business_index(spark, data_dir), top)
    return neighbors.withColumnRenamed("set_id", "business_id")


def recommend_similar_businesses(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Recommend to each user the unrated businesses most similar to those they liked.

    Candidates are the ten nearest neighbors of each business the user rated at least 4 stars.
    ``score`` is a candidate's highest similarity to a liked business, identified by ``because_of``.
    """
    ratings = History(spark, data_dir).ratings
    user_keys = HashKeys.of(ratings, "user_id")
    business_keys = build_ordered_keys(ratings, "business_id")
    recommendations = _build_recommendations(
        _build_keyed_likes(ratings, user_keys, business_keys), top
    )
    return restore_ids(
        recommendations,
        business_id=business_keys,
        because_of=business_keys,
        user_id=user_keys.table,
    )


def _build_keyed_likes(
    ratings: DataFrame, users: HashKeys, business_keys: DataFrame
) -> DataFrame:
    """Materialize one row per rated pair with an ``is_liked`` flag and ids replaced by keys."""
    keyed_ratings = ratings.select(users.key("user_id"), "business_id", "stars")
    return materialize(
        join_lookups(
            keyed_ratings.toDF("user_id", "id", "stars"), {"id": business_keys}, "inner"
        )
        .groupBy("user_id", F.col("key").alias("business_id"))
        .agg(F.expr(f"max(stars) >= {MIN_LIKED_STARS} AS is_liked"))
    )


def _build_recommendations(likes: DataFrame, top: int) -> DataFrame:
    rated_pairs = likes.withColumnRenamed("business_id", "set_id")
    neighbors = materialize(
        find_nearest_sets(
            build_index(rated_pairs.selectExpr("set_id", "user_id AS member")), 10
        )
        .groupBy("set_id")
        .agg(F.expr("collect_list(struct(neighbor_id, similarity)) AS nearest"))
        .selectExpr(
            "set_id", "nearest.neighbor_id AS ids", "nearest.similarity AS scores"
        )
    )
    # Append each rated business without a score. Nulls sort first, so it is filtered out below.
    candidate_lists = join_lookups(
        rated_pairs, {"set_id": neighbors}, "inner"
    ).selectExpr(
        "user_id",
        "set_id",
        "array_append(if(is_liked, ids, array()), set_id) AS ids",
        "if(is_liked, scores, array()) AS scores",
    )

    def rank_unrated_candidates(df: DataFrame) -> DataFrame:
        explode_expr = "inline(arrays_zip(ids, scores)) AS (business_id, similarity)"
        candidates = (
            df.selectExpr("user_id", "set_id", explode_expr)
            .groupBy(*PAIR_KEY)
            .agg(F.expr("min(struct(-similarity AS loss, set_id)) AS best"))
            .selectExpr(*PAIR_KEY, "-best.loss AS score", "best.set_id AS because_of")
            .where("score IS NOT NULL")
        )
        top_candidates = top_k_per_group(
            candidates, ["user_id"], [F.desc("score"), "business_id"], top
        )
        return top_candidates.select(
            "user_id", "rank_no", "business_id", "score", "because_of"
        )

    return expand_per_key(
        candidate_lists, "user_id", rank_unrated_candidates, like=rated_pairs
    )


def recommendation_quality(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Evaluate the 'similar' recommender against the 'popular' baseline on holdout ratings.

    A user's targets are the businesses outside their history that they later rated at least
    4 stars. Reports each recommender's coverage, hits, mean recall and mean NDCG over all users
    with targets; a user without recommendations scores 0.
    """
    history = History(spark, data_dir)
    all_ratings = history.ratings.unionByName(history.judged_pairs)
    keys = HashKeys.of(all_ratings, "user_id"), build_ordered_keys(
        all_ratings, "business_id"
    )
    likes = _build_keyed_likes(history.ratings, *keys)
    rated_pairs = likes.select(*PAIR_KEY)
    holdout_likes = (
        _build_keyed_likes(history.judged_pairs, *keys)
        .where("is_liked")
        .select(*PAIR_KEY)
    )
    targets = materialize(holdout_likes.join(rated_pairs, list(PAIR_KEY), "left_anti"))
    users = materialize(targets.groupBy("user_id").agg(F.count("*").alias("n_targets")))
    n_users = users.count()
    ideal_dcg = f"aggregate(sequence(1, least({top}, n_targets)), 0D, (s, n) -> s + 1 / log2(n + 1))"

    def evaluate(name: str, recommendations: DataFrame) -> DataFrame:
        with_hits = recommendations.join(
            targets.withColumn("hit", F.lit(1.0)), list(PAIR_KEY), "left"
        )
        return with_hits.join(users, "user_id").selectExpr(
            f"'{name}' AS recommender",
            f"{n_users}L AS n_users",
            "count_if(rank_no = 1) AS n_served",
            "count(DISTINCT business_id) AS n_businesses",
            "count(hit) AS n_hits",
            f"try_divide(ifnull(sum(hit / n_targets), 0), {n_users}) AS recall",
            f"try_divide(ifnull(sum(hit / log2(rank_no + 1) / {ideal_dcg}), 0), {n_users}) AS ndcg",
        )

    return evaluate("similar", _build_recommendations(likes, top)).union(
        evaluate("popular", recommend_popular_unrated(users, rated_pairs, top))
    )


def _diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    old_similarity = F.col("old_similarity")
    new_similarity = F.col("new_similarity")
    change_kind = (
        F.when(old_similarity.isNull(), "added")
        .when(new_similarity.isNull(), "removed")
        .when(old_similarity == new_similarity, "unchanged")
        .otherwise("changed")
    )
    return (
        old_pairs.withColumnRenamed("similarity", "old_similarity")
        .join(
            new_pairs.withColumnRenamed("similarity", "new_similarity"),
            BUSINESS_PAIR_COLUMNS,
            "full",
        )
        .withColumn("change_kind", change_kind)
    )


def _assign_surrogate_keys(raters: DataFrame, rater_keys: KeyedTable) -> DataFrame:
    """Assign a sequential surrogate key (``number``) to each ``member`` that does not have one."""
    new_ids = raters.select("member").distinct()
    offset = 0
    if rater_keys.exists():
        new_ids = new_ids.join(rater_keys.read(), "member", "left_anti")
        offset = rater_keys.read().count()
    numbered_ids = add_row_numbers(materialize(new_ids), "member")
    return materialize(
        numbered_ids.selectExpr("member", f"row_pos + {offset} AS number")
    )


def _with_surrogate_keys(raters: DataFrame, rater_keys: DataFrame) -> DataFrame:
    keyed_raters = join_lookups(
        raters, {"member": hint_shuffle_hash(rater_keys)}, "inner"
    )
    return keyed_raters.selectExpr("set_id", "number AS member")


def _restore_set_ids(entries: DataFrame, business_keys: HashKeys) -> DataFrame:
    id_lookup = hint_shuffle_hash(
        business_keys.table.withColumnRenamed("key", "set_id")
    )
    return (
        join_lookups(entries, {"set_id": id_lookup}, "inner")
        .withColumn("set_id", F.col("id"))
        .drop("id")
    )


def _write_initial_state(
    pairs: KeyedTable,
    index: KeyedTable,
    rater_keys: KeyedTable,
    order_path: str,
    ratings: DataFrame,
) -> None:
    """Write the initial state. Raters are stored as surrogate keys; businesses use hash keys in joins."""
    business_keys = HashKeys.of(ratings, "business_id")
    keyed_ratings = ratings.select(business_keys.key("business_id"), "user_id").toDF(
        *index.key
    )
    new_keys = _assign_surrogate_keys(keyed_ratings, rater_keys)
    rater_keys.append(
        content_digest(new_keys) if rater_keys.exists() else "start", new_keys
    )
    raters = build_memberships(
        _with_surrogate_keys(keyed_ratings, rater_keys.read()), *index.key
    )
    initial_index = build_index_with_order(
        raters, write_if_absent(order_members(raters), order_path)
    )
    index.create(_restore_set_ids(initial_index.entries, business_keys))
    release(new_keys, raters, initial_index.entries)
    stored_index = SetIndex(
        index.read().withColumn("set_id", business_keys.key("set_id"))
    )
    pairs.create(
        _as_business_pairs(
            _restore_ordered_ids(similar_pairs(stored_index), business_keys)
        )
    )


def _apply_rating_batch(
    pairs: KeyedTable,
    index: KeyedTable,
    rater_keys: KeyedTable,
    order: DataFrame,
    batch: DataFrame,
    label: str,
) -> None:
    """Reindex only the businesses that gained a rater and recompute the pairs involving them.

    The pairs are committed before the index. If the job fails between the two commits, the new
    raters are still detected as new, so no later batch can miss their businesses.
    """
    stored_entries, key_cols = index.read(), list(index.key)
    business_keys = HashKeys.of(
        stored_entries.select("set_id").union(batch.select("set_id")), "set_id"
    )
    stored_entries, batch = (
        df.withColumn("set_id", business_keys.key("set_id"))
        for df in (stored_entries, batch)
    )
    # An index that was written with raw rater ids keeps using them instead of surrogate keys.
    if uses_surrogate_keys := dict(stored_entries.dtypes)["member"] != "string":
        new_keys = _assign_surrogate_keys(batch, rater_keys)
        batch = materialize(
            _with_surrogate_keys(batch, rater_keys.read().unionByName(new_keys))
        )
    batch_sets = materialize(batch.select("set_id").distinct())
    existing_raters = join_lookups(
        stored_entries.select(key_cols),
        {"set_id": hint_shuffle_hash(batch_sets)},
        "left_semi",
    )
    combined_raters = existing_raters.selectExpr(*key_cols, "false AS is_new").union(
        batch.selectExpr(*key_cols, "true")
    )
    merged_raters = materialize(
        combined_raters.groupBy(key_cols).agg(F.min("is_new").alias("is_new"))
    )
    changed_sets = materialize(
        merged_raters.where("is_new").select("set_id").distinct()
    )
    changed_lookup = {"set_id": hint_shuffle_hash(changed_sets)}
    raters = materialize(
        join_lookups(merged_raters.select(key_cols), changed_lookup, "left_semi")
    )
    rebuilt_index = build_index_with_order(raters, order)
    rater_lookup = {"member": raters.select("member").distinct()}
    unchanged_entries = materialize(
        join_lookups(stored_entries, changed_lookup, "left_anti")
    )
    candidate_index = SetIndex(
        materialize(join_lookups(unchanged_entries, rater_lookup, "left_semi"))
    )
    keyed_pairs = find_similar_pairs_involving(rebuilt_index, candidate_index)
    recomputed_pairs = _as_business_pairs(
        _restore_ordered_ids(keyed_pairs, business_keys)
    )

    changed_ids = materialize(restore_ids(changed_sets, set_id=business_keys.table))
    change_flags = {
        id_col: changed_ids.selectExpr(
            f"set_id AS {id_col}", f"true AS {id_col}_changed"
        )
        for id_col in BUSINESS_PAIR_COLUMNS
    }
    stale_pairs = join_lookups(pairs.read(), change_flags).where(
        "business_id_1_changed OR business_id_2_changed"
    )
    changes = materialize(
        _diff_pairs(stale_pairs.select(*recomputed_pairs.columns), recomputed_pairs)
    )
    upserts = changes.where("change_kind IN ('added', 'changed')")
    pairs.merge(
        label,
        upserts.selectExpr(*BUSINESS_PAIR_COLUMNS, "new_similarity AS similarity"),
        deletes=changes.where("change_kind = 'removed'"),
    )
    if uses_surrogate_keys:
        rater_keys.append(label, new_keys)
    index.merge(label, _restore_set_ids(rebuilt_index.entries, business_keys))
    release(
        batch_sets,
        merged_raters,
        changed_sets,
        raters,
        unchanged_entries,
        candidate_index.entries,
        rebuilt_index.entries,
        changes,
    )


def similar_pairs_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored similar businesses from the rating feed and report changes.

    The first run stores the historical pairs and index under ``output_dir`` and fixes the index's
    rater ordering. As popularity drifts, rebuilding in a new directory makes refreshes faster.

    Returns every old or new pair with both similarities and a ``change_kind``: 'added', 'removed',
    'changed' or 'unchanged'.
    """
    output_root = resolve_output_dir(spark, output_dir)
    index = KeyedTable(spark, f"{output_root}/business_raters", ["set_id", "member"])
    pairs = KeyedTable(spark, f"{output_root}/similar_pairs", BUSINESS_PAIR_COLUMNS)
    rater_keys = KeyedTable(spark, f"{output_root}/rater_numbers", ["member"])
    order_path = f"{output_root}/rater_order"
    if not pairs.exists():
        _write_initial_state(
            pairs, index, rater_keys, order_path, History(spark, data_dir).ratings
        )

    batch = _build_rater_sets(
        read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    )
    label = content_digest(batch)
    if not index.holds(label):
        _apply_rating_batch(
            pairs, index, rater_keys, spark.read.parquet(order_path), batch, label
        )
    return _diff_pairs(pairs.read(before=label), pairs.read())
