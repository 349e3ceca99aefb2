"""Jobs that identify the users and businesses the models need and report their data coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.errors import report_total
from starcast.operators.joins import join_lookups
from starcast.operators.totals import explode_by_entity
from starcast.plans.history import History
from starcast.sources.schemas import ENTITIES, PAIR_KEY, Entity
from starcast.sources.storage import resolve_output_dir, materialize, write_table


def _build_presence_flags(key: list[str], **tables: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a flag per table indicating whether it has the key."""
    tagged_dfs = (
        df.select(*key, F.lit(flag).alias("origin")) for flag, df in tables.items()
    )
    flags = (F.bool_or(F.col("origin") == flag).alias(flag) for flag in tables)
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*key).agg(*flags)


def entity_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user and business in a rating or a pair, and whether it has a profile.

    Returns one row per ``kind`` and ``entity_id``. Ids that occur only in profiles are excluded,
    because no model reads their features.
    """
    history = History(spark, data_dir)
    return _build_presence_flags(
        ["kind", "entity_id"],
        in_ratings=explode_by_entity(history.ratings),
        in_pairs=explode_by_entity(history.pairs),
        has_profile=history.profiled_ids(),
    ).where("in_ratings OR in_pairs")


def _prune_profiles(history: History, entity: Entity, output_dir: str) -> DataFrame:
    key = entity.key
    profiles = history.profiles(entity)
    latest_lines = profiles.groupBy(key).agg(F.max("line_no").alias("used_line"))
    used_lines = materialize(
        latest_lines.join(history.needed_ids(entity), key, "left_semi")
    )
    used_profiles = profiles.join(
        used_lines.selectExpr("used_line AS line_no"), "line_no", "left_semi"
    )
    write_table(used_profiles, f"{output_dir}/used_{entity.profile_table}")

    status = (
        F.when(F.col("used_line").isNull(), "unneeded")
        .when(F.col("line_no") < F.col("used_line"), "superseded")
        .otherwise("used")
    )
    record_keys = profiles.select("line_no", key)
    with_id = join_lookups(record_keys.dropna(), {key: used_lines}).select(
        "line_no", key, status
    )
    without_id = record_keys.where(F.col(key).isNull()).withColumn(
        "verdict", F.lit("no_id")
    )
    statuses = without_id.union(with_id).toDF("line_no", "entity_id", "verdict")
    return statuses.select(F.lit(entity.kind).alias("kind"), "*")


def prune_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the profile records that the models use, and return each record's pruning status.

    ``verdict`` is the first status that applies: 'no_id', 'unneeded' if no rating or pair
    references the id, 'superseded' by a later record, or 'used'.
    """
    history = History(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    return reduce(
        DataFrame.unionByName,
        (_prune_profiles(history, entity, base_dir) for entity in ENTITIES),
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by available data: profiles, rating history or a prior rating of the same pair.

    Returns one row per observed combination of the five flags, with its share of all pairs. This
    shows how much of a batch each type of predictor can cover.
    """
    history = History(spark, data_dir)
    scoring_pairs = history.pairs.select(*PAIR_KEY, F.lit(True).alias("is_pair"))
    pair_counts = materialize(
        scoring_pairs.union(history.ratings.select(*PAIR_KEY, F.lit(False)))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if("is_pair").alias("n_pairs"),
            F.expr("any(NOT is_pair) AS already_rated"),
        )
        .where("n_pairs > 0")
    )
    presence_lookups = {
        entity.key: _build_presence_flags(
            [entity.key],
            **{
                f"has_{entity.kind}_profile": history.profiles(entity),
                f"has_{entity.kind}_history": history.ratings,
            },
        )
        for entity in ENTITIES
    }
    flags = [
        f"has_{entity.kind}_{source}"
        for source in ("profile", "history")
        for entity in ENTITIES
    ]
    return (
        join_lookups(pair_counts, presence_lookups)
        .fillna(False, flags)
        .groupBy(*flags, "already_rated")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .withColumn("pair_share", F.col("n_pairs") / report_total("n_pairs"))
    )
