"""Pseudonymize PII with keyed, realistic surrogates, using only built-in DataFrame functions.

Each entity maps to one surrogate across the corpus, regardless of spelling, which preserves
references within and between documents. Surrogates are unique and never collide with an entity
detected in the corpus. Both properties are checked over all entities, not assumed from a hash.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.personal_data import (
    normalize_entity,
    classify_mention,
    build_mention_pattern,
    extract_name_words,
)
from starcast.llm.surrogate_forms import generate_surrogate, match_surface_format
from starcast.llm.tasks import repartition_if_small
from starcast.operators.joins import join_lookups
from starcast.sources.storage import materialize, release

# Inclusive range of attempt numbers tried in each pass. Few entities remain after the first pass.
ATTEMPT_RANGES = ((0, 3), (4, 15), (16, 63), (64, 255))


def _row_key() -> Column:
    """Build a join key from id and text hashes, so null and duplicate ids need no special case."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each PII mention's ``doc_id``, ``place``, ``surface``, ``kind`` and ``entity``.

    ``place`` is the zero-based index of the mention in its document. The document's ``names`` are
    set only on its first mention.
    """
    docs_with_names = repartition_if_small(docs).select(
        "doc_id",
        "text",
        _row_key().alias("row_key"),
        extract_name_words(F.col("text")).alias("names"),
    )
    surface_forms = F.regexp_extract_all(
        "text", build_mention_pattern(F.col("names")), 0
    )
    return (
        docs_with_names.select(
            "*", F.posexplode(surface_forms).alias("place", "surface")
        )
        .drop("text")
        .withColumn("kind", classify_mention(F.col("surface"), F.col("names")))
        .withColumn("entity", normalize_entity(F.col("kind"), F.col("surface")))
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique, collision-free ``surrogate`` to each distinct ``(kind, entity)``.

    Each pass generates several candidates per entity and rejects those that match an entity or an
    assigned surrogate. Ties between equal candidates are broken by the earliest attempt, then the
    smallest entity. An entity gets its earliest remaining candidate or is retried in the next pass.
    """
    # Query plans end up in logs, so include only a digest of the key.
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    candidate = generate_surrogate(
        F.col("kind"), F.col("entity"), F.col("attempt"), key_digest
    ).alias("surrogate")
    pending = entities
    reserved = entities
    assignments = []
    for first_attempt, last_attempt in ATTEMPT_RANGES:
        attempts = pending.withColumn(
            "attempt", F.explode(F.sequence(F.lit(first_attempt), F.lit(last_attempt)))
        )
        candidates = attempts.select(
            "kind", candidate, F.struct("attempt", "entity").alias("claim")
        )
        exclusions = reserved.select("*", F.struct(F.lit(-1), F.lit("")))
        accepted = materialize(
            candidates.union(exclusions)
            .groupBy("kind", "surrogate")
            .agg(F.min("claim").alias("claim"))
            .where("claim.attempt >= 0")
            .groupBy("kind", F.col("claim.entity").alias("entity"))
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        if accepted.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = materialize(pending.join(accepted, ["kind", "entity"], "left_anti"))
    raise ValueError("some entities have no free stand-in of their format")


def _replace_mentions(text: Column, names: Column, replacements: Column) -> Column:
    """Split the text on mentions and interleave the fragments with the replacements, in order."""
    fragments = F.split(text, build_mention_pattern(names), -1)
    return F.array_join(
        F.zip_with(fragments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def replace_personal_data(
    docs: DataFrame,
    key: str,
    count_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, keeping all columns of the documents.

    Covers email and IP addresses, phone, card, bank account and social security numbers, access
    keys, password assignments and person names. ``count_column`` names a column to add or overwrite
    with the number of mentions. If ``length_column`` exists, it is updated wherever the text
    changes. The result is deterministic for a given key and corpus.

    Null and empty texts, and texts without mentions, are unchanged. Rows with a null id and
    duplicate rows are processed like any other. Texts are shuffled once, and frequently mentioned
    entities are salted in the surrogate lookup join to avoid skew.
    """
    mentions = materialize(find_mentions(docs).drop("doc_id"))
    entities = materialize(mentions.select("kind", "entity").distinct())
    replacement = match_surface_format(
        F.col("kind"), F.col("surface"), F.col("surrogate")
    ).alias("text")
    edit = F.struct("place", replacement, F.length("surface").alias("replaced"))
    edits = materialize(
        join_lookups(mentions, {("kind", "entity"): assign_surrogates(entities, key)})
        .groupBy("row_key")
        .agg(
            F.max("names").alias("names"),
            F.array_sort(F.collect_set(edit)).alias("edits"),
        )
        .selectExpr(
            "row_key",
            "names",
            "edits.text AS texts",
            "aggregate(edits, 0, (sum, edit) -> sum + length(edit.text) - edit.replaced) AS growth",
        )
    )
    release(mentions, entities)
    pseudonymized_text = _replace_mentions(
        F.col("text"), edits["names"], edits["texts"]
    )
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    for name, value in (
        ("text", pseudonymized_text),
        (length_column, F.length("text") + edits["growth"]),
    ):
        if name in columns:
            columns[name] = F.when(edits["texts"].isNull(), columns[name]).otherwise(
                value
            )
    if count_column:
        columns[count_column] = F.coalesce(F.array_size(edits["texts"]), F.lit(0))
    # The edits table grows with the corpus, so never broadcast it.
    joined = docs.join(
        edits.hint("shuffle_hash"), _row_key() == edits["row_key"], "left"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))
