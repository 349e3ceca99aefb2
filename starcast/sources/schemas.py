"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TEXT_MAP = MapType(TEXT, TEXT)
LOCAL_TIME = TimestampNTZType()

COMPLIMENT_KINDS = (
    "note",
    "plain",
    "hot",
    "more",
    "cute",
    "list",
    "cool",
    "funny",
    "writer",
    "photos",
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _prepend_line_no(schema: StructType) -> StructType:
    return StructType([StructField("line_no", INTEGER), *schema.fields])


PAIR_RECORD = _build_schema(user_id=TEXT, business_id=TEXT)

RATING_RECORD = _build_schema(user_id=TEXT, business_id=TEXT, stars=NUMBER)

USER_RECORD = _build_schema(
    user_id=TEXT,
    average_stars=NUMBER,
    review_count=INTEGER,
    useful=INTEGER,
    funny=INTEGER,
    **{f"compliment_{kind}": INTEGER for kind in COMPLIMENT_KINDS},
    friends=TEXT,
    elite=TEXT,
    cool=INTEGER,
    fans=INTEGER,
    member_since=TEXT,
)

# Attributes and hours are maps, not structs: a missing key and a null value encode differently.
BUSINESS_RECORD = _build_schema(
    business_id=TEXT,
    stars=NUMBER,
    review_count=INTEGER,
    latitude=NUMBER,
    longitude=NUMBER,
    neighborhood=TEXT,
    is_open=INTEGER,
    attributes=TEXT_MAP,
    categories=TEXT,
    city=TEXT,
    state=TEXT,
    address=TEXT,
    hours=TEXT_MAP,
)

PREDICTION_RECORD = _build_schema(user_id=TEXT, business_id=TEXT, prediction=NUMBER)

SIMILAR_PAIR_RECORD = _build_schema(
    business_id_1=TEXT, business_id_2=TEXT, similarity=NUMBER
)

NUMBERED_LINE = _build_schema(line_no=INTEGER, raw_line=TEXT)

FEED_RECORD = _build_schema(
    rating_id=INTEGER,
    user_id=TEXT,
    business_id=TEXT,
    stars=NUMBER,
    rated_at=LOCAL_TIME,
    received_at=LOCAL_TIME,
)

TABLE_SCHEMAS = {
    "ratings": _prepend_line_no(RATING_RECORD),
    "holdout_pairs": _prepend_line_no(RATING_RECORD),
    "user_profiles": _prepend_line_no(USER_RECORD),
    "business_profiles": _prepend_line_no(BUSINESS_RECORD),
    "rating_feed": FEED_RECORD,
    "rating_lines": NUMBERED_LINE,
    "pair_lines": NUMBERED_LINE,
    "user_lines": NUMBERED_LINE,
    "business_lines": NUMBERED_LINE,
}


@dataclass(frozen=True)
class Entity:
    """An entity type (user or business) with its key, profile table and average-stars column."""

    kind: str
    key: str
    profile_table: str
    stated_stars: str


USER = Entity("user", "user_id", "user_profiles", "average_stars")
BUSINESS = Entity("business", "business_id", "business_profiles", "stars")
ENTITIES = (USER, BUSINESS)
PAIR_KEY = (USER.key, BUSINESS.key)
