"""The 38 model features: 19 from the user profile, followed by 19 from the business profile."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.encoders import (
    attribute_flag,
    attribute_number,
    date_code,
    finite,
    key_count,
    list_code,
    text_code,
)
from starcast.operators.joins import join_lookups, hint_shuffle_hash
from starcast.operators.ordering import latest_per_key
from starcast.sources.schemas import COMPLIMENT_KINDS

Encoders = Mapping[str, Callable[[], Column]]

# Feature names and their encoders, in feature matrix column order.
USER_ENCODERS: Encoders = {
    "u_average_stars": partial(finite, "average_stars"),
    "u_review_count": partial(finite, "review_count"),
    "u_useful": partial(finite, "useful"),
    "u_funny": partial(finite, "funny"),
    **{
        f"u_compliment_{kind}": partial(finite, f"compliment_{kind}")
        for kind in COMPLIMENT_KINDS
    },
    "u_friends_code": partial(list_code, "friends"),
    "u_elite_code": partial(list_code, "elite"),
    "u_cool": partial(finite, "cool"),
    "u_fans": partial(finite, "fans"),
    "u_since_code": partial(date_code, "member_since"),
}

BUSINESS_ENCODERS: Encoders = {
    "b_stars": partial(finite, "stars"),
    "b_review_count": partial(finite, "review_count"),
    "b_latitude": partial(finite, "latitude"),
    "b_longitude": partial(finite, "longitude"),
    "b_neighborhood_code": partial(text_code, "neighborhood"),
    "b_is_open": partial(finite, "is_open"),
    "b_attribute_count": partial(key_count, "attributes"),
    "b_categories_code": partial(list_code, "categories"),
    "b_city_code": partial(text_code, "city"),
    "b_state_code": partial(text_code, "state"),
    "b_address_code": partial(text_code, "address"),
    "b_good_for_kids": partial(attribute_flag, "attributes", "GoodForKids"),
    "b_good_for_groups": partial(
        attribute_flag, "attributes", "RestaurantsGoodForGroups"
    ),
    "b_table_service": partial(attribute_flag, "attributes", "RestaurantsTableService"),
    "b_reservations": partial(attribute_flag, "attributes", "RestaurantsReservations"),
    "b_delivery": partial(attribute_flag, "attributes", "RestaurantsDelivery"),
    "b_take_out": partial(attribute_flag, "attributes", "RestaurantsTakeOut"),
    "b_price_range": partial(attribute_number, "attributes", "RestaurantsPriceRange2"),
    "b_open_day_count": partial(key_count, "hours"),
}

USER_FEATURES = tuple(USER_ENCODERS)
BUSINESS_FEATURES = tuple(BUSINESS_ENCODERS)
FEATURES = USER_FEATURES + BUSINESS_FEATURES


def _encode_latest_profiles(
    profiles: DataFrame, key: str, encoders: Encoders
) -> DataFrame:
    """Encode before deduplicating, so that long strings such as friend lists are never shuffled."""
    features = [encode().alias(name) for name, encode in encoders.items()]
    return latest_per_key(profiles.select(key, "line_no", *features), key)


def encode_users(profiles: DataFrame) -> DataFrame:
    """Return the ``line_no`` and 19 features of each user's latest profile."""
    return _encode_latest_profiles(profiles, "user_id", USER_ENCODERS)


def encode_businesses(profiles: DataFrame) -> DataFrame:
    """Return the ``line_no`` and 19 features of each business's latest profile."""
    return _encode_latest_profiles(profiles, "business_id", BUSINESS_ENCODERS)


def enrich(pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``has_user_profile``, ``has_business_profile`` and the 38 features to every row.

    No rows are dropped or duplicated: a missing profile leaves its 19 features null.
    """
    flag_names = ("has_user_profile", "has_business_profile")
    user_flag, business_flag = (F.lit(True).alias(name) for name in flag_names)
    profiles = {
        "user_id": users.select("user_id", user_flag, *USER_FEATURES),
        "business_id": businesses.select(
            "business_id", business_flag, *BUSINESS_FEATURES
        ),
    }
    joined = join_lookups(
        pairs, {key: hint_shuffle_hash(table) for key, table in profiles.items()}
    )
    flag_cols = [F.col(name).isNotNull().alias(name) for name in flag_names]
    return joined.select(*pairs.columns, *flag_cols, *FEATURES)
