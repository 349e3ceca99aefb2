"""DuckDB SQL equivalents of the feature and matrix jobs."""

from starcast.operators.features import BUSINESS_FEATURES, FEATURES, USER_FEATURES
from starcast.plans.coverage_sql import ENTITY_UNIVERSE
from starcast.plans.history_sql import (
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    VALID_PAIRS,
    VALID_RATINGS,
)

FEATURE_COLUMNS = ", ".join(FEATURES)

FEATURE_NAMES = (
    f"unnest({list(FEATURES)}) WITH ORDINALITY AS names(feature, feature_no)"
)


def code_point_sum_sql(expr: str) -> str:
    """Return a SQL expression that sums the Unicode code points of a string."""
    code_points = f"list_transform(string_split({expr}, ''), lambda c: unicode(c))"
    return f"CASE WHEN {expr} = '' THEN 0 ELSE list_sum({code_points}) END"


def _list_code_sql(column: str) -> str:
    return code_point_sum_sql(f"replace(coalesce({column}, ''), ',', '')")


def _attribute_sql(key: str, value_expr: str) -> str:
    return f"CASE WHEN map_contains(attributes, '{key}') THEN {value_expr} ELSE -1 END"


def _flag_sql(key: str) -> str:
    return _attribute_sql(
        key, f"CASE attributes['{key}'] WHEN 'True' THEN 1 WHEN 'False' THEN 0 END"
    )


# Features not listed here are copied from the profile column of the same name, minus the prefix.
_DERIVED_FEATURE_EXPRS = {
    "u_friends_code": _list_code_sql("friends"),
    "u_elite_code": _list_code_sql("elite"),
    "u_since_code": """CASE WHEN regexp_full_match(member_since, '[0-9]+(-[0-9]+)*')
        THEN list_sum(string_split(member_since, '-')::DOUBLE[]) END""",
    "b_neighborhood_code": code_point_sum_sql("neighborhood"),
    "b_attribute_count": "coalesce(cardinality(attributes), 0)",
    "b_categories_code": _list_code_sql("categories"),
    "b_city_code": code_point_sum_sql("city"),
    "b_state_code": code_point_sum_sql("state"),
    "b_address_code": code_point_sum_sql("address"),
    "b_good_for_kids": _flag_sql("GoodForKids"),
    "b_good_for_groups": _flag_sql("RestaurantsGoodForGroups"),
    "b_table_service": _flag_sql("RestaurantsTableService"),
    "b_reservations": _flag_sql("RestaurantsReservations"),
    "b_delivery": _flag_sql("RestaurantsDelivery"),
    "b_take_out": _flag_sql("RestaurantsTakeOut"),
    "b_price_range": _attribute_sql(
        "RestaurantsPriceRange2",
        r"""try_cast(regexp_extract(attributes['RestaurantsPriceRange2'], '^\d+(\.\d+)?$')
            AS DOUBLE)""",
    ),
    "b_open_day_count": "coalesce(cardinality(hours), 0)",
}


def _encodings_sql(features: tuple[str, ...]) -> str:
    def feature_sql(name: str) -> str:
        return _DERIVED_FEATURE_EXPRS.get(
            name, f"CASE WHEN isfinite({name[2:]}::DOUBLE) THEN {name[2:]} END"
        )

    return ", ".join(f"({feature_sql(name)})::DOUBLE AS {name}" for name in features)


USER_ENCODINGS = _encodings_sql(USER_FEATURES)

BUSINESS_ENCODINGS = _encodings_sql(BUSINESS_FEATURES)

ENCODED_USERS = f"SELECT user_id, {USER_ENCODINGS} FROM {CURRENT_USERS}"

ENCODED_BUSINESSES = (
    f"SELECT business_id, {BUSINESS_ENCODINGS} FROM {CURRENT_BUSINESSES}"
)


def enrich_sql(
    relation: str, users: str = ENCODED_USERS, businesses: str = ENCODED_BUSINESSES
) -> str:
    """Return a subquery that left joins the 38 unscaled features onto ``relation``."""
    return f"""(
    SELECT * FROM {relation}
    LEFT JOIN ({users}) USING (user_id) LEFT JOIN ({businesses}) USING (business_id))"""


def scale_sql(relation: str, fit_relation: str) -> str:
    """Return a subquery that min-max scales enriched rows and fills nulls with -1.

    The ranges are fitted on ``fit_relation``, which must also be enriched.
    """
    min_max_exprs = ", ".join(
        f"min({name}) {name}_low, max({name}) {name}_high" for name in FEATURES
    )
    scaled_exprs = ", ".join(
        f"""coalesce(({name} - {name}_low)
            / if({name}_high = {name}_low, 1, {name}_high - {name}_low), -1) AS {name}"""
        for name in FEATURES
    )
    return f"(SELECT r.* REPLACE ({scaled_exprs}) FROM {relation} r, (SELECT {min_max_exprs} FROM {fit_relation}))"


def unpivot_features_sql(relation: str) -> str:
    """Return a subquery that unpivots feature columns into ``(feature, value)`` rows."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS})))"


TRAINING_ROWS = enrich_sql(VALID_RATINGS)

SCORING_ROWS = enrich_sql(VALID_PAIRS)

OPENING_DAY_COUNTS = f"""
SELECT business_id,
       coalesce(len(list_filter(map_keys(hours),
           lambda d: d IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday'))), -1)::INT
           AS weekday_days,
       coalesce(len(list_filter(map_keys(hours), lambda d: d IN ('Saturday', 'Sunday'))), -1)::INT
           AS weekend_days
FROM {CURRENT_BUSINESSES}"""

ENTITY_FEATURES = f"""
SELECT kind, entity_id, {FEATURE_COLUMNS}
FROM ({ENTITY_UNIVERSE})
LEFT JOIN ({ENCODED_USERS}) ON user_id = if(kind = 'user', entity_id, NULL)
LEFT JOIN ({ENCODED_BUSINESSES}) ON business_id = if(kind = 'business', entity_id, NULL)"""

ENRICHED_RATINGS = f"""
SELECT line_no, user_id, business_id, {FEATURE_COLUMNS}, stars FROM {TRAINING_ROWS}"""

ENRICHED_PAIRS = f"""
SELECT line_no, user_id, business_id,
       user_id IN (SELECT user_id FROM {CURRENT_USERS}) AS has_user_profile,
       business_id IN (SELECT business_id FROM {CURRENT_BUSINESSES}) AS has_business_profile,
       {FEATURE_COLUMNS}
FROM {SCORING_ROWS}"""

FEATURE_RANGES = f"""
SELECT feature, feature_no::INT AS feature_no, min(value) AS min_value, max(value) AS max_value,
       count(value) AS n_present, count(line_no) - count(value) AS n_missing
FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(TRAINING_ROWS)} USING (feature)
GROUP BY ALL"""

TRAINING_MATRIX = f"""
SELECT line_no, user_id, business_id, {FEATURE_COLUMNS}, stars
FROM {scale_sql(TRAINING_ROWS, TRAINING_ROWS)}"""

SCORING_MATRIX = f"SELECT * FROM {scale_sql(SCORING_ROWS, SCORING_ROWS)}"

SCORING_MATRIX_TRAIN_RANGES = f"SELECT * FROM {scale_sql(SCORING_ROWS, TRAINING_ROWS)}"
