"""DuckDB SQL views over the historical tables. Each public constant is a subquery."""

_VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5"
)

VALID_RATINGS = f"(SELECT * FROM ratings WHERE {_VALID_RATING_PREDICATE})"

LABELED_PAIRS = f"(SELECT * FROM holdout_pairs WHERE {_VALID_RATING_PREDICATE})"

VALID_PAIRS = """(
    SELECT line_no, user_id, business_id FROM holdout_pairs
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"""

VALID_FEED = f"""(
    SELECT DISTINCT *, coalesce(rated_at, received_at)::DATE AS rating_day
    FROM rating_feed WHERE {_VALID_RATING_PREDICATE})"""


def latest_records_sql(relation: str, key: str) -> str:
    """Return a subquery selecting the record with the highest ``line_no`` per non-null key."""
    return f"""(
    SELECT * FROM {relation} WHERE {key} IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {key}))"""


CURRENT_USERS = latest_records_sql("user_profiles", "user_id")

CURRENT_BUSINESSES = latest_records_sql("business_profiles", "business_id")

PROFILE_RECORDS = """(
    SELECT 'user' AS kind, line_no, user_id AS entity_id FROM user_profiles
    UNION ALL SELECT 'business', line_no, business_id FROM business_profiles)"""


def by_entity_sql(relation: str) -> str:
    """Return a subquery emitting each row twice, keyed once by user and once by business."""
    return f"""(
    SELECT 'user' AS kind, user_id AS entity_id, * FROM {relation}
    UNION ALL SELECT 'business', business_id, * FROM {relation})"""


def with_baseline(pairs: str) -> str:
    """Return a subquery adding both profile averages and the clamped baseline prediction."""
    return f"""(
    SELECT p.*,
           CASE WHEN isfinite(u.average_stars) THEN u.average_stars END AS user_score,
           CASE WHEN isfinite(b.stars) THEN b.stars END AS business_score,
           least(5, greatest(1, coalesce(
               (user_score + business_score) / 2, user_score, business_score, 3))) AS prediction
    FROM {pairs} p
    LEFT JOIN {CURRENT_USERS} u USING (user_id)
    LEFT JOIN {CURRENT_BUSINESSES} b USING (business_id))"""
