"""DuckDB reference queries for the output tables of the rating feed jobs."""

from starcast.plans.history_sql import (
    PROFILE_RECORDS,
    VALID_FEED,
    VALID_RATINGS,
    by_entity_sql,
    with_baseline,
)
from starcast.plans.matrices_sql import (
    FEATURE_COLUMNS,
    TRAINING_ROWS,
    enrich_sql,
    scale_sql,
)

APPENDED_RATINGS = f"""
SELECT rating_id, user_id, business_id, stars, rating_day,
       coalesce(epoch(received_at - rated_at) > 24 * 3600, false) AS is_late
FROM {VALID_FEED}"""

BUSINESS_TOTALS = f"""
SELECT business_id, count(*) AS n_ratings, sum(stars) AS star_sum, avg(stars) AS mean_stars,
       count(rating_id) AS n_streamed
FROM ({VALID_RATINGS} UNION ALL BY NAME {VALID_FEED})
GROUP BY business_id"""

FEED_TRAINING_ROWS = f"""
SELECT rating_id, user_id, business_id, {FEATURE_COLUMNS}, stars
FROM {scale_sql(enrich_sql(VALID_FEED), TRAINING_ROWS)}"""

DAILY_ERROR = f"""
SELECT rating_day, count(*) AS n_ratings, sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (miss < 1) AS n_error_0,
       count(*) FILTER (miss >= 1 AND miss < 2) AS n_error_1,
       count(*) FILTER (miss >= 2 AND miss < 3) AS n_error_2,
       count(*) FILTER (miss >= 3 AND miss < 4) AS n_error_3,
       count(*) FILTER (miss >= 4) AS n_error_4
FROM (SELECT rating_day, abs(prediction - stars) AS miss FROM {with_baseline(VALID_FEED)})
GROUP BY rating_day"""

NEW_ENTITIES = f"""
SELECT kind, entity_id, min(rating_day) AS first_day, count(*) AS n_ratings,
       EXISTS (FROM {PROFILE_RECORDS} p WHERE p.kind = e.kind AND p.entity_id = e.entity_id)
           AS has_profile
FROM {by_entity_sql(VALID_FEED)} e ANTI JOIN {by_entity_sql(VALID_RATINGS)} USING (kind, entity_id)
GROUP BY e.kind, e.entity_id"""
