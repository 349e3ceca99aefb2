"""DuckDB SQL equivalents of the merge job outputs."""

from starcast.plans.history_sql import CURRENT_USERS, VALID_RATINGS
from starcast.plans.loading_sql import (
    DELIVERED_BUSINESSES,
    LOADED_RATINGS,
    LOADED_USERS,
)
from starcast.plans.matrices_sql import BUSINESS_ENCODINGS, ENCODED_BUSINESSES

MERGED_USER_PROFILES = f"""
WITH stored AS (SELECT * EXCLUDE (line_no) FROM {CURRENT_USERS}), incoming AS ({LOADED_USERS})
SELECT *, if(user_id IN (SELECT user_id FROM stored), 'replaced', 'inserted') AS change_kind
FROM incoming
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind FROM stored ANTI JOIN incoming USING (user_id)"""

MERGED_BUSINESS_FEATURES = f"""
WITH stored AS ({ENCODED_BUSINESSES}),
     incoming AS (SELECT business_id, {BUSINESS_ENCODINGS} FROM {DELIVERED_BUSINESSES}),
     same AS (FROM stored INTERSECT FROM incoming)
SELECT *, CASE WHEN business_id IN (SELECT business_id FROM same) THEN 'unchanged'
               WHEN business_id IN (SELECT business_id FROM stored) THEN 'updated'
               ELSE 'inserted' END AS change_kind
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (business_id)"""

MERGED_RATING_TOTALS = f"""
SELECT user_id, count(*) AS n_ratings, sum(stars) AS star_sum, avg(stars) AS mean_stars,
       count(*) FILTER (is_new) AS n_added
FROM (SELECT user_id, stars, false AS is_new FROM {VALID_RATINGS}
      UNION ALL SELECT user_id, stars, true FROM ({LOADED_RATINGS}))
GROUP BY user_id"""
