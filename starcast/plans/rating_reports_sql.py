"""DuckDB SQL equivalents of the rating reports."""

from starcast.plans.history_sql import (
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    VALID_PAIRS,
    VALID_RATINGS,
    by_entity_sql,
)

RATING_TOTALS = f"""
SELECT kind, entity_id, count(*) AS n_ratings, sum(stars) AS star_sum,
       star_sum / n_ratings AS mean_stars
FROM {by_entity_sql(VALID_RATINGS)}
GROUP BY kind, entity_id"""

PROFILE_AVERAGE_GAPS = f"""
SELECT kind, entity_id, n_ratings, stated_stars, mean_stars AS observed_stars,
       mean_stars - stated_stars AS gap
FROM ({RATING_TOTALS})
JOIN (SELECT 'user' AS kind, user_id AS entity_id, average_stars AS stated_stars
      FROM {CURRENT_USERS}
      UNION ALL SELECT 'business', business_id, stars FROM {CURRENT_BUSINESSES})
    USING (kind, entity_id)
WHERE isfinite(stated_stars) AND n_ratings >= 5 AND round(abs(gap), 9) >= 0.5"""

LEAVE_PAIR_OUT_MEANS = f"""
SELECT line_no, user_id, business_id, stars,
       count(stars) OVER of_user AS user_n, avg(stars) OVER of_user AS user_mean,
       count(stars) OVER of_business AS business_n, avg(stars) OVER of_business AS business_mean
FROM {VALID_RATINGS}
WINDOW of_user AS (PARTITION BY user_id ORDER BY business_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       of_business AS (PARTITION BY business_id ORDER BY user_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)"""

FRIEND_OPINIONS = f"""
WITH friends AS (
    SELECT DISTINCT user_id, trim(piece, ' ') AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM {CURRENT_USERS})
    WHERE friend_id NOT IN ('', 'None', user_id)),
opinions AS (
    SELECT user_id AS friend_id, business_id, avg(stars) AS stars FROM {VALID_RATINGS} GROUP BY ALL)
SELECT line_no, user_id, business_id, count(friend_id) AS n_friends,
       count(stars) AS n_friend_raters, avg(stars) AS friend_stars
FROM {VALID_PAIRS}
LEFT JOIN friends USING (user_id) LEFT JOIN opinions USING (friend_id, business_id)
GROUP BY ALL"""

CATEGORY_RATING_SUMMARY = f"""
SELECT category, count(DISTINCT business_id) AS n_businesses, count(stars) AS n_ratings,
       count(DISTINCT user_id) AS n_raters, avg(stars) AS mean_stars
FROM (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category
      FROM {CURRENT_BUSINESSES})
LEFT JOIN {VALID_RATINGS} USING (business_id)
WHERE category != ''
GROUP BY category"""

EXACT_DISTINCT_BY_STATE = f"""
SELECT coalesce(state, '') AS state, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT (user_id, business_id)) AS n_pairs
FROM {VALID_RATINGS} LEFT JOIN {CURRENT_BUSINESSES} USING (business_id)
GROUP BY 1"""
