"""DuckDB SQL equivalents of the similarity jobs, comparing all sets that share a member."""

from starcast.plans.history_sql import (
    CURRENT_BUSINESSES,
    LABELED_PAIRS,
    VALID_FEED,
    VALID_RATINGS,
)
from starcast.plans.loading_sql import LOADED_RATINGS


def _overlaps_sql(
    ratings: str, set_key: str = "business_id", member_key: str = "user_id"
) -> str:
    return f"""(
    WITH members AS (SELECT DISTINCT {set_key} AS id, {member_key} AS member FROM {ratings}),
         sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM members)
    SELECT a.id AS id_1, b.id AS id_2, count(*) AS n_shared, a.n + b.n - n_shared AS n_either,
           n_shared / n_either AS similarity
    FROM sized a JOIN sized b ON a.member = b.member AND a.id != b.id
    GROUP BY a.id, b.id, a.n, b.n)"""


def _similar_businesses_sql(ratings: str) -> str:
    return f"""
SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity
FROM {_overlaps_sql(ratings)} WHERE id_1 < id_2 AND similarity >= 0.5"""


BUSINESS_OVERLAPS = _overlaps_sql(VALID_RATINGS)

SIMILAR_BUSINESSES = _similar_businesses_sql(VALID_RATINGS)

EXPORTED_SIMILAR_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY business_id_1, business_id_2) AS row_pos, *
FROM ({_similar_businesses_sql(f"({LOADED_RATINGS})")})"""

SIMILAR_PAIRS_WITH_PROFILES = f"""
SELECT p.*, a.city AS city_1, b.city AS city_2, a.stars AS stars_1, b.stars AS stars_2,
       (a.city = b.city)::INT + (a.state = b.state)::INT = 2 AS same_city
FROM ({SIMILAR_BUSINESSES}) p
LEFT JOIN {CURRENT_BUSINESSES} a ON a.business_id = business_id_1
LEFT JOIN {CURRENT_BUSINESSES} b ON b.business_id = business_id_2"""

SIMILAR_USERS = f"""
SELECT id_1 AS user_id_1, id_2 AS user_id_2, n_shared, similarity
FROM {_overlaps_sql(VALID_RATINGS, "user_id", "business_id")}
WHERE id_1 < id_2 AND n_shared >= 3 AND similarity >= 0.5"""

SIMILAR_BUSINESS_GROUPS = f"""
WITH RECURSIVE links AS (SELECT id_1, id_2 FROM {BUSINESS_OVERLAPS} WHERE similarity >= 0.5),
reach(business_id, other) AS (
    FROM links UNION SELECT business_id, id_2 FROM reach JOIN links ON other = id_1)
SELECT business_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE id_1 = business_id) AS n_links
FROM reach
GROUP BY business_id"""

THRESHOLD_SWEEP = f"""
SELECT pct::INT AS threshold_pct, count(*) FILTER (id_1 < id_2) AS n_pairs,
       count(*) FILTER (id_1 < id_2 AND 100 * n_shared = pct * n_either) AS n_at_threshold,
       count(DISTINCT id_1) AS n_businesses
FROM range(10, 101, 10) thresholds(pct)
LEFT JOIN {BUSINESS_OVERLAPS} ON 100 * n_shared >= pct * n_either
GROUP BY pct"""

NEAREST_BUSINESSES = f"""
SELECT id_1 AS business_id,
       row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2)::INT AS rank_no,
       id_2 AS neighbor_id, n_shared, similarity
FROM {BUSINESS_OVERLAPS}
QUALIFY rank_no <= 10"""

RECOMMENDED_NEIGHBORS = f"""
WITH candidates AS (
    SELECT DISTINCT ON (user_id, neighbor_id)
           user_id, neighbor_id AS business_id, similarity AS score, r.business_id AS because_of
    FROM {VALID_RATINGS} r JOIN ({NEAREST_BUSINESSES}) USING (business_id)
    WHERE stars >= 4
    ORDER BY score DESC, because_of)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id)::INT AS rank_no,
       business_id, score, because_of
FROM candidates ANTI JOIN {VALID_RATINGS} USING (user_id, business_id)
QUALIFY rank_no <= 5"""

RECOMMENDATION_QUALITY = f"""
WITH targets AS (
    SELECT user_id, business_id FROM {LABELED_PAIRS} WHERE stars >= 4
    EXCEPT SELECT user_id, business_id FROM {VALID_RATINGS}),
users AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
raters AS (SELECT business_id, count(DISTINCT user_id) AS n FROM {VALID_RATINGS} GROUP BY 1),
lists AS (
    SELECT 'similar' AS recommender, user_id, business_id, rank_no FROM ({RECOMMENDED_NEIGHBORS})
    UNION ALL
    SELECT 'popular', user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS rank_no
    FROM (FROM users, raters) ANTI JOIN {VALID_RATINGS} USING (user_id, business_id)
    QUALIFY rank_no <= 5),
marked AS (
    SELECT *, list_sum([1 / log2(n + 2) FOR n IN range(least(5, n_targets))]) AS ideal
    FROM lists JOIN users USING (user_id)
    LEFT JOIN (SELECT *, 1 AS hit FROM targets) USING (user_id, business_id))
SELECT recommender, n_users, count(DISTINCT user_id) AS n_served,
       count(DISTINCT business_id) AS n_businesses, count(hit) AS n_hits,
       coalesce(sum(hit / n_targets), 0) / nullif(n_users, 0) AS recall,
       coalesce(sum(hit / log2(rank_no + 1) / ideal), 0) / nullif(n_users, 0) AS ndcg
FROM (SELECT unnest(['similar', 'popular']) AS recommender, count(*) AS n_users FROM users)
LEFT JOIN marked USING (recommender)
GROUP BY recommender, n_users"""

SIMILAR_PAIR_CHANGES = f"""
SELECT business_id_1, business_id_2, o.similarity AS old_similarity, n.similarity AS new_similarity,
       CASE WHEN o.similarity IS NULL THEN 'added' WHEN n.similarity IS NULL THEN 'removed'
            WHEN o.similarity = n.similarity THEN 'unchanged' ELSE 'changed' END AS change_kind
FROM ({SIMILAR_BUSINESSES}) o
FULL JOIN ({_similar_businesses_sql(f"({VALID_RATINGS} UNION ALL BY NAME {VALID_FEED})")}) n
    USING (business_id_1, business_id_2)"""
