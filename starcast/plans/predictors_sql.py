"""DuckDB SQL equivalent of the item-based neighbor predictor."""

from starcast.plans.history_sql import VALID_PAIRS, VALID_RATINGS
from starcast.plans.similarity_sql import BUSINESS_OVERLAPS

NEIGHBOR_PREDICTIONS = f"""
WITH rated AS (
    SELECT user_id, business_id AS other_id, avg(stars) AS stars FROM {VALID_RATINGS} GROUP BY ALL),
votes AS (
    SELECT line_no, similarity, stars
    FROM {VALID_PAIRS} JOIN rated USING (user_id)
    JOIN {BUSINESS_OVERLAPS} ON id_1 = business_id AND id_2 = other_id)
SELECT line_no, user_id, business_id, count(similarity) AS n_neighbors,
       coalesce(sum(similarity * stars) / sum(similarity),
                (SELECT avg(stars) FROM {VALID_RATINGS}), 3) AS prediction
FROM {VALID_PAIRS} LEFT JOIN votes USING (line_no)
GROUP BY line_no, user_id, business_id"""
