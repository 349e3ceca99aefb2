"""DuckDB SQL equivalents of the feature reports."""

from starcast.plans.history_sql import CURRENT_BUSINESSES, VALID_RATINGS
from starcast.plans.matrices_sql import (
    FEATURE_NAMES,
    SCORING_ROWS,
    TRAINING_ROWS,
    code_point_sum_sql,
    unpivot_features_sql,
)

_CORRELATION_EXPRS = """count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation"""

FEATURE_RANGE_DRIFT = f"""
WITH train AS (
    SELECT feature, min(value) AS train_min, max(value) AS train_max, avg(value) AS train_mean,
           1 - count(value) / nullif(count(line_no), 0) AS train_missing
    FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(TRAINING_ROWS)} USING (feature)
    GROUP BY feature)
SELECT train.*, min(value) AS score_min, max(value) AS score_max, avg(value) AS score_mean,
       1 - count(value) / nullif(count(line_no), 0) AS score_missing,
       count(*) FILTER (value < train_min OR value > train_max) AS n_outside
FROM train LEFT JOIN {unpivot_features_sql(SCORING_ROWS)} USING (feature)
GROUP BY ALL"""

FEATURE_LABEL_CORRELATION = f"""
SELECT feature, {_CORRELATION_EXPRS}
FROM {FEATURE_NAMES}
LEFT JOIN (SELECT feature, value AS x, stars AS y FROM {unpivot_features_sql(TRAINING_ROWS)}
           WHERE value IS NOT NULL) USING (feature)
GROUP BY feature"""

FEATURE_PAIR_CORRELATION = f"""
WITH listed AS (FROM {FEATURE_NAMES}),
     cells AS (
         SELECT line_no, feature, value FROM {unpivot_features_sql(TRAINING_ROWS)}
         WHERE value IS NOT NULL)
SELECT feature_1, feature_2, {_CORRELATION_EXPRS}
FROM (SELECT a.feature AS feature_1, b.feature AS feature_2
      FROM listed a JOIN listed b ON a.feature < b.feature)
LEFT JOIN (SELECT a.feature AS feature_1, b.feature AS feature_2, a.value AS x, b.value AS y
           FROM cells a JOIN cells b ON a.line_no = b.line_no AND a.feature < b.feature)
    USING (feature_1, feature_2)
GROUP BY feature_1, feature_2"""

TEXT_CODE_COLLISIONS = f"""
SELECT field_name, ({code_point_sum_sql("place")})::BIGINT AS code, count(DISTINCT place) AS n_texts,
       count(*) AS n_businesses, min(place) AS first_text, max(place) AS last_text
FROM {CURRENT_BUSINESSES} UNPIVOT (place FOR field_name IN (neighborhood, city, state, address))
GROUP BY field_name, code
HAVING n_texts > 1"""

ATTRIBUTE_COVERAGE = f"""
SELECT key AS attribute_name,
       count(DISTINCT business_id) FILTER (value = 'True') AS n_true,
       count(DISTINCT business_id) FILTER (value = 'False') AS n_false,
       count(DISTINCT business_id) - n_true - n_false AS n_other,
       (SELECT count(*) FROM {CURRENT_BUSINESSES}) - count(DISTINCT business_id) AS n_absent,
       avg(stars) FILTER (value = 'True') AS mean_stars_true,
       avg(stars) FILTER (value = 'False') AS mean_stars_false
FROM (SELECT business_id, unnest(map_entries(attributes), recursive := true)
      FROM {CURRENT_BUSINESSES})
LEFT JOIN {VALID_RATINGS} USING (business_id)
GROUP BY key"""
