"""DuckDB reference SQL for the baseline predictions and their error reports."""

from starcast.plans.history_sql import (
    LABELED_PAIRS,
    VALID_PAIRS,
    VALID_RATINGS,
    with_baseline,
)

BASELINE_ERRORS = (
    f"(SELECT *, abs(prediction - stars) AS miss FROM {with_baseline(LABELED_PAIRS)})"
)

_RMSE_EXPR = "sqrt(avg(miss * miss)) AS rmse"


def _history_band(key: str) -> str:
    return f"""(
        SELECT CASE WHEN count(*) >= 100 THEN 100 WHEN count(*) >= 20 THEN 20
                    WHEN count(*) >= 5 THEN 5 WHEN count(*) >= 1 THEN 1 ELSE 0 END
        FROM {VALID_RATINGS} WHERE {key} = p.{key})"""


BASELINE_PREDICTIONS = f"SELECT * FROM {with_baseline(VALID_PAIRS)}"

BASELINE_RMSE = f"""
WITH guesses AS (
    SELECT stars, prediction AS profile_blend, global_mean,
           coalesce((SELECT avg(r.stars) FROM {VALID_RATINGS} r WHERE user_id = p.user_id),
                    global_mean) AS user_mean,
           coalesce((SELECT avg(r.stars) FROM {VALID_RATINGS} r WHERE business_id = p.business_id),
                    global_mean) AS business_mean
    FROM {BASELINE_ERRORS} p, (SELECT coalesce(avg(stars), 3) AS global_mean FROM {VALID_RATINGS})),
errors AS (
    SELECT predictor, abs(guess - stars) AS miss FROM guesses
    UNPIVOT (guess FOR predictor IN (global_mean, user_mean, business_mean, profile_blend)))
SELECT predictor, count(miss) AS n_pairs, {_RMSE_EXPR}, avg(miss) AS mae
FROM unnest(['global_mean', 'user_mean', 'business_mean', 'profile_blend']) names(predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor"""

BASELINE_ERROR_HISTOGRAM = f"""
SELECT bucket::INT AS bucket, count(miss) AS n_pairs,
       count(miss) / nullif((SELECT count(*) FROM {LABELED_PAIRS}), 0) AS pair_share
FROM range(5) buckets(bucket) LEFT JOIN {BASELINE_ERRORS} ON bucket = least(floor(miss), 4)
GROUP BY buckets.bucket"""

ERROR_BY_HISTORY = f"""
SELECT {_history_band("user_id")} AS user_band, {_history_band("business_id")} AS business_band,
       count(*) AS n_pairs, {_RMSE_EXPR}
FROM {BASELINE_ERRORS} p
GROUP BY 1, 2"""

WORST_PREDICTED_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY round(squared_error, 6) DESC, business_id)::INT AS rank_no, *
FROM (SELECT business_id, count(*) AS n_pairs, sum(miss * miss) AS squared_error, {_RMSE_EXPR}
      FROM {BASELINE_ERRORS} GROUP BY business_id)
QUALIFY rank_no <= 100"""

PREDICTION_CALIBRATION = f"""
SELECT floor(2 * prediction)::INT AS band_no, count(*) AS n_pairs,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars, {_RMSE_EXPR}
FROM {BASELINE_ERRORS}
GROUP BY band_no"""
