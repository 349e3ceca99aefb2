"""DuckDB reference SQL for the training and scoring feature matrices of a data delivery."""

from starcast.plans.loading_sql import (
    DELIVERED_BUSINESSES,
    DELIVERED_USERS,
    LOADED_PAIRS,
    LOADED_RATINGS,
)
from starcast.plans.matrices_sql import (
    BUSINESS_ENCODINGS,
    FEATURE_COLUMNS,
    USER_ENCODINGS,
    enrich_sql,
    scale_sql,
)

DELIVERY_MATRICES = f"""
WITH users AS (SELECT user_id, {USER_ENCODINGS} FROM {DELIVERED_USERS}),
     businesses AS (SELECT business_id, {BUSINESS_ENCODINGS} FROM {DELIVERED_BUSINESSES}),
     train AS {enrich_sql(f"({LOADED_RATINGS})", "FROM users", "FROM businesses")},
     score AS {enrich_sql(f"({LOADED_PAIRS})", "FROM users", "FROM businesses")}
SELECT 'train' AS side, user_id, business_id, {FEATURE_COLUMNS}, stars
FROM {scale_sql("train", "train")}
UNION ALL
SELECT 'score', user_id, business_id, {FEATURE_COLUMNS}, NULL FROM {scale_sql("score", "score")}"""
