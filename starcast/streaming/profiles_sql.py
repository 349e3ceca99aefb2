"""DuckDB reference query for the user feature table produced by the profile stream."""

from starcast.plans.loading_sql import DELIVERED_USERS
from starcast.plans.matrices_sql import ENCODED_USERS, USER_ENCODINGS

UPSERTED_USER_FEATURES = f"""
WITH incoming AS (
    SELECT user_id, line_no AS source_line_no, {USER_ENCODINGS} FROM {DELIVERED_USERS})
FROM incoming
UNION ALL BY NAME
FROM ({ENCODED_USERS}) ANTI JOIN incoming USING (user_id)"""
