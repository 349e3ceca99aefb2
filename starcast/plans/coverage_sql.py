"""DuckDB reference SQL for the coverage reports."""

from starcast.plans.history_sql import (
    PROFILE_RECORDS,
    VALID_PAIRS,
    VALID_RATINGS,
    by_entity_sql,
)

_SAME_ENTITY_FILTER = "x WHERE x.kind = e.kind AND x.entity_id = e.entity_id"

ENTITY_UNIVERSE = f"""
WITH rated AS (SELECT kind, entity_id FROM {by_entity_sql(VALID_RATINGS)}),
     asked AS (SELECT kind, entity_id FROM {by_entity_sql(VALID_PAIRS)})
SELECT kind, entity_id,
       EXISTS (FROM rated {_SAME_ENTITY_FILTER}) AS in_ratings,
       EXISTS (FROM asked {_SAME_ENTITY_FILTER}) AS in_pairs,
       EXISTS (FROM {PROFILE_RECORDS} {_SAME_ENTITY_FILTER}) AS has_profile
FROM (FROM rated UNION FROM asked) e"""

PROFILE_PRUNING_STATUS = f"""
WITH needed AS ({ENTITY_UNIVERSE})
SELECT kind, line_no, entity_id,
       CASE WHEN entity_id IS NULL THEN 'no_id'
            WHEN NOT EXISTS (FROM needed {_SAME_ENTITY_FILTER}) THEN 'unneeded'
            WHEN line_no < max(line_no) OVER (PARTITION BY kind, entity_id) THEN 'superseded'
            ELSE 'used' END AS verdict
FROM {PROFILE_RECORDS} e"""

COLD_START_COVERAGE = f"""
SELECT *, count(*) AS n_pairs, count(*) / (SELECT count(*) FROM {VALID_PAIRS}) AS pair_share
FROM (
    SELECT EXISTS (FROM user_profiles WHERE user_id = p.user_id) AS has_user_profile,
           EXISTS (FROM business_profiles WHERE business_id = p.business_id)
               AS has_business_profile,
           EXISTS (FROM {VALID_RATINGS} WHERE user_id = p.user_id) AS has_user_history,
           EXISTS (FROM {VALID_RATINGS} WHERE business_id = p.business_id) AS has_business_history,
           EXISTS (FROM {VALID_RATINGS} WHERE user_id = p.user_id AND business_id = p.business_id)
               AS already_rated
    FROM {VALID_PAIRS} p)
GROUP BY 1, 2, 3, 4, 5"""
