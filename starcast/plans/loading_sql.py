"""DuckDB SQL equivalents of the file loader outputs."""

from pyspark.sql.types import StructType

from starcast.plans.history_sql import latest_records_sql
from starcast.sources.schemas import (
    BUSINESS_RECORD,
    INTEGER,
    NUMBER,
    TEXT,
    TEXT_MAP,
    USER_RECORD,
)

_SQL_TYPES = {TEXT: "VARCHAR", INTEGER: "BIGINT", NUMBER: "DOUBLE"}
_JSON_TYPES = {
    INTEGER: "'BIGINT', 'UBIGINT'",
    NUMBER: "'BIGINT', 'UBIGINT', 'DOUBLE'",
    TEXT_MAP: "'OBJECT'",
}


def _csv_outcomes_sql(table: str, n_fields: int, needs_stars: bool) -> str:
    return rf"""(
    SELECT line_no, string_split(raw_line, ',') AS fields,
           fields[1] AS user_id, fields[2] AS business_id,
           CASE WHEN regexp_full_match(fields[3], ' *[0-9]+(\.[0-9]+)? *')
                 AND try_cast(fields[3] AS DOUBLE) BETWEEN 1 AND 5
                THEN try_cast(fields[3] AS DOUBLE) END AS stars,
           CASE WHEN raw_line = header THEN 'header'
                WHEN regexp_full_match(raw_line, ' *') THEN 'blank'
                WHEN len(fields) < {n_fields} THEN 'malformed'
                WHEN user_id = '' OR business_id = '' THEN 'no_id'
                WHEN {needs_stars} AND stars IS NULL THEN 'bad_value'
                ELSE 'accepted' END AS outcome
    FROM (SELECT *, arg_min(raw_line, line_no) OVER () AS header FROM {table}))"""


def _json_outcomes_sql(table: str, schema: StructType) -> str:
    select_exprs, type_mismatch_exprs = [], []
    for field in schema:
        name, dtype = field.name, field.dataType
        if dtype == TEXT_MAP:
            select_exprs.append(
                f"""from_json(doc -> '{name}', '"MAP(VARCHAR, VARCHAR)"') AS {name}"""
            )
        else:
            select_exprs.append(
                f"try_cast(doc ->> '{name}' AS {_SQL_TYPES[dtype]}) AS {name}"
            )
        if dtype != TEXT:
            actual_type = f"json_type(doc, '{name}')"
            is_invalid = (
                f"{actual_type} NOT IN ({_JSON_TYPES[dtype]}) OR {name} IS NULL"
            )
            type_mismatch_exprs.append(f"({actual_type} != 'NULL' AND ({is_invalid}))")
    return f"""(
    SELECT line_no, {", ".join(select_exprs)},
           CASE WHEN regexp_full_match(raw_line, ' *') THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce({schema.names[0]}, '') = '' THEN 'no_id'
                WHEN {" OR ".join(type_mismatch_exprs)} THEN 'bad_value'
                ELSE 'accepted' END AS outcome
    FROM (SELECT *, try_cast(raw_line AS JSON) AS doc FROM {table}))"""


def _map_to_string_sql(column: str) -> str:
    sorted_entries = f"list_sort(map_entries({column}))"
    entries = (
        f"list_transform({sorted_entries}, lambda e: concat_ws('=', e.key, e.value))"
    )
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce(array_to_string({entries}, ';'), '') END"


LINE_OUTCOMES = {
    "rating_lines": _csv_outcomes_sql("rating_lines", 3, needs_stars=True),
    "pair_lines": _csv_outcomes_sql("pair_lines", 2, needs_stars=False),
    "user_lines": _json_outcomes_sql("user_lines", USER_RECORD),
    "business_lines": _json_outcomes_sql("business_lines", BUSINESS_RECORD),
}

ACCEPTED_LINES = {
    table: f"(SELECT * EXCLUDE (outcome) FROM {outcomes} WHERE outcome = 'accepted')"
    for table, outcomes in LINE_OUTCOMES.items()
}

DELIVERED_USERS = latest_records_sql(ACCEPTED_LINES["user_lines"], "user_id")

DELIVERED_BUSINESSES = latest_records_sql(
    ACCEPTED_LINES["business_lines"], "business_id"
)

LOADED_RATINGS = (
    f"SELECT user_id, business_id, stars FROM {ACCEPTED_LINES['rating_lines']}"
)

LOADED_PAIRS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_pos, user_id, business_id
FROM {ACCEPTED_LINES["pair_lines"]}"""

LOADED_USERS = f"SELECT * EXCLUDE (line_no) FROM {DELIVERED_USERS}"

LOADED_BUSINESSES = f"""
SELECT business_id, stars, review_count, latitude, longitude, neighborhood, is_open,
       {_map_to_string_sql("attributes")} AS attributes_text, categories, city, state, address,
       {_map_to_string_sql("hours")} AS hours_text
FROM {DELIVERED_BUSINESSES}"""

LINE_COUNTS = " UNION ALL ".join(f"""
SELECT '{table}' AS file_name, outcome, count(line_no) AS n_lines
FROM unnest(['header', 'blank', 'malformed', 'no_id', 'bad_value', 'accepted']) o(outcome)
LEFT JOIN {outcomes} USING (outcome)
GROUP BY outcome""" for table, outcomes in LINE_OUTCOMES.items())
