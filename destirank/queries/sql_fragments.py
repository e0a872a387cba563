"""DuckDB expressions and CTEs shared by the queries' reference SQL."""

from collections.abc import Sequence

from destirank.schema import (
    ACTIVITY_DATE_PARTS,
    FAMILIES,
    SESSIONS,
    TEXT_ATTRIBUTES,
    TRAIN_USERS,
)

CATEGORICAL_COLUMNS = (*TEXT_ATTRIBUTES, *ACTIVITY_DATE_PARTS)


def unpivot_sql(
    table: str,
    columns: Sequence[str],
    id_columns_sql: str = "",
    name_column: str = "column_name",
) -> str:
    """Build a subquery that unpivots `columns` of `table` to long format, casting values to VARCHAR."""
    selects = (
        f"SELECT {id_columns_sql} '{column}' AS {name_column}, {column}::VARCHAR AS value FROM {table}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def date_part(start: int, length: int) -> str:
    matches_date_format = (
        "regexp_full_match(date_account_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    )
    return f"(CASE WHEN {matches_date_format} THEN substr(date_account_created, {start}, {length}) END)"


def in_split(salt: str, percent: int) -> str:
    return f"(('0x' || substr(md5('{salt}:' || id), 1, 8))::BIGINT % 100 < {percent})"


def number_or_zero(column: str) -> str:
    return f"(CASE WHEN isnan({column}) THEN 0 ELSE coalesce({column}, 0) END)"


def country_iso_sql(column: str) -> str:
    first_match_sql = f"SELECT arg_min(alpha_3, entry_no) FROM countries WHERE lower(alpha_2) = lower({column})"
    return f"coalesce(({first_match_sql}), 'other')"


YEAR = f"{date_part(1, 4)}::INT"
IN_HOLDOUT = in_split("holdout", 30)
IN_SAMPLE = in_split("validate", 10)
TOTAL_SECONDS = f"trunc(sum({number_or_zero('secs_elapsed')}::DECIMAL(28, 6)))::BIGINT"
DISCOUNTED_GAIN = "(CASE WHEN rank <= 5 THEN 1 / log2(rank + 1) ELSE 0 END)"
TOP_1_HIT = "(CASE WHEN rank = 1 THEN 1 ELSE 0 END)"

USERS_CTE = f"""
users AS (
    SELECT cohort, id, {YEAR} AS account_year, {date_part(6, 2)}::INT AS account_month,
           {date_part(9, 2)}::INT AS account_day,
           substr(timestamp_first_active::VARCHAR, 1, 4) AS timestamp_year,
           substr(timestamp_first_active::VARCHAR, 5, 2) AS timestamp_month,
           substr(timestamp_first_active::VARCHAR, 7, 2) AS timestamp_day,
           {number_or_zero("age")} AS age, coalesce(signup_flow, 0) AS signup_flow,
           {", ".join(f"coalesce({name}, '-unknown-') AS {name}" for name in TEXT_ATTRIBUTES)}, country_destination
    FROM (SELECT 'train' AS cohort, * FROM train_users UNION ALL BY NAME SELECT 'test' AS cohort, * FROM test_users))"""

AGES_CTE = f"""
ages AS (SELECT age FROM (SELECT trunc({number_or_zero("age")}) AS age FROM train_users) WHERE age < 100)"""


def build_event_ctes(source: str = "sessions", anonymous_id: str = "'NULL'") -> str:
    """Build the event CTEs: `filled` (nulls filled), `event_values` (unpivoted), `counts` (per id) and `frequent`."""
    return f"""
filled AS (
    SELECT coalesce(user_id, {anonymous_id}) AS id,
           {", ".join(f"coalesce({name}, 'NULL') AS {name}" for name in FAMILIES)},
           {number_or_zero("secs_elapsed")} AS secs_elapsed
    FROM {source}),
event_values AS {unpivot_sql("filled", FAMILIES, "id,", "family")},
counts AS (
    SELECT id, family, value, count(*) AS amount FROM event_values GROUP BY ALL
    UNION ALL SELECT id, 'total', 'secs_elapsed', {TOTAL_SECONDS} FROM filled GROUP BY id
    UNION ALL SELECT id, 'total', 'num_of_action', count(*) FROM filled GROUP BY id),
frequent AS (
    SELECT family, value, count(*) AS num FROM event_values
    WHERE family = 'action' OR (family = 'action_detail' AND value NOT IN ('NULL', '-unknown-'))
    GROUP BY family, value HAVING count(*) > 100000 OR count(*) * 100 > (SELECT count(*) FROM filled))"""


EVENTS_CTE = build_event_ctes()
USER_EVENTS_CTE = build_event_ctes(anonymous_id="NULL")

SCORES_CTE = """
class_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY score DESC, class_code) AS rank
    FROM (SELECT id, model, fold, label, unnest(probability) AS score,
                 (generate_subscripts(probability, 1) - 1)::INT AS class_code
          FROM class_scores)),
true_ranks AS (
    SELECT id, model, fold, label, min(rank) FILTER (class_code = label) AS rank
    FROM class_ranks WHERE label IS NOT NULL GROUP BY ALL),
best AS (
    SELECT id, model, label, class_code, country FROM class_ranks LEFT JOIN class_names USING (class_code)
    WHERE rank = 1)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
INTEGER_PATTERN = "'[+-]?[0-9]+'"
NUMBER_PATTERN = "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"


def _build_parsed_line_ctes(
    prefix: str, dtypes: dict[str, str], required: tuple[str, ...] = ()
) -> str:
    """Build CTEs that parse `<prefix>_csv_lines` into string `<prefix>_fields` and typed `<prefix>_lines` with a status."""
    line_pattern = ",".join([_CSV_FIELD_PATTERN] * len(dtypes))
    unquoted = "CASE WHEN starts_with(field, '\"') THEN replace(field[2:-2], '\"\"', '\"') ELSE field END"
    null_tokens = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
    numeric_patterns = {"bigint": INTEGER_PATTERN, "double": NUMBER_PATTERN}
    has_invalid_number = " OR ".join(
        f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, {numeric_patterns[dtype]}) OR TRY_CAST({name} AS {dtype}) IS NULL))"
        for name, dtype in dtypes.items()
        if dtype in numeric_patterns
    )
    string_exprs = (
        f"CASE WHEN f[{i}] NOT IN {null_tokens} THEN f[{i}] END AS {name}"
        for i, name in enumerate(dtypes, 1)
    )
    cast_exprs = (
        f"CASE WHEN status = 'ok' THEN TRY_CAST({name} AS {dtype}) END AS {name}"
        for name, dtype in dtypes.items()
    )
    return f"""
{prefix}_fields AS (
    SELECT file_name, line_no, exported_at, regexp_full_match(line_text, '{line_pattern}') AS well_formed,
           {", ".join(string_exprs)}
    FROM (SELECT *, [{unquoted} FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
          FROM (SELECT DISTINCT * FROM {prefix}_csv_lines) WHERE line_no <> 1 AND line_text <> '')),
{prefix}_lines AS (
    SELECT file_name, line_no, exported_at, status,
           {", ".join(cast_exprs)}
    FROM (SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN {has_invalid_number} THEN 'bad_number'
                         WHEN {" OR ".join(["false", *(f"{name} IS NULL" for name in required)])} THEN 'incomplete'
                         ELSE 'ok' END AS status
          FROM {prefix}_fields))"""


SESSION_LINES_CTE = _build_parsed_line_ctes(
    "session", {field.name: field.dataType.simpleString() for field in SESSIONS}
)
USER_LINES_CTE = _build_parsed_line_ctes(
    "user",
    {field.name: field.dataType.simpleString() for field in TRAIN_USERS},
    required=(
        "id",
        "date_account_created",
        "timestamp_first_active",
        "country_destination",
    ),
)

CURRENT_USERS_CTE = f"""{USER_LINES_CTE},
delivered AS (
    SELECT {", ".join(TRAIN_USERS.names)} FROM user_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1),
current_users AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM train_users) THEN 'updated' ELSE 'inserted' END AS outcome FROM delivered
    UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM train_users ANTI JOIN delivered USING (id))"""

_NUMERIC_COLUMNS = [
    "age",
    "signup_flow",
    "account_year",
    "account_month",
    "account_day",
]
_TOTAL_COLUMNS = ["secs_elapsed", "num_of_action"]
MATRIX_CTE = f"""{USERS_CTE}, {USER_EVENTS_CTE},
indicators AS {unpivot_sql("users", CATEGORICAL_COLUMNS, "cohort, id,")},
raw AS (
    SELECT cohort, id, unnest({_NUMERIC_COLUMNS}) AS column_name, NULL::VARCHAR AS value,
           unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS amount
    FROM users
    UNION ALL SELECT *, 1 FROM indicators
    UNION ALL SELECT cohort, id, value, NULL, amount FROM counts JOIN users USING (id) WHERE family = 'total'
    UNION ALL SELECT cohort, id, family, value, amount FROM counts JOIN users USING (id) WHERE family <> 'total'),
positions AS (
    SELECT *, (row_number() OVER (
        ORDER BY list_position({[*_NUMERIC_COLUMNS, *sorted(CATEGORICAL_COLUMNS), *_TOTAL_COLUMNS, *FAMILIES]}, column_name), value
    ) - 1)::INT AS position
    FROM (SELECT unnest({_NUMERIC_COLUMNS + _TOTAL_COLUMNS}) AS column_name, NULL::VARCHAR AS value
          UNION SELECT column_name, value FROM indicators WHERE cohort = 'train'
          UNION SELECT family, value FROM event_values)),
dense AS (
    SELECT u.cohort, u.id, p.position, coalesce(r.amount, 0) AS amount
    FROM (SELECT cohort, id, unnest(range((SELECT count(*) FROM positions))) AS position FROM users) u
    JOIN positions p USING (position)
    LEFT JOIN raw r ON r.cohort = u.cohort AND r.id = u.id AND r.column_name = p.column_name
                   AND r.value IS NOT DISTINCT FROM p.value),
scaling AS (
    SELECT position, avg(amount) AS mean, min(amount) = max(amount) AS constant,
           CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS divisor
    FROM dense WHERE cohort = 'train' GROUP BY position),
scaled AS (SELECT cohort, id, position, (amount - mean) / divisor AS x FROM dense JOIN scaling USING (position)),
labels AS (
    SELECT country, (row_number() OVER (ORDER BY country) - 1)::INT AS label
    FROM (SELECT DISTINCT country_destination AS country FROM train_users)),
matrix AS (
    SELECT cohort, id, label, country, account_year, features
    FROM (SELECT cohort, id, list(x ORDER BY position) AS features FROM scaled GROUP BY ALL)
    JOIN users USING (cohort, id) LEFT JOIN labels ON country = country_destination)"""
