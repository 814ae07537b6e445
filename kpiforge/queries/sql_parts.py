"""Shared pieces of the DuckDB reference SQL."""

from kpiforge.functions.text import VALID_COST_PATTERN, WHITESPACE_CODEPOINTS
from kpiforge.functions.times import ISO_TIME_PATTERN

# The white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS) + ")"


def _anchored(pattern: str) -> str:
    return pattern.lstrip("^").rstrip("$")


def valid_cost(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}, {WS}), '{_anchored(VALID_COST_PATTERN)}'), false)"


def cost_value(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"CASE WHEN NOT {valid_cost(col)} THEN NULL "
        f"WHEN regexp_full_match({t}, '[+-]?(?i:nan)') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({t}, '-(?i:inf|infinity)') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match({t}, '[+]?(?i:inf|infinity)') THEN 'inf'::DOUBLE "
        f"ELSE TRY_CAST({t} AS DOUBLE) END"
    )


def parse_time(col: str) -> str:
    """A session time text as a UTC instant (TIMESTAMPTZ), or NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_anchored(ISO_TIME_PATTERN)}') "
        f"AND substr({col}, 12, 2) < '24' "
        f"THEN timezone('UTC', TRY_CAST({col} AS TIMESTAMP)) END"
    )


def duration(start: str, end: str) -> str:
    return f"(floor(epoch({end})) - floor(epoch({start}))) / 60.0"


PARSED_CTE = f"""
split_lines AS (
    SELECT file_name, byte_offset, string_split(trim(line, {WS}), chr(9)) AS f
    FROM purchase_log
),
parsed AS (
    SELECT file_name, byte_offset, f[1] AS date, f[2] AS time, f[3] AS store,
           f[4] AS item, f[5] AS cost, f[6] AS payment
    FROM split_lines WHERE len(f) = 6
),
valid AS (
    SELECT *, {cost_value('cost')} AS cost_value FROM parsed WHERE {valid_cost('cost')}
)"""

CLEAN_CTE = f"""
clean AS (
    SELECT * REPLACE (
        CASE WHEN Level < 30 THEN 'Beginner'
             WHEN Level > 30 AND Level < 60 THEN 'Mid-Level'
             WHEN Level > 60 THEN 'Advanced' ELSE 'Unknown' END AS Level,
        {parse_time('StartTime')} AS StartTime,
        {parse_time('EndTime')} AS EndTime)
    FROM player_sessions
),
clean_activities AS (
    SELECT *, {duration('StartTime', 'EndTime')} AS SessionDuration FROM clean
)"""

LATEST_CTE = """
latest AS (
    SELECT * FROM player_sessions
    QUALIFY row_number() OVER (PARTITION BY SessionID ORDER BY ExportedAt DESC) = 1
)"""

def rating_case(col: str) -> str:
    return (
        f"CASE {col} WHEN 'E' THEN 'Everyone' WHEN 'T' THEN 'Teen' WHEN 'M' THEN 'Mature' "
        "ELSE 'NoRating' END"
    )
