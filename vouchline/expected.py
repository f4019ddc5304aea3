"""Expected job results, defined as DuckDB queries over views of the raw tables.

Each ``.sql`` file in this package holds one simple reference query, written without regard to
scale so that it checks the Spark job independently. A query may select from another by file name,
and may call the macros below as ``@name(arguments)``.
"""

from __future__ import annotations

import re
import zoneinfo
from functools import cache
from pathlib import Path

from vouchline.functions.coercion import NULL_MARKERS

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
_PADDING_PATTERN = r"[\t-\r\x{85}\pZ]*"
_SQL_MACROS = {
    "text": f"CASE WHEN $1 NOT IN {NULL_MARKERS} THEN $1 END",
    "time": rf"""CASE WHEN regexp_full_match($1, '{_TIMESTAMP_PATTERN}') AND $1 NOT LIKE '0000%' THEN
        try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
            THEN to_minutes(($1[-6] || '1')::INT * ($1[-5:-4]::INT * 60 + $1[-2:]::INT))
            ELSE INTERVAL 0 MINUTE END END""",
    "spells": f"coalesce(regexp_full_match(lower($1), '{_PADDING_PATTERN}($2){_PADDING_PATTERN}'), false)",
    "whole": r"try_cast(regexp_extract($1, '^(\d+)(\.0+)?$', 1) AS BIGINT)",
    "amount": rf"""CASE WHEN $1 NOT IN {NULL_MARKERS}
        THEN try_cast(regexp_extract($1, '\d+') AS BIGINT) END""",
    "local": """timezone(CASE WHEN $2 IN (SELECT zone FROM known_zones) THEN $2 END,
        timezone('UTC', $1))""",
    "month": "date_trunc('month', $1)::DATE",
    "verdict": """CASE
        WHEN referral_status = 'Berhasil' THEN reward_value > 0
            AND transaction_status = 'PAID'
            AND transaction_type = 'NEW'
            AND paid > referred
            AND date_trunc('month', paid) = date_trunc('month', referred)
            AND referrer_membership_expired >= $1
            AND NOT referrer_is_deleted
            AND referee_reward_granted
        WHEN referral_status IN ('Menunggu', 'Tidak Berhasil') THEN reward_value = 0
            AND (paid < referred OR transaction_status = 'PAID' AND paid > referred) IS NOT TRUE
    END IS TRUE""",
    "percent": """(($1 * 2000000 + $2) // (2 * $2)
        - (($1 * 2000000 + $2) % (4 * $2) = 2 * $2)::INT)::DOUBLE / 10000""",
    "cells": """SELECT '$1' AS table_name, *
        FROM (SELECT row_number() OVER (ORDER BY whole) AS row_no, COLUMNS(*)::VARCHAR FROM $2 whole)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))""",
}


def load_expected_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with all of its dependencies as CTEs."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(statement: str) -> str:
    """Expand the macros in a statement and prepend the queries it references as CTEs."""
    ctes: dict[str, str] = {}

    def expand(sql: str) -> str:
        sql = re.sub(r"@(\w+)\(([^()]*)\)", _expand_macro, sql)
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in ctes:
                ctes[name] = expand(_load_statements()[name])
        return sql

    body = expand(statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)"


def _expand_macro(shorthand: re.Match[str]) -> str:
    arguments = [argument.strip() for argument in shorthand[2].split(",")]
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        _SQL_MACROS[shorthand[1]],
    )


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    timezones = sorted(zoneinfo.available_timezones() - {"Factory", "localtime"})
    statements = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {**statements, "known_zones": f"SELECT unnest({timezones}) AS zone"}
