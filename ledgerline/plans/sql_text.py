"""Plain-SQL statements of what the jobs compute, for cross-checking.

Some jobs keep a standalone SQL statement beside their code (``<name>.sql``)
written in a different way from the DataFrame plan, e.g. with a calendar range
join and separate aggregates. They run on any engine that has the base tables
as views (tests use DuckDB). ``${name}`` placeholders are filled from keyword
parameters or, when another statement of that name exists, with that
statement as a parenthesised subquery.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def sql_path(name: str) -> str:
    return os.path.join(_HERE, f"{name}.sql")


def has_sql(name: str) -> bool:
    return os.path.exists(sql_path(name))


# Defaults for placeholders that callers usually leave alone.
DEFAULTS = {"subs": "subscriptions"}


def load_sql(name: str, **params: str) -> str:
    """The statement ``name`` with placeholders filled."""
    params = {**DEFAULTS, **params}
    with open(sql_path(name), encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")

    def fill(match: re.Match) -> str:
        key = match.group(1)
        if key in params:
            return str(params[key])
        if has_sql(key):
            return "(" + load_sql(key, **params) + ")"
        raise KeyError(f"no value for ${{{key}}} in {name}.sql")

    return _PLACEHOLDER.sub(fill, text)
