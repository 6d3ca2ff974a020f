"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate Spark's results independently.

Each ``<name>.sql`` contains one SELECT. It can reference the input tables and other definitions by name, use
``SQL_MACROS``, and select from ``rerun(a, b, c)``, which evaluates definition ``a`` with ``c`` substituted for ``b``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

SQL_MACROS = {
    "seconds": "floor(epoch({0}))::BIGINT",
    "utc_day": "make_timestamp(epoch_us({0}))::DATE",
    "utc_label": "strftime(make_timestamp(epoch_us({0})), '%Y-%m-%d %H:%M:%S UTC')",
    "on_earth": "({0} BETWEEN -90 AND 90 AND {1} BETWEEN -180 AND 180)",
    "cell": "floor({0} / 0.02::DOUBLE)::INT",
    "turn": "least(abs({0} - {1}), 360 - abs({0} - {1}))",
    "haversine_km": (
        "(2 * 6371 * asin(sqrt(sin(radians({2} - {0}) / 2) ** 2"
        " + cos(radians({0})) * cos(radians({2})) * sin(radians({3} - {1}) / 2) ** 2)))"
    ),
}


@cache
def definitions() -> dict[str, str]:
    """Return the raw SQL of every definition, keyed by name."""
    topics = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    files = [
        file
        for topic in topics
        for file in topic.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def resolve_build_order(name: str, exclude: str | None = None) -> list[str]:
    """Return a definition's dependencies in topological order, then the definition itself, skipping ``exclude``."""
    if name == exclude or name not in definitions():
        return []
    sources = re.findall(
        r"(?:FROM|JOIN)\s+(?:rerun\(\w+, \w+, )?(\w+)", definitions()[name]
    )
    return list(
        dict.fromkeys(
            [
                *(
                    step
                    for source in sources
                    for step in resolve_build_order(source, exclude)
                ),
                name,
            ]
        )
    )


def render_step_sql(name: str) -> str:
    """Expand the macros in one definition, leaving references to other definitions unresolved."""

    def expand_macro(match: re.Match) -> str:
        arguments = match[2].split(", ")
        if match[1] != "rerun":
            return SQL_MACROS[match[1]].format(*arguments)
        target, replaced, replacement = arguments
        ctes = _render_ctes(resolve_build_order(target, replaced))
        return f"(WITH {replaced} AS (SELECT * FROM {replacement}),\n{ctes}\nSELECT * FROM {target})"

    return re.sub(
        rf"\b(rerun|{'|'.join(SQL_MACROS)})\(([^()]*)\)",
        expand_macro,
        definitions()[name],
    )


def _render_ctes(names: list[str]) -> str:
    return ",\n".join(
        f"{name} AS MATERIALIZED (\n{render_step_sql(name)})" for name in names
    )


def render_standalone_sql(name: str) -> str:
    """Render a single SQL statement that computes a definition using only the input tables."""
    return f"WITH {_render_ctes(resolve_build_order(name))}\nSELECT * FROM {name}"
