"""Reference implementations of each table and report in plain DuckDB SQL over the raw inputs.

The statements live in the `sql/` folder next to the Spark code and share no logic with it. They favour obvious
correctness over speed, and the tests compare every job's output against them.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
# Filters selecting the raw input rows that jobs build their initial state from.
_BEFORE_RUN_DAY_FILTERS = {
    "cps_orders": "fetched_at < '2025-04-21'",
    "leader_orders": "fetched_at < '2025-04-21'",
    "crawled_orders": "file_path NOT LIKE '%2025-04-21%'",
}
_EXCLUDE_LATE_FILTERS = {
    "item_links": "(updated_at >= '2025-04-01') IS NOT TRUE",
    "action_log": "(target_kind = 'handover' AND updated_at >= '2025-04-01') IS NOT TRUE",
}


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements by name. A statement may reference others as tables."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    replay_filters = dict.fromkeys(
        ("cps_orders", "leader_orders"), "fetched_at <= '2025-03-21 01:00:00'"
    )
    replay_queries = {**queries, "run_day": "SELECT DATE '2025-03-21' AS today"}
    stage_filters = [
        dict(list(_BEFORE_RUN_DAY_FILTERS.items())[stage:])
        for stage in range(len(_BEFORE_RUN_DAY_FILTERS))
    ]
    return {
        **queries,
        "replayed_forecast": _build_filtered_query(
            "ads_income_forecast", replay_queries, replay_filters
        ),
        "owned_before_late_rows": _build_filtered_query(
            "dws_sales_owned", queries, _EXCLUDE_LATE_FILTERS
        ),
        **{
            f"totals_at_{n}": _build_filtered_query(
                "stored_day_totals", queries, filters
            )
            for n, filters in enumerate(stage_filters)
        },
    }


def standalone_sql(name: str, sql: str | None = None) -> str:
    """Return the named statement, or custom `sql`, with its dependencies as CTEs. It needs only the raw input views."""
    return _build_cte_query(name, statements() | ({name: sql} if sql else {}))


def _build_cte_query(name: str, queries: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in _TABLE_NAME.findall(queries[cte_name]):
            if table in queries and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ", ".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _build_filtered_query(
    name: str, queries: Mapping[str, str], filters: Mapping[str, str]
) -> str:
    """Build a standalone query with each predicate in `filters` applied to its raw input."""
    source_pattern = re.compile(rf"FROM ({'|'.join(filters)})\b")

    def apply_filter(match: re.Match) -> str:
        return f"FROM (SELECT * FROM {match[1]} WHERE {filters[match[1]]})"

    return _build_cte_query(
        name,
        {key: source_pattern.sub(apply_filter, sql) for key, sql in queries.items()},
    )
