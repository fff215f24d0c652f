"""DuckDB reference SQL for the jobs, used by the tests to check results independently of Spark.

Each ``sql/<query>.sql`` states what one job returns over the landed tables, registered as views under
their own names. Shared steps (staged trips, the trip fact, decoded messages) live in ``sql/_<step>.sql``
and are prefixed as common table expressions when a query refers to them.
"""

from __future__ import annotations

import re
from importlib import resources

#: Shared steps, in dependency order: name -> file.
_STEPS = {
    "stg_raw": None,
    "stg": "_staged_trips.sql",
    "fact": "_trip_fact.sql",
    "decoded": "_decoded.sql",
    "ride_records": "_ride_records.sql",
    "snapshot_records": "_snapshot_records.sql",
    "population_records": "_population_records.sql",
    "phase_records": "_phase_records.sql",
    "stg_population": "_stg_population.sql",
    "stg_phases": "_stg_phases.sql",
    "fct_population": "_fct_population.sql",
    "crisis_trend_rows": "_crisis_trends.sql",
}
_STG_RAW = ("SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
            "AND tpep_pickup_datetime < TIMESTAMPTZ '2024-07-01 00:00:00+00'")
_DEPENDS = {
    "fact": ["stg"],
    "population_records": ["snapshot_records"],
    "phase_records": ["snapshot_records"],
    "stg_population": ["population_records"],
    "stg_phases": ["phase_records"],
    "fct_population": ["stg_population"],
    "crisis_trend_rows": ["fct_population"],
}


def _read(name: str) -> str:
    return resources.files("tidewater.plans").joinpath("sql", name).read_text().strip()


def _uses(sql: str, step: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{step}\b", sql) is not None


def with_steps(sql: str) -> str:
    """Prefix the shared steps a query reads as CTEs."""
    needed = {s for s in _STEPS if _uses(sql, s)}
    grew = True
    while grew:
        more = {d for step in needed for d in _DEPENDS.get(step, [])}
        grew = not more <= needed
        needed |= more
    ctes = [f"{s} AS ({_STG_RAW if s == 'stg_raw' else _read(_STEPS[s])})" for s in _STEPS if s in needed]
    if not ctes:
        return sql
    if sql.upper().startswith("WITH "):
        return "WITH " + ", ".join(ctes) + ", " + sql[5:]
    return "WITH " + ", ".join(ctes) + " " + sql


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the landed tables."""
    out = {}
    for entry in sorted(resources.files("tidewater.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = with_steps(entry.read_text().strip())
    return out
