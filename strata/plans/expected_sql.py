"""Building blocks of the plain-SQL statements that state what each job returns.

They are written for DuckDB over the raw log tables registered as views under their own
names, and serve as independent statements of the expected results in tests. Each job
module keeps its own statement beside its code; this module only builds the shared
cleansing step from the same column specs the Spark code uses.
"""

from __future__ import annotations

from strata.operators.cleanse import CHANNEL, INT, NAME, PASSWORD, PHONE, SPEC_BY_TARGET, LogSpec

PADDING = "' ' || chr(9) || chr(13) || chr(10)"


def _text(key: str) -> str:
    return f"json_extract_string(t, '$.\"{key}\"')"


def _expr(kind: str, key: str) -> str:
    v = _text(key)
    if kind == INT:
        return f"CASE WHEN {v} IS NULL OR {v} = '' THEN 0 ELSE TRY_CAST({v} AS INTEGER) END"
    if kind == NAME:
        return f"CASE WHEN length({v}) >= 1 THEN substr({v}, 1, 1) || 'xx' END"
    if kind == PHONE:
        return f"CASE WHEN length({v}) >= 11 THEN substr({v}, 1, 3) || '*****' || substr({v}, 8, 4) END"
    if kind == PASSWORD:
        return "'******'"
    if kind == CHANNEL:
        return (
            f"CASE {v} WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' "
            f"WHEN '4' THEN 'WeChat' ELSE 'other' END"
        )
    return v


def valid_lines(log: str, day: str | None = None) -> str:
    """Trimmed text of the lines of `log` that are exactly one JSON object."""
    where = f" AND log_day = '{day}'" if day else ""
    return (
        f"SELECT line_no, log_day, landed_at, t FROM (SELECT line_no, log_day, landed_at, "
        f"trim(line, {PADDING}) AS t FROM {log}) "
        f"WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END{where}"
    )


def cleansed(spec: LogSpec | str, redact=(), day: str | None = None, keep=()) -> str:
    """SELECT of one cleansed table from its raw log."""
    if isinstance(spec, str):
        spec = SPEC_BY_TARGET[spec]
    cols = list(keep)
    for c in spec.columns:
        e = _expr(c.kind, c.source)
        if c.name in redact:
            e = f"CASE WHEN ({e}) IS NOT NULL THEN '******' END"
        cols.append(f"{e} AS {c.name}")
    if spec.is_fact:
        cols.append("log_day AS time")
    cols.append(f"{_text(spec.website_key)} AS website")
    return f"SELECT {', '.join(cols)} FROM ({valid_lines(spec.log, day)})"


def amount(col: str = "paymoney") -> str:
    return f"TRY_CAST({col} AS DECIMAL(10,4))"


def with_cleansed(*targets: str) -> str:
    """A WITH clause naming each cleansed table after its target."""
    return "WITH " + ",\n".join(f"{t} AS ({cleansed(t)})" for t in targets)
