"""The history of keys that rollbacks touch, in one pass however many rollbacks there are.

What a rollback does to a key depends on all that came before, so the runs and rollbacks of a key are
folded in time order. The fold holds the key's current version and its closed ones. It is one built-in
expression over the key's events, and keys are independent of each other.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.hashing import stable_id_expr

VERSION = (
    "struct<at: bigint, version: int, zone_sk: string, run: string, hashdiff: string, borough: string, zone_name: string, service_zone: string, until: bigint, "
    "is_first: boolean>"
)
CHANGE = "struct<run: string, at: bigint, action: string, old_sk: string, new_sk: string, old_version: int, new_version: int>"
CLOSED = "struct<borough: string, at: bigint>"
STATE = f"struct<now: {VERSION}, past: array<{VERSION}>, changes: array<{CHANGE}>, closed: array<{CLOSED}>>"
FIELDS = ("at", "version", "zone_sk", "run", "hashdiff", "borough", "zone_name", "service_zone")


def _version(source: str, until: str, **other: str) -> str:
    """A version with the values of ``source``, but for ``until`` and the ``other`` ones."""
    values = {name: f"{source}.{name}" for name in FIELDS} | {"until": until, "is_first": f"{source}.is_first"} | other
    return "named_struct(" + ", ".join(f"'{name}', {value}" for name, value in values.items()) + ")"


def _state(**values: str) -> str:
    """The state ``s`` with some fields changed."""
    fields = {name: f"s.{name}" for name in ("now", "past", "changes", "closed")} | values
    return "named_struct(" + ", ".join(f"'{name}', {value}" for name, value in fields.items()) + ")"


def _fold_expression() -> str:
    known = "s.now IS NOT NULL"
    change = (
        f"named_struct('run', e.run, 'at', e.at, 'action', if({known}, if(s.now.hashdiff = e.hashdiff, 'NOCHANGE', 'EXPIRE+INSERT'), 'INSERT'), "
        "'old_sk', s.now.zone_sk, 'new_sk', e.zone_sk, 'old_version', s.now.version, 'new_version', coalesce(s.now.version, 0) + 1)"
    )
    logged = f"array_append(s.changes, {change})"
    opened = _version("e", "CAST(NULL AS BIGINT)", version="coalesce(s.now.version, 0) + 1", is_first="s.now IS NULL")
    closed = f"if({known}, array_append(s.past, {_version('s.now', 'e.at')}), s.past)"
    run = f"if({known} AND s.now.hashdiff = e.hashdiff, {_state(changes=logged)}, {_state(now=opened, past=closed, changes=logged)})"

    rank = lambda row: f"struct({row}.at, {row}.version, {row}.zone_sk)"
    # the latest version whose run was never rolled back comes back; those after it end where they began
    kept = f"array_max(transform(filter(s.past, v -> NOT array_contains(e.undone, v.run)), v -> {rank('v')}))"
    later = f"array_contains(e.undone, v.run) AND (best IS NULL OR {rank('v')} > best)"
    past = f"transform(filter(s.past, v -> best IS NULL OR {rank('v')} <> best), v -> if({later}, {_version('v', 'v.at')}, v))"
    back = f"get(transform(filter(s.past, v -> {rank('v')} = best), v -> {_version('v', 'CAST(NULL AS BIGINT)')}), 0)"
    emptied = f"array_append({past}, {_version('s.now', 's.now.at')})"
    seen = "array_append(s.closed, named_struct('borough', s.now.borough, 'at', e.at))"
    undo = f"get(transform(array({kept}), best -> {_state(now=back, past=emptied, closed=seen)}), 0)"
    step = f"CAST(CASE WHEN e.undone IS NULL THEN {run} WHEN s.now.run = e.run THEN {undo} ELSE s END AS {STATE})"
    start = f"CAST(named_struct('now', NULL, 'past', array(), 'changes', array(), 'closed', array()) AS {STATE})"
    return f"aggregate(events, {start}, (s, e) -> {step})"


def fold_history(candidates: DataFrame, rollbacks: Sequence[tuple[int, str]], key: str) -> DataFrame:
    """``key`` and ``history`` for every key in ``candidates``: its ``versions`` (``until`` NULL: current), the
    ``changes`` that its runs made, and the current versions that rollbacks ``closed``.

    ``candidates`` has a row per key and run, with the run's ``instant``. ``rollbacks`` lists instant (in
    microseconds) and run, in time order. At one instant runs come first. A key's events must fit in
    memory: one small row for each run that names it.
    """
    undone = [run for _, run in rollbacks]
    steps = [{"at": at, "kind": 1, "nth": nth, "run": run, "undone": undone[: nth + 1]} for nth, (at, run) in enumerate(rollbacks)]
    event = "struct<at: bigint, kind: int, nth: int, run: string, undone: array<string>, zone_sk: string, hashdiff: string, borough: string, zone_name: string, service_zone: string>"
    own = F.struct(
        F.unix_micros("instant").alias("at"), F.lit(0).alias("kind"), F.lit(0).alias("nth"), F.col("run_id").alias("run"), F.lit(None).cast("array<string>").alias("undone"),
        stable_id_expr("'zone'", "run_id", key).alias("zone_sk"), "hashdiff", "borough", "zone_name", "service_zone",
    )
    every = F.from_json(F.lit(json.dumps(steps)), f"array<{event}>")
    events = candidates.groupBy(key).agg(F.array_sort(F.concat(F.collect_list(own), every)).alias("events"))
    folded = events.select(key, F.expr(_fold_expression()).alias("s"))
    versions = F.expr("if(s.now IS NULL, s.past, array_append(s.past, s.now))")
    return folded.select(key, F.struct(versions.alias("versions"), F.col("s.changes").alias("changes"), F.col("s.closed").alias("closed")).alias("history"))
