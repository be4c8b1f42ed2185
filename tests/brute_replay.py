"""A deliberately simple, event-by-event replay of the zone dimension in plain Python.

It follows the dimension's rules one event at a time over collected rows, so it is only fit
for small test tables; the tests compare the Spark replay with it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict


def _trim(v):
    return None if v is None else v.strip(" ")


def _hash(b, z, s):
    text = "||".join(x if x is not None else "" for x in (_trim(b), _trim(z), _trim(s)))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def replay(feed_rows, event_rows, action_rows):
    instants = {}
    for e in event_rows:
        instants[e["run_id"]] = max(instants.get(e["run_id"], e["event_at"]), e["event_at"])
    cands = defaultdict(list)
    for r in feed_rows:
        t = instants.get(r["run_id"])
        if t is not None and r["ingested_at"] <= t:
            cands[r["run_id"]].append(r)
    ok = []
    for run, rows in cands.items():
        keys = [r["location_id"] for r in rows]
        null_key = any(k is None for k in keys)
        dup = len(keys) != len(set(keys)) or keys.count(None) > 1
        null_attr = any(r[a] is None for r in rows for a in ("borough", "zone_name", "service_zone"))
        if not (null_key or dup or null_attr):
            ok.append(run)
    events = [(instants[r], 0, "RUN", r, None) for r in ok]
    events += [(a["acted_at"], 1, a["action"], a["run_id"], a["actor"]) for a in action_rows if a["entity_name"] == "ZONE"]
    events.sort(key=lambda e: (e[0], e[1]))

    rows_by_key = defaultdict(list)
    applied, rolled_back, audit = set(), set(), []
    for t, _, kind, run, actor in events:
        if kind == "RUN":
            applied.add(run)
            for c in cands[run]:
                key = c["location_id"]
                h = _hash(c["borough"], c["zone_name"], c["service_zone"])
                current = [r for r in rows_by_key[key] if r["is_current"]]
                cur = current[0] if current else None
                if cur is not None and cur["hashdiff"] == h:
                    audit.append((run, "NOCHANGE"))
                    continue
                if cur is not None:
                    cur["effective_to"], cur["is_current"] = t, False
                rows_by_key[key].append(
                    dict(location_id=key, source_run_id=run, hashdiff=h, effective_from=t, effective_to=None,
                         is_current=True, version_number=(cur["version_number"] + 1) if cur else 1,
                         approval_status="PROPOSED", approved_by=None, approved_at=None,
                         zone_name=_trim(c["zone_name"]))
                )
                audit.append((run, "EXPIRE+INSERT" if cur else "INSERT"))
        elif run in applied and kind == "APPROVE":
            for rows in rows_by_key.values():
                for r in rows:
                    if r["source_run_id"] == run and r["approval_status"] == "PROPOSED":
                        r.update(approval_status="APPROVED", approved_by=actor, approved_at=t)
        elif run in applied and kind == "ROLLBACK":
            rolled_back.add(run)
            audit.append((run, "ROLLBACK"))
            for rows in rows_by_key.values():
                if not any(r["is_current"] and r["source_run_id"] == run for r in rows):
                    continue
                def order(r):
                    return (r["effective_from"], r["version_number"])

                others = [r for r in rows if r["source_run_id"] not in rolled_back]
                pred = max(others, key=order) if others else None
                for r in rows:
                    if r["source_run_id"] in rolled_back and (pred is None or order(r) > order(pred)):
                        r["effective_to"], r["is_current"] = r["effective_from"], False
                if pred is not None:
                    pred["effective_to"], pred["is_current"] = None, True
    return [r for rows in rows_by_key.values() for r in rows], audit
