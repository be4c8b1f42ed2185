"""URL filtering: longest-match precedence between allow and block entries.

Entries are kept in a trie. Its first levels are host labels from the right (``com``, then
``example``), below each host the segments of the path. Walking a URL down the trie meets every
entry that fits it, so the cost depends on the URL's length and not on the number of entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 1_000_000
ALLOW, BLOCK = "allow", "block"


class Entry(NamedTuple):
    """``action`` is ``allow`` or ``block``; ``path`` is a prefix of the paths it covers."""

    action: str
    host: str
    path: str


def build_trie(entries: Iterable[Entry]) -> dict:
    """Nested dicts: host labels from the right, then (under ``/``) full path segments. Under
    ``*`` a node keeps its entries by the last, possibly partial, segment of their paths."""
    root: dict = {}
    for count, (action, host, path) in enumerate(entries, 1):
        if count > MAX_ENTRIES:
            raise ValueError(f"more than {MAX_ENTRIES} entries: the trie is sent to every executor")
        if action not in (ALLOW, BLOCK):
            raise ValueError(f"unknown action {action!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault("hosts", {}).setdefault(label, {})
        *segments, last = path.split("/")
        for segment in segments:
            node = node.setdefault("/", {}).setdefault(segment, {})
        node.setdefault("*", {})[last] = (len(host) + len(path), len(host), host + path, action)
    return root


def _path_matches(node: dict, segments: list[str]) -> Iterator[tuple]:
    for segment in segments:
        for last, entry in node.get("*", {}).items():
            if segment.startswith(last):
                yield entry
        node = node.get("/", {}).get(segment)
        if node is None:
            return


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(entry, action) of the longest entry that fits, by characters; of equally long ones the
    one with the longer host. (None, None) if none fits."""
    best: tuple = (-1, -1, None, None)
    segments = path.split("/")
    node = trie
    for label in reversed(host.split(".")):
        node = node.get("hosts", {}).get(label)
        if node is None:
            break
        best = max([best, *_path_matches(node, segments)], key=lambda entry: entry[:2])
    return best[2], best[3]


def judge_urls(
    pages: DataFrame, entries: Iterable[Entry], url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    The host follows the first ``://`` and is lower-cased (A-Z), the path ends before ``?`` or
    ``#``. A NULL URL or one without ``://`` has an empty host and path. An entry fits its host
    and all subdomains when the path starts with the entry's path. URLs that no entry fits have a
    NULL rule and get ``default``. Columns of ``pages`` with these four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(entries))

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame({"rule": [rule for rule, _ in found], "verdict": [act or default for _, act in found]}, dtype=object)

    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    judged = look_up(lower, path)
    return pages.withColumns({"host": lower, "path": path, "rule": judged["rule"], "verdict": judged["verdict"]})
