"""URL filters: allow and block rules in a trie over reversed host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventide.llm.shared import computed

#: Rules go to every task; beyond this many they should be a table and a join.
MOST_RULES = 1_000_000

URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both are empty without a ``://``."""
    parts = URL_PARTS.search(url or "")
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


class RuleTrie:
    """Finds the rule with the longest matching host, and among those the longest matching path.

    A rule is written ``host/path``. It covers the host with all its subdomains,
    and every path that starts with its own. ``heads`` of a node are the last
    pieces of rules that end there; such a piece may stop within a segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *segments, head = (slash + path).split("/")
            node = node.setdefault("paths", {})
            for segment in segments:
                node = node.setdefault("next", {}).setdefault(segment, {})
            node.setdefault("heads", {})[head] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the rule that decides, or None."""
        node, found = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            found = self._longest(node.get("paths"), segments) or found
        return found

    @staticmethod
    def _longest(node: dict | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if node is None:
                break
            heads = node.get("heads", {})
            fits = [head for head in heads if segment.startswith(head)]
            if fits:
                found = heads[max(fits, key=len)]
            node = node.get("next", {}).get(segment)
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` are pairs like ``("block", "example.com/ads/")``. Where no rule
    fits, ``rule`` is null and ``verdict`` is ``default``; this holds for null
    urls and those without a host. Other columns are ignored; repeated rows are
    judged alike.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judged(urls: list[str | None]) -> dict[str, list]:
        parts = [split_url(u) for u in urls]
        found = [trie.value.match(*p) or (None, default) for p in parts]
        return {"host": [p[0] for p in parts], "path": [p[1] for p in parts], "rule": [f[0] for f in found], "verdict": [f[1] for f in found]}

    rows = pages.select(pages[id].cast("long").alias(id), pages[url].alias("url"))
    return computed(rows, "url", judged, host="string", path="string", rule="string", verdict="string")
