"""Allow and block rules for URLs, held in a trie and matched from the most general to the most specific.

The trie branches by the labels of the host from the right (``com``,
``example``, ``www``) and below each host by the segments of the path.  The
deepest host with a matching path decides, and among its paths the longest.
The trie is broadcast; it is built from a list on the driver and so bounded by it.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlTrie:
    """Rules (host, path, verdict), each for its host, all subdomains, and every path that starts with its own."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.split(".") if host else []):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *segments, last = path.split("/")
            node = node.setdefault("paths", {})
            for segment in segments:
                node = node.setdefault("next", {}).setdefault(segment, {})
            # What follows the last slash may go on within the URL's own segment.
            node.setdefault("ends", {})[last] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule as text and its verdict, or two times None."""
        node, best = self.root, self._longest_path(self.root, path)
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            best = self._longest_path(node, path) or best
        return best or (None, None)

    @staticmethod
    def _longest_path(host_node: dict, path: str) -> tuple[str, str] | None:
        node, best = host_node.get("paths"), None
        for segment in path.split("/"):
            if node is None:
                break
            ends = node.get("ends", {})
            if fitting := [end for end in ends if segment.startswith(end)]:
                best = ends[max(fitting, key=len)]
            node = node.get("next", {}).get(segment)
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the winning ``rule`` (null if none fits) and the ``verdict``.

    The host is lower-cased (A-Z) and ends at ``/``, ``?`` or ``#``; the path
    ends at ``?`` or ``#``.  A null URL or one without ``://`` has neither.
    Where no rule fits, the verdict is ``default``.  One row per input row, no shuffle.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.value.match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([rule for rule, _ in found], pa.string()), pa.array([verdict for _, verdict in found], pa.string())],
            ["rule", "verdict"],
        )

    url = F.coalesce("url", F.lit(""))
    host, path = F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.regexp_extract(url, URL_PARTS, 2)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", decide("host", "path"))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
