"""Allow and block lists for URLs, as a broadcast trie of reversed host labels and path segments.

A lookup traverses one URL's labels and segments, so its cost doesn't depend on the number of rules.
Only the URL column is read, and no shuffle is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import make_arrow_udf
from stallbook.llm.columns import as_string, with_struct_fields

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 100_000_000
"""Maximum total rule length (about five million typical rules), as each executor holds a copy."""

Trie = dict[tuple[int, str, str], int | tuple[str, str]]
"""Maps (node, edge type, text) to the child node or, at the end of a path, to (rule, verdict)."""
_LABEL, _SEGMENT, _PATH_END = ".", "/", "$"
_URL = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_url_verdict(
    pages: DataFrame,
    allow: Iterable[str],
    block: Iterable[str],
    default: str = ALLOW,
    bare_hosts: bool = False,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    A rule such as ``example.org/news`` matches that host and its subdomains if the path starts
    with ``/news``; a rule without a slash matches every path. The longest host takes precedence,
    then the longest path, and an entry on both lists is blocked. If no rule matches, ``rule`` is
    null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose
    host and path are empty.

    Host matching is ASCII case-insensitive. With ``bare_hosts``, user info, the port and a trailing
    dot are also ignored, so they can't be used to bypass a rule.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default is '{ALLOW}' or '{BLOCK}'")
    rules = {**dict.fromkeys(allow, ALLOW), **dict.fromkeys(block, BLOCK)}
    if sum(map(len, rules)) > MAX_RULE_CHARS:
        raise ValueError(f"the rules may have {MAX_RULE_CHARS} characters in all")
    trie = _build_trie(rules)
    prefix_lengths = sorted(
        {len(text) for _, edge_type, text in trie if edge_type == _PATH_END}
    )
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    def match_rules(paths: pa.Array, hosts: pa.Array) -> pa.Array:
        matches = [
            _longest_match(broadcast_trie.value, prefix_lengths, host, path)
            or (None, default)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url = F.coalesce(as_string(url_col), F.lit(""))
    host, path = (F.regexp_extract(url, _URL, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    lookup_host = (
        F.regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?$", "")
        if bare_hosts
        else "host"
    )
    match = make_arrow_udf(match_rules, "rule string, verdict string")(
        "path", lookup_host
    )
    return with_struct_fields(pages.withColumns({"host": host, "path": path}), match)


def _build_trie(rules: dict[str, str]) -> Trie:
    trie: Trie = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"the rule {rule!r} names no host")
        *segments, last_segment = (slash + path).split("/")
        node = 0
        for label in reversed(host.translate(_ASCII_LOWER).split(".")):
            node = trie.setdefault((node, _LABEL, label), len(trie) + 1)
        for segment in segments:
            node = trie.setdefault((node, _SEGMENT, segment), len(trie) + 1)
        if verdict == BLOCK or (node, _PATH_END, last_segment) not in trie:
            trie[node, _PATH_END, last_segment] = (rule, verdict)
    return trie


def _longest_match(
    trie: Trie, prefix_lengths: list[int], host: str, path: str
) -> tuple[str, str] | None:
    """Return the most specific matching rule and its verdict, or None if no rule matches.

    Matches are visited in order of increasing specificity. A rule may end inside a path segment.
    """
    match = None
    host_node = 0
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = host_node = trie.get((host_node, _LABEL, label))
        if node is None:
            break
        for segment in segments:
            for length in prefix_lengths:
                if length > len(segment):
                    break
                match = trie.get((node, _PATH_END, segment[:length]), match)
            node = trie.get((node, _SEGMENT, segment))
            if node is None:
                break
    return match
