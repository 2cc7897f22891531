"""Allow and block urls by host and path, with a trie whose longest match wins.

A rule names a host and the start of a path, such as ``example.org/news/``, and
covers the host's subdomains.  The trie runs over host labels from the right;
each host node holds a second trie over path segments.  One walk down finds
the longest host that has a rule, then the longest path below it.

The trie goes to every task.  Rules beyond a fixed number form further tries,
each of that bounded size, and the longest of their matches decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table

ALLOW, BLOCK = "allow", "block"
RULES_PER_TRIE = 200_000
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlTrie:
    """The rules of one trie; a rule is ``(host and path, verdict)``."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        for text, verdict in rules:
            host, slash, path = text.partition("/")
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            # Key None holds the paths of a host; below it, None holds rules by the start of the next segment.
            *segments, start = (slash + path).split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            starts = node.setdefault(None, {})
            if starts.get(start, ("", ALLOW))[1] != BLOCK:
                starts[start] = (text, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The rule with the longest host, then the longest path, that fits."""
        node, found = self.hosts, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found = _longest_path(node[None], path) or found
        return found


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    found = None
    for segment in path.split("/"):
        starts = node.get(None, {})
        fitting = [s for s in starts if segment.startswith(s)] if len(starts) <= len(segment) else [
            segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts]
        if fitting:
            found = starts[max(fitting, key=len)]
        node = node.get(segment)
        if node is None:
            break
    return found


def url_host(url: str) -> Column:
    """What lies between the first ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _A_TO_Z, _A_TO_Z.lower())


def url_path(url: str) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")


def _matcher(spark, rules: list[tuple[str, str]]) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        trie = shared.value
        found = [trie.match(host, path) or (None, None) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return match


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
                default: str = ALLOW, rules_per_trie: int = RULES_PER_TRIE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are pairs of a host with the start of a path (``example.org/news/``)
    and ``"allow"`` or ``"block"``.  The rule with the longest host decides, among
    those the one with the longest path, and among equal ones a block.  Without
    a rule, ``rule`` is null and ``verdict`` is ``default``.

    A null url and one without ``://`` have an empty host and path, which no rule
    fits.  Columns of the added names are replaced; all others, and repeated
    rows, stay as they are.  An empty table gives no rows.
    """
    out = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    rules, names = iter(rules), []
    while part := list(itertools.islice(rules, rules_per_trie)):
        names.append(f"__match_{len(names)}")
        out = out.withColumn(names[-1], _matcher(pages.sparkSession, part)("host", "path"))
    if not names:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    def rank(name: str) -> Column:
        rule = F.col(name)["rule"]
        return F.when(rule.isNotNull(), F.struct(
            F.length(F.substring_index(rule, "/", 1)).alias("host"), F.length(rule).alias("length"),
            F.col(name)["verdict"].alias("verdict"), rule.alias("rule")))

    best = rank(names[0]) if len(names) == 1 else F.greatest(*map(rank, names))
    return (out.withColumn("__best", best)
            .withColumns({"rule": F.col("__best")["rule"], "verdict": F.coalesce(F.col("__best")["verdict"], F.lit(default))})
            .drop("__best", *names))


def page_verdicts(spark, source_dir: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``: two top-level domains with exceptions."""
    rules = [("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK),
             ("com/fr/", ALLOW), ("com/de/", BLOCK)]
    pages = read_corpus_table(spark, source_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
