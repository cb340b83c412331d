"""Allow or block web addresses by host and path.

The rules form a trie: host labels from the last to the first, then path
segments.  One walk down the trie finds the longest rule of an address, whether
it allows or blocks.  The trie is broadcast.  A long list of rules is cut into
blocks of a fixed number, each with a trie of its own, and the longest rule found
in any of them decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Rules in one broadcast trie; at about a kilobyte each at most, that is 100 MB.
BLOCK_RULES = 100_000
MAX_RULE_CHARS = 1000


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Site sections for a corpus of several languages: the general rules first, then their exceptions.
RULES = (
    Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
)


@dataclass
class PathNode:
    """What can follow a number of whole path segments."""

    segments: dict[str, PathNode] = field(default_factory=dict)
    #: Rules that end here, by the start of the next segment that they ask for.
    ends: dict[str, Rule] = field(default_factory=dict)
    longest: int = 0

    def add(self, rule: Rule) -> None:
        node = self
        *whole, start = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, PathNode())
        if start not in node.ends or rule.verdict == BLOCK:
            node.ends[start] = rule
        node.longest = max(node.longest, len(start))

    def find(self, path: str) -> Rule | None:
        node, found = self, None
        for segment in path.split("/"):
            for size in range(min(len(segment), node.longest), -1, -1):
                if rule := node.ends.get(segment[:size]):
                    found = rule
                    break
            if (node := node.segments.get(segment)) is None:
                break
        return found


@dataclass
class HostNode:
    """What can stand before a number of host labels, and the path rules of the host that they form."""

    labels: dict[str, HostNode] = field(default_factory=dict)
    paths: PathNode = field(default_factory=PathNode)

    def add(self, rule: Rule) -> None:
        node = self
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, HostNode())
        node.paths.add(rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host, and among those the longest path; of two equal ones the blocking one."""
        node, found = self, None
        for label in reversed(host.split(".")):
            if (node := node.labels.get(label)) is None:
                break
            found = node.paths.find(path) or found
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for null and for text without ``://``."""
    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _longer(one: Rule | None, other: Rule | None) -> Rule | None:
    if one is None or other is None:
        return one or other
    return max(one, other, key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: id, host, path, the rule that decides (host and path, else null), verdict.

    An address that no rule fits gets the ``default``.  Repeated rows and null
    ids are kept.
    """
    if any(len(r.host) + len(r.path) > MAX_RULE_CHARS for r in rules):
        raise ValueError(f"a rule has more than {MAX_RULE_CHARS} characters")
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict"),
                          F.lit(None).cast("string").alias("rule_host"), F.lit(None).cast("string").alias("rule_path"))
    for at in range(0, len(rules), BLOCK_RULES):
        judged = _judge(judged, rules[at:at + BLOCK_RULES])
    return judged.select("page_id", "host", "path", F.concat("rule_host", "rule_path").alias("rule"),
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The pages with the longest rule among those found before and these."""
    trie = HostNode()
    for rule in rules:
        trie.add(rule)
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, path, *before in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                rule = _longer(shared.value.find(host, path), Rule(*before) if before[0] else None)
                found.append((rule.verdict, rule.host, rule.path) if rule else (None, None, None))
            columns = [pa.array(c, pa.string()) for c in zip(*found, strict=True)] or [pa.array([], pa.string())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], batch.schema.names)

    return pages.mapInArrow(find, pages.schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to the address of every stored page."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
