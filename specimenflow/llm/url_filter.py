"""Apply allow and block rules to URLs with a sort-merge range join.

Reversing a host's labels maps it and all its subdomains to one key range: ``example.net`` covers
every key with the prefix ``net.example.``. These ranges are either nested or disjoint. URLs and
rules are sorted together, and a sweep-line pass keeps a stack of the rules covering the current key.

Keys are range-partitioned to balance URL counts, splitting large hosts if needed. Each rule is
replicated to every partition its range overlaps. Nothing is broadcast, so both tables may be large.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    left,
    lit,
    make_valid_utf8,
    nvl,
    regexp_extract,
    reverse,
    sequence,
    split,
    translate,
    xxhash64,
)

from specimenflow.llm.corpus import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_PARTITION = 40


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. Duplicate rows are evaluated individually, and other columns are ignored.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. A null path is treated as empty, and rules with a null
    host or verdict are ignored. The longest ``rule`` (host plus path) takes precedence, with ties
    going to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict
    is ``default``.
    """
    url = make_valid_utf8(nvl("url", lit("")))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    # Salt the key so a skewed host can span partitions. The "/" separator never occurs in a host.
    salt = concat(lit("/"), F.hex(xxhash64("page_id", "url")))
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        concat(_host_key(host), salt).alias("key"),
    )
    rule_ranges = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("host"),
        nvl("path", lit("")).alias("path"),
        _host_key(col("host")).alias("key"),
        "verdict",
    )
    bounds = _compute_partition_bounds(urls)

    @arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # A range's upper bound is its key with the trailing "." replaced by "/", the next ASCII character.
    range_end = concat(left("key", F.length("key") - 1), lit("/"))
    rule_partitions = explode(
        sequence(get_partition_id("key"), get_partition_id(range_end))
    )
    merged = (
        urls.withColumn("slice", get_partition_id("key"))
        .unionByName(
            rule_ranges.withColumn("slice", rule_partitions), allowMissingColumns=True
        )
        .repartitionById(len(bounds) + 1, "slice")
        .sortWithinPartitions("key")
        .select("page_id", "host", "path", "key", "verdict")
    )
    schema = merged.withColumnRenamed("key", "rule").schema
    return merged.mapInArrow(_match_rules_in_partition, schema.toNullable()).fillna(
        {"verdict": default}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    labels = reverse(split(_ascii_lower(host), r"\."))
    return concat(array_join(labels, "."), lit("."))


def _compute_partition_bounds(urls: DataFrame) -> list[str]:
    """Sample URL keys to pick range bounds for the shuffle partitions. Bounds never affect results."""
    sample_size = get_shuffle_partitions(urls) * _SAMPLES_PER_PARTITION
    sample = urls.select("key").sample(
        min(sample_size / max(urls.count(), 1), 1.0), seed=0
    )
    return sorted(row.key for row in sample.collect())[
        _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
    ]


@dataclass
class _HostRules:
    """Rules for one host: verdicts keyed by path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self.lengths)
        return [
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        ]


def _match_rules_in_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in key order. A rule sorts before its URLs, as its key prefixes theirs."""
    active_rules: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while active_rules and not key.startswith(active_rules[-1].key):
                active_rules.pop()
            if verdict is None:
                matches = (
                    rule
                    for rules in reversed(active_rules)
                    for rule in rules.fitting(path)
                )
                best_matches.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, None))
                )
                continue
            if not active_rules or active_rules[-1].key != key:
                active_rules.append(_HostRules(key, host))
            active_rules[-1].add(path, verdict)
        result = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        for i, name in enumerate(["rule", "verdict"]):
            result = result.append_column(
                name, pa.array([m[i] for m in best_matches], pa.string())
            )
        yield result
