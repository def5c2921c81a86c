"""Allow and block rules for URLs, applied by a sort-merge range join.

A host's key is its labels in reverse, each followed by a dot: ``org.example.blog.``. A host and all its
subdomains then form one key interval, and any two intervals are either nested or disjoint. URLs and rules are
range-partitioned on the same bounds and sorted, and one sweep per partition keeps a stack of the hosts whose
intervals are open. The rules are never broadcast; a task holds only those of one host and its parent domains.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.llm.columns import ascii_lower, row_struct
from graftwatch.llm.sampling import bounded_sample
from graftwatch.llm.words import Batches
from graftwatch.operators.rows import union_all
from graftwatch.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 64
_MIN_SALT = -(1 << 63)
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each row, based on its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match (host plus path) takes precedence. Ties go to the longer host,
    then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. A null URL,
    or one without ``://``, has an empty host and path. A null rule path is treated as empty; rules with a null host
    or an unknown verdict are ignored. Duplicate rows are kept, and existing columns with the same names as the added
    ones are replaced. All columns are shuffled, so select only the required ones first.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    urls = pages.select(
        row_struct(),
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        _reversed_host_key(host, ".").alias("key"),
    ).withColumn("salt", F.xxhash64(F.col("row").cast("string")))
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    bounds = _compute_range_bounds(urls, get_shuffle_partitions(pages.sparkSession))

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_right(bounds, salted_key)
                for salted_key in zip(keys.to_pylist(), salts.to_pylist())
            ],
            pa.int32(),
        )

    # "/" sorts immediately after ".", so it gives the interval's exclusive upper bound.
    first_range, last_range = (
        get_range_id(_reversed_host_key(F.col("host"), suffix), F.lit(_MIN_SALT))
        for suffix in "./"
    )
    rule_intervals = valid_rules.distinct().withColumns(
        {
            "key": _reversed_host_key(F.col("host"), "."),
            "range": F.sequence(first_range, last_range),
        }
    )
    urls_and_rules = [
        urls.withColumn("range", get_range_id("key", "salt")).drop("salt"),
        rule_intervals.withColumn("range", F.explode("range")),
    ]
    merged = (
        union_all(urls_and_rules)
        .repartitionById(len(bounds) + 1, "range")
        .drop("range")
    )
    sorted_rows = merged.sortWithinPartitions("key", F.asc_nulls_last("verdict"))
    evaluated = sorted_rows.mapInArrow(
        _sweep,
        merged.withColumnRenamed("key", "rule").select("row", *_ADDED_COLUMNS).schema,
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return evaluated.select(*passthrough_columns, *_ADDED_COLUMNS).fillna(
        {"verdict": default}
    )


def _reversed_host_key(host: Column, suffix: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(suffix))


def _compute_range_bounds(urls: DataFrame, n_ranges: int) -> list[tuple[str, int]]:
    """Return bounds that split the URLs into roughly equal ranges. Salting lets a skewed host span several ranges."""
    sample = sorted(
        map(
            tuple,
            bounded_sample(
                urls.select("key", "salt"), n_ranges * _SAMPLES_PER_RANGE
            ).collect(),
        )
    )
    return (
        sorted({sample[i * len(sample) // n_ranges] for i in range(1, n_ranges)})
        if sample
        else []
    )


@dataclass
class _ActiveHostRules:
    """Rules for a host whose interval contains the sweep's current key."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def _sweep(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in key order. Within a key, expects allow rules, then block rules, then URLs (null verdict)."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                rule, rule_verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(rule_verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null())
        result_columns = [
            pa.array(column, batch["verdict"].type) for column in (rules, verdicts)
        ]
        yield pa.record_batch(
            [urls["row"], urls["host"], urls["path"], *result_columns],
            ["row", *_ADDED_COLUMNS],
        )
