"""URL filtering: apply explicit rules first, then fall back to the host's reputation in the link graph.

Trust is personalised PageRank from trusted hosts (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust
propagates from blocked hosts along reversed links, so that hosts are penalised for linking to a bad host
(Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.llm.skew import find_hot_keys, skew_join
from crosswake.sources.scratch import materialize, materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the host blocking threshold.

    Each seed starts with a mass of 1, and each host propagates its incoming mass scaled by ``damping``. A host is
    blocked if its distrust is at least ``min_distrust`` and exceeds its trust. Regardless of the number of seeds,
    each score is underestimated by at most ``tolerance * min_distrust``, or by ``tolerance`` if ``min_distrust``
    is not positive.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("need 0 <= damping < 1 and a positive tolerance")

    def matters(self, mass: float) -> bool:
        """Return whether the residual ``mass`` could exceed the error tolerance if it all accumulated at one host."""
        max_error = mass * self.damping / (1 - self.damping)
        return max_error > self.tolerance * (
            self.min_distrust if self.min_distrust > 0 else 1.0
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty if missing."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def extract_linked_hosts(html: Column | str) -> Column:
    """Extract the distinct hosts from a page's anchor tags. Relative links stay on the same host and are ignored."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(html, F.lit(_LINKED_HOST), 1), _ascii_lower)
    )


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``host_verdict`` for every ``host`` reached by propagation from the seeds.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; ``seeds`` has ``host`` and ``verdict``. Trust and
    distrust share the same skew joins, which never shuffle the edges of hot keys, but converge independently.
    """

    def orient_edges(verdict: str, src_col: str, dst_col: str) -> DataFrame:
        return edges.select(F.lit(verdict), src_col, dst_col, "weight").toDF(
            "verdict", "host", "neighbour", "weight"
        )

    graph = orient_edges(ALLOW, "source", "target").unionByName(
        orient_edges(BLOCK, "target", "source")
    )
    graph = materialize(
        graph.filter((F.col("host") != F.col("neighbour")) & (F.col("weight") > 0))
    )
    out_weights = graph.groupBy("verdict", "host").agg(
        F.sum("weight").alias("total"), F.count("*").alias("group_size")
    )
    out_weights = materialize(out_weights)
    hot_keys = materialize(find_hot_keys(out_weights, "verdict", "host"))

    def get_unconverged_verdicts(frontier: DataFrame) -> list[str]:
        residuals = (
            frontier.join(out_weights, ["verdict", "host"], "left_semi")
            .groupBy("verdict")
            .agg(F.sum("mass"))
        )
        return [
            verdict for verdict, mass in residuals.collect() if config.matters(mass)
        ]

    frontier = materialize(
        seeds.select("verdict", "host")
        .dropna()
        .distinct()
        .withColumn("mass", F.lit(1.0))
    )
    frontiers = [frontier]
    while unconverged := get_unconverged_verdicts(frontier):
        propagated_mass = (
            F.sum(F.col("mass") * F.col("weight") / F.col("total")) * config.damping
        )
        contribs = skew_join(
            graph,
            frontier.filter(F.col("verdict").isin(unconverged)).join(
                out_weights, ["verdict", "host"]
            ),
            hot_keys,
        )
        frontier = materialize(
            contribs.groupBy("verdict", F.col("neighbour").alias("host")).agg(
                propagated_mass.alias("mass")
            )
        )
        frontiers.append(frontier)

    trust, distrust = (
        F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0))
        for verdict in (ALLOW, BLOCK)
    )
    host_verdict = F.when(
        (distrust >= config.min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(
            trust.alias("trust"),
            distrust.alias("distrust"),
            host_verdict.alias("host_verdict"),
        )
    )


def _derive_host_verdicts(urls: DataFrame) -> DataFrame:
    """Return each host's majority rule ``verdict``, dropping hosts where none covers more than half the pages."""
    majority_verdicts = [
        F.when(2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    return (
        urls.groupBy("host")
        .agg(F.coalesce(*majority_verdicts).alias("verdict"))
        .dropna()
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, plus the host's ``trust`` and ``distrust``.

    A matching rule takes precedence over host reputation. An edge's weight is the number of pages linking from one
    host to the other. If ``seeds`` is omitted, it defaults to the hosts where rules allow, or block, most pages.

    Each input row produces one output row, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path, is excluded from the graph and is allowed, like any host without a reputation score. Null ``html``
    has no links. Other columns are ignored.
    """
    host, path = url_host("url"), url_path("url")
    urls = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        extract_linked_hosts("html").alias("targets"),
    )
    urls = urls.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
    urls = materialize_as_parquet(urls, "addresses")

    urls_with_host = urls.filter(F.col("host") != "")
    links = urls_with_host.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )
    edges = links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    reputation = compute_host_reputation(
        edges, _derive_host_verdicts(urls_with_host) if seeds is None else seeds, config
    )

    hosts = (
        urls.groupBy("host")
        .agg(F.count("*").alias("group_size"))
        .join(reputation, "host", "left")
    )
    hosts = materialize(
        hosts.fillna({"trust": 0.0, "distrust": 0.0, "host_verdict": ALLOW})
    )
    return skew_join(urls, hosts, find_hot_keys(hosts, "host")).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", "host_verdict").alias("verdict"),
        "trust",
        "distrust",
    )
