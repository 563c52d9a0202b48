"""Allow or block pages using URL rules and host reputation derived from the link graph."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from acreline.llm.corpus import ascii_lower
from acreline.llm.link_rank import (
    DAMPING,
    TOLERANCE,
    compute_exposure,
    compute_trust_scores,
)
from acreline.operators.joins import flag_matches, lookup_join
from acreline.sources.workspace import materialized, release_materialized

ALLOW, BLOCK = "allow", "block"

# Maximum length of a DNS name.
_MAX_NAME_CHARS = 253
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches anchors with an absolute or scheme-relative URL, excluding nofollow, sponsored and ugc links.
_LINK_PATTERN = (
    r"""(?i)<a(?![^<>]*\srel\s*=\s*["']?[^<>"'=]*\b(?:nofollow|sponsored|ugc)\b)"""
    r"""(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {self.verdict}")


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules and the host reputation settings used when no rule matches."""

    rules: Sequence[UrlRule] = ()
    # A host with one of these words in its name is a blocked seed.
    spam_words: Sequence[str] = (
        "bets",
        "betting",
        "casino",
        "pills",
        "poker",
        "porn",
        "viagra",
        "xxx",
    )
    # Block a host if distrust is at least this share of trust + distrust, unless the spam signal is weak: its
    # distrust is below ``min_distrust`` times the mean, and less than ``min_exposure`` of its links lead to blocked
    # seeds. A large link farm dilutes its seed's distrust across its hosts, but does not dilute their exposure.
    distrust_share: float = 0.9
    min_distrust: float = 1.0
    min_exposure: float = 0.5
    # Weight of the bidirectional edge between a host and its parent domain, measured in linking pages.
    # No edge is added for domains shared by unrelated owners.
    domain_weight: float = 1.0
    shared_domains: Sequence[str] = (
        "ac.uk",
        "blogspot.com",
        "co.jp",
        "co.uk",
        "com.au",
        "com.br",
        "github.io",
    )
    damping: float = DAMPING
    tolerance: float = TOLERANCE


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages_df: DataFrame,
    policy: UrlPolicy,
    extra_seeds_df: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ID, ``host, path, rule, verdict``, and its host's ``trust`` and ``distrust`` scores.

    The longest matching rule applies. Ties prefer the longer host, then the block rule. The rules also seed the
    link graph: a host's trust and distrust seed weights are the fractions of its pages allowed and blocked by rules.
    An uncrawled link target is blocked if its root path would be. ``extra_seeds_df`` adds ``host, trust, distrust``
    weights from lists of any size. Pages with no matching rule fall back to their host's verdict, ignoring userinfo
    and port. Scores are normalized to a mean of 1 across hosts.

    URLs that are null or lack ``://`` have an empty host and path, are excluded from the graph and are allowed.
    Null HTML has no links. Pages and hosts are never truncated. Rows with null or duplicate IDs are preserved and
    each count as a page. Other columns are ignored, and empty input yields empty output.
    """
    url = F.col(url_col)
    linked_hosts = array_distinct(
        transform(regexp_extract_all(html_col, lit(_LINK_PATTERN)), _normalize_host)
    )
    parts_df = pages_df.select(id_col, url_host(url), url_path(url), linked_hosts).toDF(
        "id", "host", "path", "linked"
    )
    parsed_df = materialized(
        parts_df.withColumns(
            {
                "site": _normalize_host(F.col("host")),
                "fitting": _match_longest_rule(policy.rules),
            }
        )
    )

    seeds_df = _build_seed_scores(parsed_df, policy)
    if extra_seeds_df is not None:
        seeds_df = seeds_df.unionByName(
            extra_seeds_df.select(
                _normalize_host(F.col("host")).alias("host"), "trust", "distrust"
            )
        )
    reputations_df = compute_host_reputations(
        build_host_edges(parsed_df, policy),
        seeds_df.withColumn("host", _site_node_key("host")),
        policy,
    )
    keyed_df = parsed_df.withColumn("node", _site_node_key("site"))
    scored_df = lookup_join(
        keyed_df, reputations_df.withColumnRenamed("host", "node"), "node", "left"
    )
    scored_df = scored_df.fillna(0.0, ["trust", "distrust"])
    verdict = coalesce(
        "fitting.verdict", when(F.col("blocked"), BLOCK), lit(ALLOW)
    ).alias("verdict")
    return scored_df.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "fitting.rule",
        verdict,
        "trust",
        "distrust",
    )


def build_host_edges(parsed_df: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Build ``source, target, weight`` edges for cross-host links and parent domains from ``(site, linked)`` rows."""
    links_df = parsed_df.select("site", explode("linked"), lit(1.0)).toDF(
        "source", "target", "weight"
    )
    # Strip the first label to get the parent domain, provided at least two remain and the host is not an IP address.
    domain = regexp_extract("site", r"^[^.]+\.([^.].*\.[^.\d][^.]*)$", 1)
    hosts_df = (
        parsed_df.select("site")
        .distinct()
        .withColumns({"domain": domain, "weight": lit(policy.domain_weight)})
    )
    hosts_df = hosts_df.filter(~F.col("domain").isin(*policy.shared_domains))
    edges_df = links_df.union(hosts_df.select("site", "domain", "weight")).union(
        hosts_df.select("domain", "site", "weight")
    )
    return edges_df.withColumns(
        {col: _site_node_key(col) for col in ("source", "target")}
    ).filter("source != target")


def compute_host_reputations(
    edges_df: DataFrame, seeds_df: DataFrame, policy: UrlPolicy
) -> DataFrame:
    """Return a materialized ``host, trust, distrust, blocked`` table for hosts reachable from the seeds.

    Seeds with a distrust weight of at least 1 stay blocked regardless of inbound links.
    """
    seeds_df = materialized(seeds_df.dropna(subset="host"))
    scores_df = compute_trust_scores(
        edges_df, seeds_df, policy.damping, policy.tolerance
    )
    host_count = scores_df.count()
    trust = F.col("trust")
    distrust = F.col("distrust")
    scaled_df = scores_df.select(
        "host",
        (trust * host_count).alias("trust"),
        (distrust * host_count).alias("distrust"),
    )
    blocklist_df = seeds_df.filter("distrust >= 1").select("host").distinct()
    is_distrusted = distrust >= policy.distrust_share * (trust + distrust)
    is_blocked = F.col("blocked") | (is_distrusted & (distrust >= policy.min_distrust))
    classified_df = materialized(
        flag_matches(scaled_df, blocklist_df, "host", "blocked").withColumn(
            "blocked", is_blocked
        )
    )

    if classified_df.filter(is_distrusted & ~F.col("blocked")).isEmpty():
        return classified_df
    candidates_df = classified_df.filter(is_distrusted).join(
        blocklist_df, "host", "left_anti"
    )
    exposures_df = compute_exposure(
        edges_df, candidates_df, blocklist_df, policy.damping, policy.tolerance
    )
    flagged_df = flag_matches(
        classified_df,
        exposures_df.filter(F.col("exposure") >= policy.min_exposure),
        "host",
        "exposed",
    )
    reputations_df = materialized(
        flagged_df.withColumn("blocked", F.col("blocked") | F.col("exposed")).drop(
            "exposed"
        )
    )
    release_materialized(classified_df)
    return reputations_df


def _normalize_host(host: Column) -> Column:
    """Lowercase the host and strip its userinfo, port and trailing dot, none of which affect site identity."""
    return regexp_replace(
        ascii_lower(substring_index(host, "@", -1)), r"\.?(?::[0-9]*+)?\z", ""
    )


def _site_node_key(site_col: str) -> Column:
    """Return the site's graph node key, or null if empty. Oversized names are hashed to limit row size."""
    return when(length(site_col) > _MAX_NAME_CHARS, sha2(site_col, 256)).when(
        F.col(site_col) != "", F.col(site_col)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    match_exprs = [
        when(
            dotted_host.endswith(ascii_lower(lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_seed_scores(parsed_df: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return ``host, trust, distrust`` seed weights for every crawled or linked site."""
    targets_df = parsed_df.select(
        explode("linked").alias("host"), lit("/").alias("path")
    )
    verdicts_df = parsed_df.select(
        F.col("site").alias("host"), "fitting.verdict", lit(True).alias("crawled")
    ).union(
        targets_df.select(
            "host", _match_longest_rule(policy.rules)["verdict"], lit(False)
        )
    )
    is_allowed, is_blocked = (
        F.col("verdict").eqNullSafe(verdict).cast("int") for verdict in (ALLOW, BLOCK)
    )
    hosts_df = verdicts_df.groupBy("host").agg(
        avg(when(F.col("crawled"), is_allowed)).alias("allowed"),
        coalesce(avg(when(F.col("crawled"), is_blocked)), F.max(is_blocked)).alias(
            "blocked"
        ),
    )
    is_spam = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(policy.spam_words)).cast("array<string>")
    )
    return hosts_df.select(
        "host",
        when(is_spam, 0.0).otherwise(F.col("allowed")).alias("trust"),
        when(is_spam, 1.0).otherwise(F.col("blocked")).alias("distrust"),
    )
