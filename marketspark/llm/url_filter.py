"""Classify URLs against host/path rules and a domain blocklist using only DataFrame functions.

Every rule or domain that could match a URL is a candidate key for that URL. The candidate keys of
all URLs form a known universe, so a Bloom filter cascade can test membership with no false
positives. Pages are classified without a join, so skew towards a single host adds no cost.
"""

import math
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from marketspark.llm.bloom import build_cascade
from marketspark.session import checkpoint_to_shared_dir

ALLOW, BLOCK = "allow", "block"
_DOMAIN = "domain"

# Limits the size of the Bloom filters that are collected and sent to tasks at one time.
KEYS_PER_CASCADE = 1 << 22


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`), or ''."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (from the end of the host to `?` or `#`), or ''."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Return the `host`, `path`, `rule` and `verdict` for each row of `pages` (page_id, url).

    A row of `rules` (host, path, verdict) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match wins and is returned as host plus path. Ties go to
    the longer host, then to `block`. If no rule matches, a page is blocked when its host falls
    under one of `blocked_domains` (domain), which is returned as `blocked_domain`.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Duplicate pages
    are preserved. A null rule path is treated as empty; entries without a host or verdict are
    ignored. Lists with more than `keys_per_cascade` entries are hash-sharded across several
    cascades, which are applied sequentially.
    """
    entries = checkpoint_to_shared_dir(_entries(rules, blocked_domains))
    label_count = size(split("host", r"\."))
    shape_aggs = F.max(label_count), collect_set(length("path"))
    num_keys, max_labels, path_lengths = entries.agg(count("*"), *shape_aggs).first()
    listed_keys = entries.select(
        _entry_key(struct("host", "path", "kind")).alias("key")
    )

    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    candidates = _candidate_entries(max_labels or 1, sorted(path_lengths))
    universe = parsed.select(explode(transform(candidates, _entry_key)).alias("key"))
    num_shards = math.ceil(num_keys / keys_per_cascade) or 1
    matched_df = parsed.withColumn("fits", array())
    for shard in range(num_shards):
        is_listed = _build_membership_test(listed_keys, universe, shard, num_shards)
        shard_matches = F.filter(candidates, lambda entry: is_listed(_entry_key(entry)))
        # Checkpoint between shards so that no task has to hold more than one cascade.
        matched_df = checkpoint_to_shared_dir(matched_df) if shard else matched_df
        matched_df = matched_df.withColumn("fits", concat("fits", shard_matches))

    rule = _longest_match(F.filter("fits", lambda entry: entry.kind != _DOMAIN))
    domain = _longest_match(F.filter("fits", lambda entry: entry.kind == _DOMAIN))
    blocklist_verdict = when(col("domain").isNull(), ALLOW).otherwise(BLOCK)
    return matched_df.withColumns({"best": rule, "domain": domain}).select(
        "page_id",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.kind", blocklist_verdict).alias("verdict"),
        col("domain.host").alias("blocked_domain"),
    )


def find_domains_by_keyword(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build a seed blocklist of each distinct `domain` in `pages` that contains any of `keywords`.

    Keywords must be delimited by dots or hyphens: `bets` matches free-bets.test but not
    alphabets.test.
    """
    keyword_regex = "|".join(map(re.escape, keywords))
    pattern = rf"(?s)(?:^|\.)((?:[^.]*-)?(?:{keyword_regex})(?:-[^.]*+)?\..+)"
    domain = regexp_extract(url_host("url"), pattern, 1).alias("domain")
    return pages.select(domain).filter(col("domain") != "").distinct()


def _build_membership_test(
    listed: DataFrame, universe: DataFrame, shard: int, num_shards: int
) -> Callable[[Column], Column]:
    """Build a predicate that tests whether a key from `universe` is both listed and in `shard`."""

    def in_shard(key: Column) -> Column:
        return pmod(F.hash(key), lit(num_shards)) == shard

    cascade = build_cascade(
        *(keys.filter(in_shard(col("key"))) for keys in (listed, universe))
    )
    return lambda key: in_shard(key) & cascade.holds(key)


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Union the rules and blocked domains into one (host, path, kind) DataFrame."""
    rules_df = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower("host"), coalesce("path", lit("")), "verdict"
    )
    domains_df = blocked_domains.select(_ascii_lower("domain"), lit(""), lit(_DOMAIN))
    return (
        rules_df.union(domains_df)
        .toDF("host", "path", "kind")
        .filter(col("host") != "")
    )


def _entry_key(entry: Column) -> Column:
    """Encode an entry as a string key. The separator cannot occur in a URL's host or path."""
    return concat_ws("#", entry.kind, entry.host, entry.path)


def _candidate_entries(max_labels: int, path_lengths: list[int]) -> Column:
    """Generate the entries that could match a row, limited by `max_labels` and `path_lengths`."""
    counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    dot = lit(".")
    hosts = transform(
        counts, lambda n: call_function("substring_index", "host", dot, -n)
    )
    lengths = lit(path_lengths).cast("array<int>")
    paths = array_distinct(transform(lengths, lambda n: left("path", n)))

    def entry(host: Column, path: Column, kind: str) -> Column:
        return struct(host.alias("host"), path.alias("path"), lit(kind).alias("kind"))

    def entries_for_host(host: Column) -> Column:
        rules = transform(
            paths, lambda p: array(entry(host, p, ALLOW), entry(host, p, BLOCK))
        )
        return concat(flatten(rules), array(entry(host, lit(""), _DOMAIN)))

    return flatten(transform(hosts, entries_for_host))


def _longest_match(entries: Column) -> Column:
    def sort_key(entry: Column) -> Column:
        host = length(entry.host)
        path = length(entry.path)
        return struct(
            (host + path).alias("whole"), host.alias("host"), entry.alias("entry")
        )

    return array_max(transform(entries, sort_key)).entry
