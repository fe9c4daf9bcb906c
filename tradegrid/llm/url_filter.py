"""Allow and block rules for URLs, matched through hash prefixes with DataFrame functions only.

A rule is a host and a path. It matches that host and its subdomains when the URL's path starts with
the rule's path. Each URL is expanded into the host suffixes and path prefixes that a rule could match, so
matching is an equi-join whose cost does not depend on the number of rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tradegrid.operators.joins import salted_join, unique_column_name

ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 4096
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 160
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NUM_SALTS = 4096


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract a URL's lowercased ``host`` and its ``path``; both are empty if it is null or lacks ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_array))


def _host_labels() -> Column:
    return split("host", r"\.")


def _add_hash_prefix(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", unhex(sha2(expression, 256)))
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    return hashed_df.withColumn("prefix", prefix)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    return rules.where(is_valid).select(
        "verdict", _ascii_lower(col("host")).alias("host"), path.alias("path")
    )


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules and group them by hash prefix, as structs that sort by precedence."""
    deduped_df = rules.groupBy(concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict")
    )
    candidate = struct(length("rule").alias("length"), "verdict", "rule", "digest")
    hashed_df = _add_hash_prefix(deduped_df, col("rule"), prefix_bytes)
    return hashed_df.groupBy("prefix").agg(collect_list(candidate).alias("candidates"))


def _expand_url_expressions(
    urls: DataFrame, depths: list[int], lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Return one row per URL, host suffix (label count in ``depths``) and path prefix (length in ``lengths``)."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(
                lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
            )
        )

    suffixes_df = urls.withColumn(
        "depth", explode_sizes(depths, F.size(_host_labels()))
    )
    expanded_df = suffixes_df.withColumn(
        "length", explode_sizes(lengths, length("path"))
    )
    suffix = array_join(F.slice(_host_labels(), -col("depth"), col("depth")), ".")
    return _add_hash_prefix(
        expanded_df, concat(suffix, left("path", "length")), prefix_bytes
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages`` (``page_id``, ``url``).

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. The longest matching rule takes precedence;
    ties go to block over allow, then to the rule that sorts last. If no rule matches, as for a null or
    malformed URL, the rule is null and the verdict is ``default``. Duplicate pages are preserved, and
    either table may be empty. A rule with a null path covers its whole host. Invalid rules (no host, a
    path without a leading slash, or an unknown verdict) are ignored. Very long URLs are not truncated;
    their expansion is bounded by the host depths and path lengths present in the rules.

    ``prefix_bytes`` (1 to 7) is the width of the join key and never changes the result.
    """
    rules = _filter_valid_rules(rules)
    rule_bytes = octet_length(concat("host", "path"))
    depths, lengths, max_rule_bytes, estimated_bytes = rules.agg(
        collect_set(when(rule_bytes <= MAX_RULE_LENGTH, F.size(_host_labels()))),
        collect_set(when(rule_bytes <= MAX_RULE_LENGTH, length("path"))),
        coalesce(F.max(rule_bytes), lit(0)),
        coalesce(F.sum(rule_bytes + _BYTES_PER_RULE), lit(0)),
    ).first()
    if max_rule_bytes > MAX_RULE_LENGTH:
        raise ValueError(
            f"a rule has {max_rule_bytes} bytes; the limit is {MAX_RULE_LENGTH}"
        )

    # Salt the join key so that duplicates of one URL do not skew a single task.
    salt = unique_column_name("page_salt", pages)
    best_match = unique_column_name("winner", pages)
    parsed_df = pages.withColumns(
        {
            **parse_url_parts(col("url")),
            salt: pmod(xxhash64("page_id"), lit(_NUM_SALTS)),
        }
    )
    url_key = ["host", "path", salt]
    expressions_df = _expand_url_expressions(
        parsed_df.select(*url_key), depths, lengths, prefix_bytes
    )
    rules_by_prefix = _group_rules_by_prefix(rules, prefix_bytes)
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        candidates_df = expressions_df.join(broadcast(rules_by_prefix), "prefix")
    else:
        candidates_df = salted_join(
            expressions_df, rules_by_prefix, ["prefix"], struct(*url_key), "inner"
        )

    digest_match = explode(
        F.filter("candidates", lambda rule: rule["digest"] == col("digest"))
    )
    matches_df = (
        candidates_df.select(*url_key, digest_match.alias(best_match))
        .groupBy(*url_key)
        .agg(F.max(best_match).alias(best_match))
    )
    result_cols = {
        "rule": col(best_match)["rule"],
        "verdict": coalesce(col(best_match)["verdict"], lit(default)),
    }
    return (
        parsed_df.join(matches_df, url_key, "left")
        .withColumns(result_cols)
        .drop(salt, best_match)
    )
