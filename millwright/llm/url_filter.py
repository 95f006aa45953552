"""Match URLs against allow and block rules, using only DataFrame functions.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining on a URL's tokens finds
its candidate rules, and regular expressions are evaluated only for those candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import ascii_lower, deduplicate_by_id
from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL as a fallback join key for rules with no literal token.
_ANY_TOKEN = ""


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the best ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment.
    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's; ``*`` matches any characters within the host or the path. The longest rule takes
    precedence; ties prefer block over allow, then the rule that sorts last. If no rule matches, ``rule`` is null.

    A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated. Rules without a host
    or a valid verdict are ignored, a null rule path is treated as empty, and rules are deduplicated. Pages with a null
    ID are dropped, the rest are deduplicated by ID, and other columns are ignored. Empty input returns no rows.
    """
    pages_df = deduplicate_by_id(
        pages_df.select("page_id", F.col("url").cast("string")), "page_id", "url"
    )
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = stage_table(
        pages_df.select("page_id", ascii_lower(host).alias("host"), path.alias("path")),
        "urls",
    )
    addresses_df = urls_df.select("page_id", F.concat("host", "path").alias("address"))
    tokens_df = addresses_df.withColumn(
        "token", _explode_tokens(F.col("address"), _TOKEN_PATTERN)
    )

    candidates_df = lookup_join(
        tokens_df, index_rules(rules_df, tokens_df), "token", ["page_id"]
    )
    priority = F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    best_rules_df = (
        candidates_df.filter(F.regexp_like("address", "regex"))
        .groupBy("page_id")
        .agg(F.max(priority).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict")
    return urls_df.join(best_rules_df, "page_id", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict`` and ``regex``, keyed by its least frequent ``token`` across all URLs."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # Rule paths match by prefix, which is equivalent to a trailing wildcard.
    pattern = F.concat(
        host, F.when(path == "", "").otherwise(F.concat(F.lit("/"), path, F.lit("*")))
    )
    rule_tokens_df = rules_df.filter(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        _explode_tokens(pattern, _LITERAL_TOKEN_PATTERN).alias("token"),
    )
    rule_tokens_df = stage_table(rule_tokens_df, "url-rules")
    matched_df = lookup_join(
        url_tokens_df,
        rule_tokens_df.select("token").distinct(),
        "token",
        ["page_id"],
        "left_semi",
    )
    token_counts_df = lookup_join(
        rule_tokens_df, matched_df.groupBy("token").count(), "token", ["rule"], "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index_df = token_counts_df.groupBy("rule", "verdict", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )
    return stage_table(index_df, "url-rule-index")


def _explode_tokens(text: Column, token_pattern: str) -> Column:
    return F.explode(
        F.array_union(
            F.regexp_extract_all(text, F.lit(token_pattern), 0), F.lit([_ANY_TOKEN])
        )
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))
