"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by its rarest literal token. Joining a URL's tokens to this inverted index
yields a few candidate rules, and only their regular expressions are evaluated.

Patterns use ad-block filter syntax and apply to the host, path and query: ``*`` matches any text,
``^`` matches a separator or the end, a leading ``||`` anchors to the start of the host or one of
its labels, and a trailing ``|`` anchors to the end.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    translate,
    when,
)

from dwellscope.llm.core.corpus import deduplicate_by_id
from dwellscope.operators.joins import join_lookup
from dwellscope.workspace import releasing_scratch, write_and_reload

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "struct<name string, pattern string, verdict string, priority int, match_case boolean>"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# An alphanumeric run is a whole token only if the pattern has a non-wildcard delimiter on both sides.
_WHOLE_TOKEN_PATTERN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL's tokens as the fallback join key for rules with no whole token.
_WILDCARD_TOKEN = ""


class UrlRule(NamedTuple):
    """A URL filter rule. Among matches, the highest ``priority`` wins, then the longest pattern."""

    name: str
    pattern: str
    verdict: str
    priority: int = 0
    match_case: bool = False


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Build a rule for a path prefix on a host and its subdomains, with higher than default priority."""
    if not path.startswith("/") or set(host + path) & set("*^|"):
        raise ValueError(
            "The path must start with a slash, and hold no pattern characters."
        )
    return UrlRule(
        host + path, f"||{host.lower()}{path}", verdict, priority=1, match_case=True
    )


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a small rule list. Load large lists from files with the same schema."""
    rows = [struct(*map(lit, rule)).cast(_RULE_SCHEMA) for rule in rules]
    return spark.range(1, numPartitions=1).select(
        inline(array(*rows).cast(f"array<{_RULE_SCHEMA}>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the ``host``, ``path`` and ``verdict`` for the ``url`` of each ``page_id``.

    ``rule`` and ``priority`` come from the winning rule, or are null if ``default`` applies.
    Allow rules win ties. A URL that is null or has no ``://`` gets an empty host and path.
    Pages with a null ID are dropped, and the rest are deduplicated by ID, keeping the greatest
    URL. Rules with a null pattern or verdict are ignored, and other columns are never read.
    """
    urls = _parse_urls(
        deduplicate_by_id(pages.select("page_id", "url"), "page_id", by="url")
    )
    url_tokens = urls.withColumn("token", explode(_tokenize(col("subject"))))
    rule_index = index_rules(rules, url_tokens.select("page_id", "token"))
    candidates = join_lookup(url_tokens, rule_index, ["token"], spread_by=["page_id"])

    evaluated = candidates.withColumn(
        "match", when(rlike("subject", "regex"), col("strength"))
    )
    best_matches = (
        evaluated.where(col("match").isNotNull() | (col("token") == _WILDCARD_TOKEN))
        .groupBy("page_id", "host", "path")
        .agg(F.max("match").alias("best"))
    )
    return best_matches.select(
        "page_id",
        "host",
        "path",
        col("best.name").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        "best.priority",
    )


@releasing_scratch
def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule's ``regex`` and ``strength`` by its least frequent ``token`` across the URLs."""
    precedence = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length("pattern").alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        "name",
        "verdict",
    )
    literal_tokens = regexp_extract_all(
        _ascii_lower(col("pattern")), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens = write_and_reload(
        rules.dropna(subset=["pattern", "verdict"]).select(
            _pattern_to_regex(col("pattern"), col("match_case")).alias("regex"),
            precedence.alias("strength"),
            explode_outer(literal_tokens).alias("token"),
        )
    )
    distinct_tokens = write_and_reload(rule_tokens.select("token").distinct())
    matched_tokens = join_lookup(
        url_tokens, distinct_tokens, ["token"], "left_semi", spread_by=["page_id"]
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return write_and_reload(
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("regex", "strength")
        .agg(coalesce(min_by("token", sort_key), lit(_WILDCARD_TOKEN)).alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed.select(
        "page_id", "host", "path", concat("host", "path", query).alias("subject")
    )


def _tokenize(text: Column) -> Column:
    return array_union(
        split(_ascii_lower(text), "[^a-z0-9]+"), array(lit(_WILDCARD_TOKEN))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    """Convert an ad-block filter pattern to a regular expression."""
    unanchored = regexp_replace(regexp_replace(pattern, r"^\|\||\|\z", ""), r"\*+", "*")
    escaped = regexp_replace(unanchored, r"[\\.+?$|()\[\]{}]", r"\\$0")
    body = replace(escaped, lit("^"), lit(r"(?:[^\w.%-]|\z)"))
    return concat_ws(
        "",
        when(match_case, "(?s)").otherwise("(?si)"),
        when(pattern.startswith("||"), r"^(?:[^/?]*\.)?"),
        replace(body, lit("*"), lit(".*")),
        when(pattern.endswith("|"), r"\z"),
    )
