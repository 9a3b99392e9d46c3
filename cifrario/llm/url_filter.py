"""Allow or block URLs by host and path rules, with a sort-merge range join.

With its labels reversed, a host starts with every domain that it lies under, just as a path starts
with every prefix that fits it. In sorted order, all keys with a given prefix form an interval, and
two such intervals are either disjoint or nested. So one sweep over rules and URLs, which pushes a
rule where its interval opens and pops it where it closes, has exactly the fitting rules on its
stack at each URL. One sweep finds the domains and a second one the paths under them.

Neither side is broadcast, so there may be any number of rules. Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    last,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    split,
    stack,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from cifrario.operators.ranges import lookup_range_id, sample_range_boundaries
from cifrario.runtime import stage

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# UTF-8 never uses these bytes, so they sort after any text and are never part of a prefix.
_END_OF_HOST = b"\xfd"
_END_OF_KEY = b"\xfe"
_END_OF_INTERVAL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Judge `pages` (page_id, url) by `rules` (host, path, verdict).

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path goes
    on up to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest rule wins, and of two
    equally long ones that with the longer host.

    Returns page_id, host, path, rule (host and path, or null) and verdict (`default` without a
    rule). Rows equal in page_id, host and path give one row; a null id is an id like any other. A
    rule without host or verdict is ignored, a null path is empty, and a rule that is listed with
    both verdicts blocks. A very long URL is judged in full, and an empty table gives no rows.
    """
    rules = stage(_normalize_rules(rules))
    url = make_valid_utf8(coalesce("url", lit("")))
    urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    domains = rules.select("host").distinct()
    under_domains = _match_prefixes(
        urls.withColumn("key", _reversed_host_key("host")),
        domains.select(
            _reversed_host_key("host").alias("prefix"), col("host").alias("entry")
        ),
    )
    # A URL under no domain goes along with a null one, whose key lies in no interval.
    by_domain = stage(
        under_domains.select(*urls.columns, explode_outer("stack").alias("domain"))
    )
    precedence = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    fitting = _match_prefixes(
        by_domain.withColumn("key", _path_key("domain", "path")),
        rules.select(
            _path_key("host", "path").alias("prefix"), precedence.alias("entry")
        ),
    )
    best = fitting.groupBy(*urls.columns).agg(F.max(array_max("stack")).alias("best"))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best.select(*urls.columns, "best.rule", verdict)


def _match_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Give `points` a `stack`: the `entry` of each distinct `prefix` that their `key` starts with.

    The sorted order is cut into ranges that are swept independently. A hash behind each key lets
    a cut fall between equal keys, and an interval opens and closes in every range that it touches.
    """
    tie_breaker = unhex(F.hex(xxhash64(*points.columns)))
    placed = points.withColumn("at", concat("key", lit(_END_OF_KEY), tie_breaker))
    starts = sample_range_boundaries(
        placed.select("at").union(intervals.select("prefix")), "at"
    )

    end = concat("prefix", lit(_END_OF_INTERVAL))
    touched = sequence(lookup_range_id("prefix", starts), lookup_range_id(end, starts))
    ends = stack(lit(2), "prefix", lit(1), end, lit(-1)).alias("at", "step")
    events = intervals.withColumn("range", explode(touched)).select(
        "range", "entry", ends
    )
    so_far = (
        Window.partitionBy("range")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(so_far).cast("int")
    [deepest] = events.select(depth.alias("depth")).agg(F.max("depth")).first()

    # Slot d of the stack holds the entry that was last pushed at depth d.
    slots = [
        last(when((col("step") == 1) & (col("depth") == slot), col("entry")), True)
        for slot in range(1, (deepest or 1) + 1)
    ]
    visits = placed.withColumns(
        {"range": lookup_range_id("at", starts), "step": lit(0)}
    )
    return (
        visits.unionByName(events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn(
            "stack", F.slice(array([slot.over(so_far) for slot in slots]), 1, "depth")
        )
        .filter("step = 0")
        .select(*points.columns, "stack")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    keys = _ascii_lower("host").alias("host"), coalesce("path", lit("")).alias("path")
    usable = rules.filter("host <> '' AND verdict IS NOT NULL")
    return usable.groupBy(*keys).agg(F.max("verdict").alias("verdict"))


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: str) -> Column:
    """`www.example.net` as `net.example.www.`; the last dot tells `net.` from `network.`."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(host: str, path: str) -> Column:
    domain = coalesce(host, lit("")).cast("binary")
    return concat(domain, lit(_END_OF_HOST), col(path).cast("binary"))
