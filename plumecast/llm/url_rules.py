"""Classify URLs against allow and block rules, using only built-in functions.

Each URL is expanded into a few candidate rule keys: a suffix of its host followed by a prefix of its path. A Bloom
filter cascade built over all candidate keys in the corpus identifies exactly which ones are rules, so pages are
classified map-side, with no join or shuffle, regardless of host skew.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    nvl,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from plumecast.llm.bloom_cascade import BloomCascade
from plumecast.llm.frames import stored

# The cascade is shipped with each task, at 3-4 bytes per rule. Larger rule sets use a join, with the same result.
MAX_CASCADE_RULES = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    return _lower_ascii(regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the rule with more host labels, then to ``block``
    over ``allow``. An unmatched URL gets a null ``rule`` and the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages and null ids are preserved.
    Duplicate rules count once, a rule with a null path matches every path, and one without a host or verdict is
    ignored. Either table may be empty. Other columns are ignored.
    """
    rule_keys = stored(_build_rule_keys(rules))
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    keyed_pages = parsed.withColumn("keys", _build_candidate_keys(rule_keys))
    classified = (
        _match_with_bloom_cascade(keyed_pages, rule_keys)
        if rule_keys.count() <= MAX_CASCADE_RULES
        else _match_with_join(keyed_pages, rule_keys)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        nvl("best.verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_match_key(labels: Column, rule: Column, verdict: Column) -> Column:
    """Build a struct key that sorts by rule precedence, so the maximum matching key is the rule to apply."""
    fields = {
        "length": length(rule),
        "labels": labels,
        "verdict": verdict,
        "rule": rule,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = nvl("path", lit(""))
    key = _build_match_key(size(split(host, r"\.")), concat(host, path), col("verdict"))
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    return valid_rules.select(key.alias("key"), length(path).alias("path_length"))


def _build_candidate_keys(rule_keys: DataFrame) -> Column:
    """Build a URL's candidate keys, one per distinct rule shape (host label count, verdict and path length).

    Label counts and path lengths are small, so the number of shapes stays low.
    """
    shape = struct("key.labels", "key.verdict", "path_length")
    shapes_json = rule_keys.agg(to_json(sort_array(collect_set(shape)))).first()[0]
    shapes = from_json(
        lit(shapes_json), "array<struct<labels int, verdict string, path_length int>>"
    )

    def build_key(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return _build_match_key(
            shape["labels"],
            concat(suffix, left("path", shape["path_length"])),
            shape["verdict"],
        )

    return transform(
        F.filter(shapes, lambda shape: shape["path_length"] <= length("path")),
        build_key,
    )


def _match_with_bloom_cascade(
    keyed_pages: DataFrame, rule_keys: DataFrame
) -> DataFrame:
    cascade = BloomCascade.build(
        rule_keys, keyed_pages.select(explode("keys").alias("key"))
    )
    return keyed_pages.withColumn("best", array_max(F.filter("keys", cascade.contains)))


def _match_with_join(keyed_pages: DataFrame, rule_keys: DataFrame) -> DataFrame:
    matches = keyed_pages.select("host", "path", explode("keys").alias("key")).join(
        rule_keys, "key", "left_semi"
    )
    return keyed_pages.join(
        matches.groupBy("host", "path").agg(F.max("key").alias("best")),
        ["host", "path"],
        "left",
    )
