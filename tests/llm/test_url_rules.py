"""Tests for the Bloom filter cascade and the URL rules built on it. All hosts are fictional."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from plumecast.llm import url_rules
from plumecast.llm.bloom_cascade import BloomCascade
from plumecast.llm.definitions import URL_VERDICTS
from plumecast.llm.queries import URL_RULES, url_verdicts
from plumecast.llm.url_rules import apply_url_rules
from plumecast.session import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    get_physical_plan,
    uses_python_udf,
    with_conflicting_columns,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

EXPECTED_URL_VERDICTS = {
    "https://WWW.Example.ORG/es/A?b#c": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://.É.com/fr/\n://x": (".É.com", "/fr/\n://x", "com/fr/", "allow"),
    "http://telecom/de/": ("telecom", "/de/", None, "allow"),
    f"x://{'a.' * 50_000}com/de/{'b' * 100_000}": (
        f"{'a.' * 50_000}com",
        f"/de/{'b' * 100_000}",
        "com/de/",
        "block",
    ),
    "file:///de/": ("", "/de/", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        col("id").cast("string").alias("key"), expr("id % 20 = 0 AS wanted")
    )
    cascade = BloomCascade.build(universe_df.filter("wanted"), universe_df)
    assert (
        len(cascade.levels) >= 4
        and sum(len(level.words) for level in cascade.levels) * 8 < 4 * 3000
    )
    assert (
        universe_df.filter(
            cascade.levels[0].might_contain(col("key")) != col("wanted")
        ).count()
        > 1000
    )
    assert universe_df.filter(cascade.contains(col("key")) != col("wanted")).isEmpty()


@pytest.mark.parametrize("max_rules", [5, 4])
def test_edge_case_urls_with_cascade_and_join_strategies(spark, monkeypatch, max_rules):
    monkeypatch.setattr(url_rules, "MAX_CASCADE_RULES", max_rules)
    rows = [*enumerate(EXPECTED_URL_VERDICTS), *[(None, "http://com/de/")] * 2]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(create_local_df(spark, rows, PAGES)),
        create_local_df(spark, URL_RULES, RULES),
    )
    assert Counter(verdicts_df.collect()) == Counter(
        (page_id, *EXPECTED_URL_VERDICTS[url]) for page_id, url in rows
    )
    assert ("Join" in get_physical_plan(verdicts_df)) == (max_rules < len(URL_RULES))


def test_random_rules_match_brute_force_reference(spark):
    rng = random.Random(0)

    def make_host_and_path(max_labels, path_length):
        return ".".join(
            rng.choices("abcde", k=rng.randint(1, max_labels))
        ), "/" + "".join(rng.choices("xy/", k=path_length))

    rules = [
        (*make_host_and_path(3, rng.randint(1, 4)), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    url_parts = [make_host_and_path(4, rng.randint(0, 6)) for _ in range(3000)]

    def find_longest_match(host, path):
        host_rules = [(h, p, v) for h, p, v in rules if f".{host}".endswith(f".{h}")]
        matches = [
            (len(h + p), h.count("."), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "block")

    pages_df = create_local_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    verdicts_df = apply_url_rules(
        pages_df, create_local_df(spark, rules, RULES), default="block"
    ).orderBy("page_id")
    assert verdicts_df.select("rule", "verdict").collect() == [
        find_longest_match(*parts) for parts in url_parts
    ]


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages_df = create_local_df(spark, [(1, "http://a.b"), (2, "http://c/")], PAGES)
    rules_df = create_local_df(
        spark,
        [("B", None, "block")] * 2 + [(None, "/", "block"), ("c", "/", None)],
        RULES,
    )
    verdicts_df = apply_url_rules(pages_df, rules_df).select(
        "page_id", "rule", "verdict"
    )
    assert sorted(verdicts_df.collect()) == [(1, "b", "block"), (2, None, "allow")]
    assert (
        apply_url_rules(pages_df, rules_df.limit(0)).filter("rule IS NULL").count() == 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()


def test_sample_verdicts_match_sql_without_udf_or_shuffle(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, run_sql(sample_dir, URL_VERDICTS))
    assert (
        not uses_python_udf(verdicts_df)
        and "Exchange" not in get_physical_plan(verdicts_df)
        and "html" not in get_physical_plan(verdicts_df)
    )
