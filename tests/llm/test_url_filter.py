from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from scorewright.llm.bloom_cascade import BloomCascade
from scorewright.llm.queries import URL_RULES
from scorewright.llm.url_filter import apply_url_rules
from tests.llm.corpora import make_df
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

RULES_SCHEMA = "action string, host string, path string"


def collect_url_verdicts(spark, urls, rules=URL_RULES, **options) -> list[tuple]:
    pages_df = make_df(spark, [(url,) for url in urls], "url string")
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULES_SCHEMA), **options
    )
    return collect_tuples(result_df, "url", "host", "path", "rule", "verdict")


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(200_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade(universe_df.filter("id % 100 = 0"), universe_df)
    key = col("key")
    is_member = col("id") % 100 == 0
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].might_hold(key) != is_member).count() > 0
    )
    assert universe_df.filter(cascade.holds(key) != is_member).count() == 0


def test_matches_hosts_and_paths_and_handles_edge_case_urls(spark):
    host = "a." * 5000 + "com"
    path = "/de/" + "x" * 50_000
    expected = [
        (
            "http://WWW.Example.ORG/es/A?b#c",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("x://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("://com/de/\ny://org/", "com", "/de/\ny://org/", "com/de/", "block"),
        (f"x://{host}{path}", host, path, "com/de/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in ("example.com/de/", "", "://", None, None)
        ],
    ]
    assert_same_rows(
        collect_url_verdicts(spark, [row[0] for row in expected]), expected
    )


def test_rules_split_across_cascades_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randint(max_labels == 3, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(80)
    ]
    expected = []
    for host, path in (random_host_and_path(4) for _ in range(1500)):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
            for action, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    urls, rules = [row[0] for row in expected], [*rules, ("allow", None, None)]
    assert_same_rows(
        collect_url_verdicts(spark, urls, rules, default="block", rules_per_cascade=50),
        expected,
    )


def test_handles_empty_inputs_and_rejects_invalid_actions(spark):
    assert collect_url_verdicts(spark, []) == []
    assert collect_url_verdicts(spark, ["x://a/b"], rules=[]) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_verdicts(spark, [], rules=[(None, "org", "/")])


def test_plan_has_no_join_shuffle_or_python_udf(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = get_executed_plan(
        apply_url_rules(pages_df, make_df(spark, URL_RULES, RULES_SCHEMA))
    )
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )
