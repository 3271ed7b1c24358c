"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from daybook.llm import queries, queries_sql, url_filter
from daybook.llm.url_filter import RULE_DDL, drop_blocked_pages, apply_url_rules
from daybook.sources.tables import create_local_df
from tests.llm.support import collect_by_id, connect, get_executed_plan, write_corpus
from tests.support import assert_matches_sql, setting

EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "://": ("", "", None),
    "http://example.com": ("example.com", "", None),
    "http://com/": ("com", "/", "com/"),
    "http://.com/": (".com", "/", "com/"),
    "HTTP://WWW.Example.COM/en/?a=/b#c": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://a.www.example.com/en/x": (
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/x": ("awww.example.com", "/en/x", "example.com/en/"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com/en": ("example.com", "/en", "com/"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://a.net?/es/": ("a.net", "", None),
    "http://a.org/x://b.net/es/": ("a.org", "/x://b.net/es/", None),
    "/go?to=http://É.İ.net/fr/\n😀#x": ("É.İ.net", "/fr/\n😀", "net/fr/"),
    f"http://{'a.' * 300_000}net/es{'/' * 600_000}": (
        f"{'a.' * 300_000}net",
        f"/es{'/' * 600_000}",
        "net/es/",
    ),
}


def make_pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def make_rules(spark, rules=queries.URL_RULES):
    return create_local_df(spark, rules, RULE_DDL)


def brute_force_match(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
        for verdict, suffix, prefix in rules
        if (not suffix or f".{host}".endswith(f".{suffix}")) and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "block")


def test_sample_page_verdicts_match_sql(spark, large_data_dir):
    verdicts_df = queries.url_verdicts(spark, large_data_dir)
    assert_matches_sql(verdicts_df, connect(large_data_dir), queries_sql.URL_VERDICTS)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian|html",
        get_executed_plan(verdicts_df),
    )


def test_edge_case_urls(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=enumerate(EDGE_CASE_URLS))
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert [row[1:4] for row in verdicts_df.orderBy("page_id").collect()] == list(
        EDGE_CASE_URLS.values()
    )
    assert_matches_sql(verdicts_df, connect(data_dir), queries_sql.URL_VERDICTS)


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "salted"])
def test_rules_with_prefix_collisions_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULE_BYTES", 0)
    rng = random.Random(3)

    def make_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "é", "c", "dd"], k=rng.randint(min_labels, 4))
        )

    def make_path():
        return (
            "/" + "".join(rng.choices("xy/", k=rng.randint(0, 6)))
            if rng.random() < 0.95
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), make_host(2), make_path()) for _ in range(700)
    ] + [("allow", "", "/xyx")]
    urls = [
        f"https://{make_host(1)}{make_path()}{rng.choice(['', '?x/y', '#/'])}"
        for _ in range(2000)
    ]
    verdicts_df = apply_url_rules(
        make_pages(spark, urls),
        make_rules(spark, rules),
        default="block",
        prefix_bytes=1,
    )
    expected = [brute_force_match(url, rules) for url in urls]
    assert (
        verdicts_df.orderBy("page_id").select("rule", "verdict").collect() == expected
    )
    assert 500 < sum(rule is None for rule, _ in expected) < 1500


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        ("block", "b", "/x/"),
        ("allow", "A.b", "/"),
        ("allow", "c", None),
        ("block", "c", ""),
    ]
    verdicts_df = apply_url_rules(
        make_pages(spark, ["x://a.b/x/", "x://c"]), make_rules(spark, rules * 2)
    )
    assert collect_by_id(verdicts_df, "verdict", "page_id") == ["allow", "block"]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_tables(spark):
    rows = [
        (1, "x://net/es/"),
        (2, "x://com/"),
        (2, "x://com/"),
        (None, "x://com/"),
        (None, None),
    ]
    extra_columns = [
        f"'mine' AS {name}"
        for name in ("row", "page", "place", "salt", "winner", "`a.b`")
    ]
    input_df = create_local_df(spark, rows, "page_id bigint, url string").selectExpr(
        "*", *extra_columns, "'stale' AS verdict"
    )
    verdict_rows = apply_url_rules(input_df, make_rules(spark)).collect()
    assert sorted(row.verdict for row in verdict_rows) == ["allow"] * 4 + ["block"]
    assert {row[2:8] for row in verdict_rows} == {("mine",) * 6}
    assert input_df.exceptAll(drop_blocked_pages(input_df, make_rules(spark))).select(
        "page_id"
    ).collect() == [(1,)]
    assert (
        apply_url_rules(input_df, make_rules(spark, []))
        .select("rule", "verdict")
        .collect()
        == [(None, "allow")] * 5
    )
    assert apply_url_rules(make_pages(spark, []), make_rules(spark)).collect() == []


@pytest.mark.parametrize(
    "rule",
    [("deny", "a", "/"), (None, "a", "/"), ("block", None, "/"), ("block", "a", "x")],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        apply_url_rules(make_pages(spark, []), make_rules(spark, [rule]))


def test_skewed_url_is_spread_across_partitions(spark):
    url_expr = "if(id % 3 = 0, 'x://hot.net/es/', concat('x://', id, '.com/')) AS url"
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        verdicts_df = apply_url_rules(
            spark.range(30_000).selectExpr("id AS page_id", url_expr), make_rules(spark)
        )
        partition_counts_df = (
            verdicts_df.selectExpr("spark_partition_id() AS task", "verdict")
            .groupBy("task", "verdict")
            .count()
        )
        blocked_counts = [
            row["count"]
            for row in partition_counts_df.collect()
            if row.verdict == "block"
        ]
    assert sum(blocked_counts) == 10_000 and max(blocked_counts) < 2500
