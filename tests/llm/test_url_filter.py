import random
import re

import duckdb

from graftwatch.definitions import load_sql_definition
from graftwatch.llm import queries
from graftwatch.llm.url_filter import apply_url_rules
from tests.support import assert_rows, make_df

PAGES_SCHEMA = "page_id long, url string, key string, range string, verdict string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_match_url(url, rules, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = random.Random(5)

    def random_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "É", ""], k=rng.randint(1, 4))
        )

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"https://{random_host().upper()}{random_path()}{rng.choice(['', '?q=/x', '#x'])}"
        for _ in range(2000)
    ]
    urls += [f"http://ab.a{random_path()}" for _ in range(1000)]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://b",
        "x://a?u=y://b/",
        "x://a:80/x",
        "x://a/\nx",
        f"x://{'a.' * 50_000}b/x",
    ]
    pages = [(i or None, url, "k", "r", "old") for i, url in enumerate(urls)]
    pages += pages[:3]
    edge_case_rules = [
        ("B", None, "allow"),
        (None, "/", "allow"),
        ("a", "/xxxx", None),
        rules[0],
    ]

    result_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, pages),
        make_df(spark, RULES_SCHEMA, rules + edge_case_rules),
        default="block",
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "key",
        "range",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows(
        result_df,
        [
            (
                *page[:4],
                *brute_force_match_url(page[1], [*rules, ("b", "", "allow")], "block"),
            )
            for page in pages
        ],
    )


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = spark.range(4000).selectExpr(
        "id", "'https://www.example.org/es/' AS url"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, queries.URL_RULES)
    )
    partition_counts = (
        result_df.selectExpr("spark_partition_id() AS task", "rule")
        .groupBy("task", "rule")
        .count()
        .collect()
    )
    assert all(
        rule == "example.org/es/" and n_rows < 1000
        for _, rule, n_rows in partition_counts
    )


def test_empty_tables(spark):
    pages_df = make_df(spark, "url string", [("x://org/",)])
    assert_rows(
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, [])),
        [("x://org/", "org", "/", None, "allow")],
    )
    assert_rows(
        apply_url_rules(
            pages_df.limit(0), make_df(spark, RULES_SCHEMA, queries.URL_RULES)
        ),
        [],
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(load_sql_definition("url_verdicts")).fetchall()
    assert_rows(queries.url_verdicts(spark, corpus_dir), expected)
