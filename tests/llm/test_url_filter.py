import random
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from specimenflow.llm import queries, sql
from specimenflow.llm.url_filter import apply_url_rules
from tests.compare import count_rows, get_executed_plan
from tests.llm.corpora import assert_equals_sql, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_rules_handle_edge_case_urls(spark):
    cases = [
        (
            "HTTP://W.Example.NET/en/a?x=/de#y",
            "w.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://net/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://É.net/a\nb", "É.net", "/a\nb", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://net./", "net.", "/", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        (
            "http://a.org/fr/" + "x" * 100_000,
            "a.org",
            "/fr/" + "x" * 100_000,
            "org/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = spark.createDataFrame([(n, case[0]) for n, case in cases_with_ids], PAGES)
    rules = spark.createDataFrame(
        [*queries.URL_RULES, (None, "/", "block"), ("net", "", None)], RULES
    )
    verdicts_df = apply_url_rules(with_conflicting_columns(pages), rules)
    assert count_rows(verdicts_df) == Counter(
        (n, *case[1:]) for n, case in cases_with_ids
    )
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert set(
        count_rows(apply_url_rules(pages, rules.limit(0), "block").select("verdict"))
    ) == {("block",)}


def test_nested_rules_match_brute_force_without_partition_skew(spark):
    rng = random.Random(3)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "a-b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        ("a.b.a" if n % 2 else generate_host(), generate_path()) for n in range(3000)
    ]

    def find_longest_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    pages = spark.createDataFrame(
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(urls)], PAGES
    )
    verdicts_df = apply_url_rules(pages, spark.createDataFrame(rules, RULES))
    assert count_rows(verdicts_df) == Counter(
        (n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)
    )
    assert (
        max(count_rows(verdicts_df.select(spark_partition_id())).values())
        < len(urls) / 4
    )
    assert "Join" not in get_executed_plan(verdicts_df)


def test_url_verdicts_matches_reference_sql(spark, sample_folder):
    result = queries.url_verdicts(spark, sample_folder)
    assert_equals_sql(result, sample_folder, "pages", sql.URL_VERDICTS)
