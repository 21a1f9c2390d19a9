"""Tests for URL rules and term blocklists, using synthetic URLs and hand-computed results."""

from moodtide.llm import queries, queries_sql
from moodtide.llm.url_filter import UrlRule, TermBlocklist, classify_urls
from tests.llm.corpus import to_multiset, table
from tests.support import assert_same_rows, run_sql


def run_url_filter(spark, urls, *columns, **options):
    result_df = classify_urls(
        table(spark, enumerate(urls), "page_id long, url string"), **options
    )
    return dict(
        zip(
            urls,
            map(tuple, result_df.orderBy("page_id").select(*columns).collect()),
            strict=True,
        )
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?y=/en/": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/porn": ("example.org", "/ES/porn", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\nrest": ("É.com", "/de/\nrest", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(
            spark, expected, "host", "path", "rule", "verdict", rules=queries.URL_RULES
        )
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.test/PORN1": (["porn"], [], "block"),
        "http://a.test/?q=%70orn": (["porn"], [], "block"),
        "http://online_casino.test/": (["online casino"], ["casino"], "block"),
        "http://essex.test/specialist/alphabet/winter": ([], [], "allow"),
        "http://casino.test/casino/casino": ([], ["casino"], "allow"),
        "http://casino-win.test/": ([], ["casino", "win"], "block"),
        "http://a.test/free-hot-meals": ([], ["free", "hot"], "allow"),
        "http://a.test/sexé/"
        + "a/" * 50_000
        + "cheap-pills": ([], ["cheap", "pills"], "block"),
    }
    assert (
        run_url_filter(spark, expected, "strict_hits", "soft_hits", "verdict")
        == expected
    )


def test_custom_and_empty_blocklists_and_rule_tie_breaking(spark):
    url = "http://a.test/red-blue-porn"
    assert run_url_filter(
        spark, [url], "verdict", vocabulary=TermBlocklist((), {})
    ) == {url: ("allow",)}
    assert run_url_filter(
        spark, [url], "verdict", vocabulary=TermBlocklist((), {"red": 0.3, "blue": 0.7})
    ) == {url: ("block",)}
    tied_rules = [UrlRule("allow", "test", "/"), UrlRule("block", "test", "/")]
    assert run_url_filter(spark, [url], "verdict", rules=tied_rules) == {
        url: ("allow",)
    }


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    for records in ([(None, "http://a.test/"), (1, None), (1, None)], []):
        pages_df = table(spark, records, "page_id long, url string")
        assert to_multiset(classify_urls(pages_df).select("page_id")) == to_multiset(
            pages_df.select("page_id")
        )


def test_report_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        queries.url_verdicts(spark, large_dir),
        run_sql(large_dir, queries_sql.URL_VERDICTS),
    )
