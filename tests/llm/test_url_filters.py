import re
from collections import Counter

from pyspark.sql import functions as F

from seriesml.llm.queries import URL_RULES, url_verdicts
from seriesml.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    TemplateSettings,
    classify_urls,
)
from tests.llm.support import to_row_multiset, generate_text
from tests.support import table


def reference_rule_match(url):
    _, separator, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max((rule.host + rule.path for rule in matching_rules), key=len, default=None),
    )


def test_longest_matching_rule_takes_precedence(spark, corpus):
    actual = list(to_row_multiset(url_verdicts(spark, corpus.folder)).elements())
    assert Counter(row[:4] for row in actual) == Counter(
        (page_id, *reference_rule_match(url)) for page_id, url, _ in corpus.pages
    )
    verdicts_by_rule = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES} | {
        None: {ALLOW, BLOCK}
    }
    assert all(row[4] in verdicts_by_rule[row[3]] for row in actual)


def test_templates_generalize_paths_merge_siblings_and_block_spam(spark):
    def build_labelled_urls(pattern, n_spam, n_clean, segments=range(100)):
        return [
            (pattern.format(segment), n < n_spam)
            for n, segment in zip(range(n_spam + n_clean), segments)
        ]

    labelled_urls = [
        *build_labelled_urls("http://a.com/bets/{}.html", 12, 0),
        *build_labelled_urls("http://a.com/pills/{}.html", 11, 1),
        *build_labelled_urls("http://a.com/news/{}.html", 1, 15),
        *build_labelled_urls(
            "http://b.com/tag/{}", 10, 0, generate_text(1, 10).split()
        ),
        *build_labelled_urls("http://c.com/few/{}", 3, 0),
    ]
    expected = {
        "http://a.com/pills/777.html?x": (BLOCK, "/{bets,...}/*.html"),
        "http://a.com/bets/90.html": (ALLOW, "/{bets,...}/*.html"),
        "http://a.com/news/777.html": (ALLOW, "/news/*.html"),
        "http://a.com/about/777.html": (ALLOW, "/about/*.html"),
        "http://b.com/tag/unseen": (BLOCK, "/tag/*"),
        "http://b.com/pills/777.html": (ALLOW, "/pills/*.html"),
        "http://c.com/few/777": (ALLOW, "/few/*"),
        "http://c.com/x/0123456789abcdef0123/z/y": (ALLOW, "/x/*/**"),
        None: (ALLOW, "/"),
    }
    rows = [
        (n, *row)
        for n, row in enumerate([*((url, None) for url in expected), *labelled_urls])
    ]
    input_df = table(spark, rows, "page_id long, url string, spam boolean")
    rules = [UrlRule(ALLOW, "a.com", "/bets/9")]
    classified_df = classify_urls(
        input_df, F.col("spam"), rules, TemplateSettings(max_depth=2)
    )
    actual = {
        page_id: rest
        for page_id, *rest in to_row_multiset(
            classified_df, "page_id", "verdict", "template"
        )
    }
    assert {url: tuple(actual[n]) for n, url in enumerate(expected)} == expected


def test_templates_distinguish_path_branches_at_any_depth(spark):
    labelled_urls, expected = [], []
    for host, prefix in (("a.com", "/x" * 8), ("b.com", "/x" * 300)):
        for branch, is_spam, verdict in (("bets", True, BLOCK), ("news", False, ALLOW)):
            for segment in generate_text(1, 10).split():
                labelled_urls.append(
                    (f"http://{host}{prefix}/{branch}/all/{segment}/view", is_spam)
                )
                expected.append((verdict, f"{prefix}/{branch}/all/*/view"))
        for path in ("/x", "/x/x/x", prefix):
            labelled_urls.append((f"http://{host}{path}", None))
            expected.append((ALLOW, path))
    input_df = table(
        spark,
        [(n, *row) for n, row in enumerate(labelled_urls)],
        "page_id long, url string, spam boolean",
    )
    actual = to_row_multiset(
        classify_urls(input_df, F.col("spam")), "page_id", "verdict", "template"
    )
    assert actual == Counter((n, *row) for n, row in enumerate(expected))


def test_empty_tables_return_no_rows(spark, empty_corpus):
    assert not to_row_multiset(url_verdicts(spark, empty_corpus.folder))
