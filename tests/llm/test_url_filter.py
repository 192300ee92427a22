from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st

from filequay.llm import queries
from filequay.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    filter_urls,
    build_host_word_rules,
    build_site_rules,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    with_conflicting_columns,
)

GLOB_PATTERNS = st.text("ab.é**?", max_size=7)
URL_PARTS = st.text("ab.é😀", max_size=6)


@settings(deadline=None, max_examples=200, database=None)
@given(
    globs=st.lists(st.tuples(GLOB_PATTERNS, GLOB_PATTERNS), max_size=40),
    urls=st.lists(st.tuples(URL_PARTS, URL_PARTS), min_size=1),
)
def test_automaton_finds_first_matching_glob(globs, urls):
    automaton = GlobAutomaton([UrlRule("", "", host, path) for host, path in globs])
    match_matrix = [
        [all(map(fnmatchcase, url, glob)) for glob in globs] + [True] for url in urls
    ]
    actual = automaton.first_matches(["#".join(url) for url in urls])
    assert actual.tolist() == [matches.index(True) for matches in match_matrix]


def test_pattern_can_span_multiple_state_bitset_words():
    automaton = GlobAutomaton([UrlRule("", "", "a" * 63 + "*" + "b" * 130, "/")])
    urls = ["a" * 63 + middle + "b" * 129 + "#/" for middle in ("", "b", "xyb")]
    assert automaton.first_matches(urls).tolist() == [1, 0, 0]


def test_corpus_rules_match_reference_sql(spark, corpus, corpus_sql):
    rows = queries.url_verdicts(spark, corpus).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        corpus_sql(queries.SITE_RULE_MATCHES_SQL)
    )
    assert all(
        row.verdict == queries.SITE_VERDICTS[row.rule] for row in rows if row.rule
    )


def test_filter_handles_edge_case_urls(spark):
    # All hostnames are fictional.
    long_path = "/" + "x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("casino.test/", "", "", None, "allow"),
        (
            "HTTP://Big-CASINO.test?a=/b",
            "big-casino.test",
            "",
            "host word casino",
            "block",
        ),
        ("http://roads.test/casino.html", "roads.test", "/casino.html", None, "allow"),
        (
            "http://casino.ok.test/a*b/c",
            "casino.ok.test",
            "/a*b/c",
            "ok.test/a*b",
            "allow",
        ),
        ("http://ok.test/axb", "ok.test", "/axb", "test/a", "block"),
        (
            f"http://Ä.ads.test{long_path}",
            "Ä.ads.test",
            long_path,
            "host word ads",
            "block",
        ),
    ]
    rules = (
        build_site_rules({"test/a": "block", "ok.test/a*b": "allow"})
        + build_host_word_rules()
    )
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"), "host"
    )
    rows = filter_urls(pages, rules).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases
    assert_colliding_columns_preserved(rows)
    assert filter_urls(pages.limit(0), rules).collect() == []
