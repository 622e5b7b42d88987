"""Test trie-based URL matching against a brute-force scan of all rules."""

import random

import pytest

from stallbook.llm.url_rules import with_url_verdict
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    column_by_id,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_rows


def create_pages_df(spark, urls):
    return create_local_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("ab/", k=rng.randint(0, 5)))]
        )

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)}
    url_parts = [random_host_and_path() for _ in range(3_000)]
    expected = []
    for host, path in url_parts:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matches, key=lambda rule: (len(rule[0]), len(rule[1])), default=None
        )
        expected.append(
            (
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )

    allowlist, blocklist = (
        ["".join(rule) for rule in rules if rules[rule] == verdict]
        for verdict in ("allow", "block")
    )
    pages_df = create_pages_df(
        spark, [f"https://{host}{path}?q=/a" for host, path in url_parts]
    )
    result_df = with_url_verdict(pages_df, allowlist, blocklist, default="block")
    assert collect_rows(result_df.select("host", "path", "rule", "verdict")) == expected
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    long_path = "/x" * 300_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.org/x", "", "", None),
        ("HTTP://WWW.Example.ORG/x#/y", "www.example.org", "/x", "example.org/x"),
        ("http://É.example.org/X", "É.example.org", "/X", "org/"),
        ("http://example.org?/x", "example.org", "", None),
        ("a://b/?to=http://example.org/x", "b", "/", None),
        ("http://badexample.org/x\ny", "badexample.org", "/x\ny", "org/"),
        *[(f"http://example.org{long_path}", "example.org", long_path, "example.org/x")]
        * 2,
    ]
    pages_df = with_colliding_columns(
        create_pages_df(spark, [url for url, *_ in cases]), "host", "rule"
    )
    result_df = with_url_verdict(pages_df, ["org/"], ["example.org/x"])

    assert collect_rows(result_df.select("url", "host", "path", "rule")) == cases
    assert_colliding_columns_preserved(result_df)
    assert with_url_verdict(pages_df.limit(0), [], []).collect() == []


def test_entry_on_both_lists_is_blocked(spark):
    result_df = with_url_verdict(
        create_pages_df(spark, ["http://a.org/"]), ["a.org", "A.org"], ["a.org"]
    )
    assert column_by_id(result_df, "verdict") == ["block"]


@pytest.mark.parametrize("bare_hosts, verdict", [(False, "allow"), (True, "block")])
def test_bare_hosts_ignores_port_userinfo_and_trailing_dot(spark, bare_hosts, verdict):
    pages_df = create_pages_df(
        spark, ["http://a.org:80/", "http://me@a.org/", "http://a.org./"]
    )
    result_df = with_url_verdict(pages_df, [], ["a.org"], bare_hosts=bare_hosts)
    assert column_by_id(result_df, "verdict") == [verdict] * 3
