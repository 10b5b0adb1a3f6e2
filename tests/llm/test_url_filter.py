"""Test indexed URL rule matching against a brute-force scan of all rules. The URLs are synthetic test data."""

import random
import re
from collections import Counter

from reelcast.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from reelcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, make_documents

RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "Example.com", "/de"),
    ("block", "*casino*.org", None),
    ("allow", "org", "/a+b/*.html"),
    ("block", "*", "/*ads*"),
    ("allow", "com", "/x"),
    ("block", "com", "x"),
    ("block", None, "/"),
    (None, "org", "/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET",
    "x://É.net/\n?",
    "a://b.net/" + "y/" * 50_000,
]


def reference_verdict(url):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if url and "://" in url
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = []
    for verdict, rule_host, rule_path in (
        rule for rule in RULES if rule[0] and rule[1]
    ):
        rule_host, rule_path = rule_host.lower(), (
            "/" + rule_path.lstrip("/") if rule_path else ""
        )
        host_pattern, path_pattern = (
            re.escape(part).replace(r"\*", ".*") for part in (rule_host, rule_path)
        )
        if re.fullmatch(rf"(.*\.)?{host_pattern}", host) and re.match(
            path_pattern, path, re.DOTALL
        ):
            matching_rules.append(
                (
                    len(rule_host + rule_path),
                    verdict == "block",
                    rule_host + rule_path,
                    verdict,
                )
            )
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    hosts = "net EXAMPLE.net a.example.net myexample.net example.com net.org x.mycasino1.org a.net:80".split()
    paths = [
        "",
        *"/ /en/ /en /EN/x /de /desk /a+b/c/d.html /aab/d.html /roads /xy ?/en/ #/".split(),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(
            "https://" + "".join(map(rng.choice, (hosts, paths, ["", "?u=a://b"])))
            for _ in range(500)
        ),
    ]
    rows = [(rng.choice([None, 1, i]), url) for i, url in enumerate(urls)]
    verdicts_df = apply_url_rules(
        make_documents(spark, rows, "page_id long, url string"),
        create_small_dataframe(spark, RULES * 2, RULE_SCHEMA),
    )
    expected = Counter(
        (page_id, *reference_verdict(url), "my token") for page_id, url in rows
    )
    assert (
        to_multiset(verdicts_df, "page_id", "host", "path", "rule", "verdict", "token")
        == expected
    )


def test_rule_is_indexed_by_rarest_whole_token(spark):
    tokens_df = create_small_dataframe(
        spark,
        [(token,) for token in ["", "net", "example"] * 3 + ["", "en", "com"]],
        "token string",
    )
    token_by_rule = dict(
        index_rules(create_small_dataframe(spark, RULES, RULE_SCHEMA), tokens_df)
        .select("rule", "token")
        .collect()
    )
    assert (
        token_by_rule.items()
        >= {
            "net/": "net",
            "example.net/en/": "en",
            "example.com/de": "com",
            "*/*ads*": "",
        }.items()
    )


def test_rules_are_not_partitioned_by_token_alone(
    spark, capsys, no_automatic_broadcast
):
    tokens_df = create_small_dataframe(spark, [("net",)], "token string")
    index_rules(create_small_dataframe(spark, RULES, RULE_SCHEMA), tokens_df).explain(
        "formatted"
    )
    partition_keys = re.findall(
        r"\) Exchange\n.*pattern#.*\n.*hashpartitioning\((.*?), \d+\)",
        capsys.readouterr().out,
    )
    assert partition_keys and not any(
        re.fullmatch(r"token#\d+", key) for key in partition_keys
    )


def test_empty_tables(spark):
    rules_df = create_small_dataframe(spark, RULES, RULE_SCHEMA)
    pages_df = create_small_dataframe(spark, [("http://a.net/",)], "url string")
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert to_multiset(
        apply_url_rules(pages_df, rules_df.limit(0), default="block"), "rule", "verdict"
    ) == {(None, "block"): 1}
