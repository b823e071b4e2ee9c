import math

import pytest
from pyspark.sql import functions as F

from carespark.llm import host_reputation
from carespark.llm.host_reputation import CORRELATION, DEVIATIONS, Rule


def one(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_urls_split_into_host_and_path(spark):
    cases = {
        None: ("", ""), "": ("", ""), "no scheme/path": ("", ""), "https://A.B.org": ("a.b.org", ""),
        "http://É.ORG:80/A/B?x=/c#d": ("É.org:80", "/A/B"), "http://a.org?u=http://b.org/c": ("a.org", ""),
        "x\ny://h.org/p\nq#r": ("h.org", "/p\nq"), "http:///p": ("", "/p"), "http://h/" + "p" * 50_000: ("h", "/" + "p" * 50_000),
    }
    for url, expected in cases.items():
        assert tuple(one(spark, *host_reputation.host_and_path(F.lit(url).cast("string")))) == expected


def test_domains_and_suffixes(spark):
    cases = {
        "a.b.example.com": ("example.com", "com"), "example.co.uk": ("example.co.uk", "co.uk"), "w.x.co.uk": ("x.co.uk", "co.uk"),
        "me@a.b.org:80": ("b.org", "org"), "10.0.0.1:80": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    for host, expected in cases.items():
        assert tuple(one(spark, *host_reputation.domain_and_suffix(F.lit(host)))) == expected


def test_the_longest_rule_wins(spark):
    rows = [
        (1, "http://www.example.org/es/1"), (2, "http://example.org/en/19?x"), (3, "http://notexample.org/es/1"),
        (4, "http://a.com/de/"), (5, "http://a.com/en/"), (6, "http://org"), (7, None),
    ]
    rules = [*host_reputation.RULES, Rule("example.org", "/en/19", "allow")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string")
    known = spark.createDataFrame([("a.com", 0.9, 0.8)], "host string, bad_share double, bound double")
    found = host_reputation.judge(pages, known, rules).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in found) == [
        (1, "example.org/es/", "block"), (1, "example.org/es/", "block"), (2, "example.org/en/19", "allow"), (3, "org/", "allow"),
        (4, "com/de/", "block"), (5, "", "block"), (6, "", "allow"), (7, "", "allow"),
    ]


def expected_reputations(hosts):
    """The same estimate in plain loops; ``hosts`` maps (suffix, domain, host) to (labelled, bad)."""
    def counts(size):
        out = {}
        for key, (n, bad) in hosts.items():
            a, b = out.get(key[:size], (0, 0))
            out[key[:size]] = a + n, b + bad
        return out

    above, weight, prior = counts(0), 2.0, {(): 0.5}
    for size in (1, 2, 3):
        groups, new = counts(size), {}
        for key, (n, bad) in groups.items():
            all_n, all_bad = above[key[:-1]]
            new[key] = (all_bad - bad + weight * prior[key[:-1]]) / (all_n - n + weight)
        chance = {k: groups[k][0] * new[k] * (1 - new[k]) for k in groups}
        top = sum((groups[k][1] - groups[k][0] * new[k]) ** 2 - chance[k] for k in groups)
        low = sum(chance[k] * (groups[k][0] - 1) for k in groups)
        correlation = min(max(top / low if low else CORRELATION[0], CORRELATION[0]), CORRELATION[1])
        above, weight, prior = groups, 1 / correlation - 1, new
    out = {}
    for key, (n, bad) in hosts.items():
        share, total = (bad + prior[key] * weight) / (n + weight), n + weight
        out[key[2]] = share, max(share - DEVIATIONS * math.sqrt(share * (1 - share) / (total + 1)), 0)
    return out


def test_reputations_equal_those_of_a_plain_loop(spark):
    hosts = {
        ("com", "bad.com", "a.bad.com"): (40, 38), ("com", "bad.com", "b.bad.com"): (30, 29), ("com", "bad.com", "new.bad.com"): (0, 0),
        ("com", "fine.com", "fine.com"): (200, 4), ("com", "one.com", "one.com"): (1, 1), ("org", "x.org", "x.org"): (50, 2),
        ("", "", ""): (3, 0),
    }
    rows = []
    for (_, _, host), (n, bad) in hosts.items():
        rows += [(host, i < bad) for i in range(n)] + [(host, None)]
    found = {r.host: r for r in host_reputation.reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    for host, (share, bound) in expected_reputations(hosts).items():
        assert found[host].bad_share == pytest.approx(share) and found[host].bound == pytest.approx(bound)
    blocked = {h for h, r in found.items() if r.bound > host_reputation.BAD_SHARE}
    # One bad page is not enough for one.com, while the new host is judged by its domain.
    assert blocked == {"a.bad.com", "b.bad.com", "new.bad.com"}
    empty = spark.createDataFrame([], "host string, bad boolean")
    assert host_reputation.reputations(empty).collect() == []


def test_pages_take_the_label_of_their_document(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/en/7?x"), (2, "http://a.org/en/8.html"), (3, "http://a.org/en/9/"), (4, "http://a.org/9/en"), (5, None)],
        "page_id long, url string",
    )
    labels = spark.createDataFrame(
        [(7, 1, 0), (7, 1, 1), (8, 1, None), (9, None, None), (None, 0, 0), (-1, 0, 0)], "doc_id long, quality int, toxic int"
    )
    found = host_reputation.labelled_pages(pages, labels).collect()
    assert sorted(map(str, (r.bad for r in found))) == ["False", "None", "None", "None", "True"]
