"""Url rules on odd addresses, and how host reputations shrink."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.llm import hosts


def test_rules_hosts_and_paths(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://Example.COM/en/1?x=/#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/b://c": ("a.www.example.com", "/en/b://c", "www.example.com/en/", "allow"),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "https://com": ("com", "", None, "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://É.net/fr/\n?": ("É.net", "/fr/\n", "net/fr/", "block"),
        "://b.net/es": ("b.net", "/es", None, "allow"),
        "http://q.org?a/b": ("q.org", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(cases)],
                                  "page_id long, url string, host string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_reputation_needs_evidence(spark):
    rows = [(f"http://bad.site.net/es/{i}",) for i in range(60)] + [("http://bad.site.net/about",)]
    rows += [(f"http://h{i}.good{i % 7}.com/{i}",) for i in range(200)]
    rows += [("http://once.small.net/es/1",), ("http://once.small.net/about",), ("http://new.net/about",)]
    rows += [("http://new.site.net/about",), ("http://new.good1.com.org/about",)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string")
    got = {r.host: r for r in hosts.judge_pages(pages).where("rule IS NULL").collect()}
    assert got["bad.site.net"].verdict == "block" and got["new.good1.com.org"].verdict == "allow"
    assert got["new.good1.com.org"].bad_bound is None
    # Without labelled pages of their own, hosts are judged like the others of their domain or suffix.
    assert got["new.site.net"].verdict == got["new.net"].verdict == got["once.small.net"].verdict == "block"
    assert got["once.small.net"].bad_bound >= got["new.net"].bad_bound > 0.5
    assert got["bad.site.net"].bad_bound > got["once.small.net"].bad_bound


def test_shares_lie_between_own_and_parent(spark):
    rows = [("a.x.com", 100, 90), ("b.x.com", 1, 0), ("c.y.com", 50, 2), ("d.z.org", 10, 5)]
    got = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    assert 0.5 < got["a.x.com"].bad_share < 0.9
    assert got["b.x.com"].bad_share > got["c.y.com"].bad_share
    assert all(0 <= r.bad_bound <= r.bad_share <= 1 for r in got.values())
    assert got["a.x.com"].domain == "x.com" and got["a.x.com"].suffix == "com"


@pytest.mark.parametrize("schema", ["page_id long, url string"])
def test_empty_table(spark, schema):
    assert hosts.judge_pages(spark.createDataFrame([], schema)).count() == 0


def posterior_means(rows):
    """Shares of bad pages by host, shrunk level by level as the module describes, in plain Python."""
    def shrink(level):  # {name: (n, bad, mean of the level above)}
        labelled = [v for v in level.values() if v[0]]
        spread = sum(n * (bad / n - m) ** 2 - m * (1 - m) for n, bad, m in labelled)
        scale = sum((n - 1) * m * (1 - m) for n, bad, m in labelled)
        strength = 1 / min(max(spread / scale, 0.001), 0.5) - 1
        return {k: ((bad + m * strength) / (n + strength), n + strength) for k, (n, bad, m) in level.items()}

    def total(part):
        out = {}
        for host, n, bad in rows:
            key = part(host)
            out[key] = (out.get(key, (0, 0))[0] + n, out.get(key, (0, 0))[1] + bad)
        return out

    suffix, domain = (lambda h: h.split(".")[-1]), (lambda h: ".".join(h.split(".")[-2:]))
    n, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    suffixes = shrink({k: (*v, (bad + 1) / (n + 2)) for k, v in total(suffix).items()})
    domains = shrink({k: (*v, suffixes[suffix(k)][0]) for k, v in total(domain).items()})
    return shrink({h: (n, bad, domains[domain(h)][0]) for h, n, bad in rows})


def test_bounds_equal_the_posterior(spark):
    rows = [(f"h{i}.d{i % 7}.{'com' if i % 3 else 'net'}", 5 + i % 11, (i * i) % (5 + i % 11)) for i in range(60)] + [("new.d1.com", 0, 0)]
    got = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    want = posterior_means(rows)
    assert set(got) == set(want)
    for host, (mean, weight) in want.items():
        assert got[host].bad_share == pytest.approx(mean)
        assert got[host].bad_bound == pytest.approx(max(0, mean - 1.645 * (mean * (1 - mean) / (weight + 1)) ** 0.5))


def test_long_suffixes_and_repeated_rows(spark):
    rows = [(f"http://a{i}.com.mx/x",) for i in range(3)] * 2 + [("http://" + "x" * 100_000 + ".net/es/" + "y" * 100_000,)]
    pages = spark.createDataFrame([(1, *r) for r in rows], "page_id long, url string")
    assert hosts.judge_pages(pages, long_suffixes=("com.mx",)).count() == 7
    assert [r[0] for r in spark.range(1).select(*hosts.host_levels(F.lit("w.a.com.mx"), ("com.mx",))).collect()] == ["a.com.mx"]
