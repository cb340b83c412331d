from __future__ import annotations

import random

from ridepulse.llm import url_filter
from ridepulse.llm.url_filter import ALLOW, BLOCK, RULES, Rule, judge_urls

SCHEMA = "page_id long, url string, host string, verdict string"


def brute(url: str | None, rules: list[Rule], default: str) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
    path = next((rest[len(host):i] for i, c in enumerate(rest) if i >= len(host) and c in "?#"), rest[len(host):])
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else default


ODD_URLS = [
    None, "", "example.org/es/", "://", "https://", "https://example.org", "https://example.org/", "HTTPS://WWW.Example.ORG/es/a?b=/de/",
    "http://a.example.org/es", "http://badexample.org/es/x", "http://example.org/en/1", "http://example.org/en/123/4", "http://example.org/en/21",
    "http://x.com/fr/", "http://x.com/FR/", "http://com/de/a#b", "http://x.com", "http://x.com?u=http://y.org/", "http://org//es/", "http://.org/a",
    "http://ÄÖ.org/ü", "http://a\nb.org/c\nd", "http://user@example.org:80/es/", "http://" + "a." * 20_000 + "org/" + "b/" * 20_000, "x://y://z.org/",
]


def check(spark, urls: list[str | None], rules: list[Rule], default: str = ALLOW) -> None:
    rows = [(i, url, "clash", "clash") for i, url in enumerate(urls)]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules, default).collect()}
    assert found == {i: brute(url, rules, default) for i, url in enumerate(urls)}


def test_odd_addresses(spark):
    check(spark, ODD_URLS, list(RULES))
    check(spark, ODD_URLS, [], BLOCK)


def test_repeated_rows_and_no_rows(spark):
    pages = spark.createDataFrame([(None, "http://a.org/", "", ""), (1, "http://a.org/", "", ""), (1, "http://a.org/", "", "")], SCHEMA)
    assert judge_urls(pages, RULES).where("rule = 'org/' and verdict = 'allow'").count() == 3
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_many_rules_agree_with_trying_each(spark, monkeypatch):
    rng = random.Random(3)

    def host() -> str:
        return ".".join(rng.choices("abc", k=rng.randint(1, 4)))

    def path() -> str:
        return "".join(rng.choices(["/", "x", "y", "/xy", "/x/"], k=rng.randint(0, 4)))

    rules = [Rule(rng.choice([ALLOW, BLOCK]), host(), path()) for _ in range(400)]
    urls = [f"http://{host()}{'/' + path() if rng.random() < 0.9 else ''}" for _ in range(1500)]
    check(spark, urls, rules)
    monkeypatch.setattr(url_filter, "BLOCK_RULES", 90)
    check(spark, urls, rules)
