"""URL parts and rules by example; the learnt model by its accuracy on addresses it has not seen."""

import random

import pytest
from pyspark.sql import functions as F

from racelens.llm import url_filter
from racelens.llm.tables import URL_RULES


def made_up_urls(seed, n=600):
    """Invented addresses: unwanted ones have long hosts with hyphens and digits, and many parameters."""
    rng = random.Random(seed)
    word = lambda k: "".join(rng.choices("abcdeinorstu", k=k))
    out = []
    for _ in range(n):
        if unwanted := rng.random() < 0.3:
            host = f"{word(4)}-{word(5)}-{rng.randint(10, 999)}.{rng.choice(['top', 'com'])}"
            rest = f"{word(3)}{rng.randint(1, 9999)}?id={rng.randint(1, 99)}&ref={word(4)}&x=1"
        else:
            host, rest = f"{word(rng.randint(4, 9))}.{rng.choice(['org', 'com'])}", "/".join(word(5) for _ in range(rng.randint(0, 3)))
        out.append((f"https://{host}/{rest}", unwanted))
    return out


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(spark.createDataFrame(made_up_urls(1) * 2 + [(None, True), ("http://x.org", None)], "url string, blocked boolean"))


def test_parts_and_rules(spark):
    wanted = [
        ("HTTPS://Www.ÉXAMPLE.Net/En/a?b#c", "www.Éxample.net", "/En/a", "net/", "block"),
        ("http://a.example.net/en/x", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("http://example.com/de/?q", "example.com", "/de/", "example.com/de/", "block"),
        ("http://x.org/fr/http://y.net/", "x.org", "/fr/http://y.net/", "org/fr/", "allow"),
        ("http://x.net", "x.net", "", None, "allow"), ("http://x.net?a=/", "x.net", "", None, "allow"),
        ("http:///p", "", "/p", None, "allow"), ("x.net/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("q\n://h\nx/p\nq#", "h\nx", "/p\nq", None, "allow")]
    pages = spark.createDataFrame([(i, x[0], "mine", "mine") for i, x in enumerate(wanted)], "page_id long, url string, suffix string, host string")
    found = url_filter.judge_urls(pages, URL_RULES, None).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in found] == wanted
    assert {r.suffix for r in found} == {"mine"}


def test_accuracy_on_new_addresses(spark, model):
    table = spark.createDataFrame(made_up_urls(2), "url string, expected boolean").withColumns({"label": F.lit("x"), "entropy": F.lit(None)})
    judged = url_filter.judge_urls(table, {}, model)
    assert judged.columns == [*table.columns, "host", "path", "rule", "verdict"]
    right = judged.where((F.col("verdict") == "block") == F.col("expected")).count()
    assert right >= 0.95 * table.count()


def test_odd_addresses_are_judged(spark, model):
    odd = [None, "", "://", "http://" + "a" * 200_000 + "/" + "b/" * 100_000, "http://?&&&", "http://x.org"]
    table = spark.createDataFrame([(x,) for x in odd * 2], "url string")
    assert url_filter.judge_urls(table, URL_RULES, model).where("verdict in ('allow', 'block')").count() == len(odd) * 2
    assert url_filter.judge_urls(table.where("false"), URL_RULES, model).count() == 0


def test_nothing_to_learn_from(spark):
    assert url_filter.train(spark.createDataFrame([("http://a.org", False)], "url string, blocked boolean")) is None
    assert url_filter.train(spark.createDataFrame([], "url string, blocked boolean")) is None
