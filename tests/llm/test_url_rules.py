"""Verdicts equal those of trying every rule on every url."""

import random
import re

from reachlens.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.com", "/x", "block"),
         ("b.com", "/x/y", "allow"), ("com", "/x/y/z", "block"), ("b.com", "/x/y", "allow"), ("", "/", "block"), (None, "/", "block")]
HOSTS = ["net", "NET", "a.net", "example.net", "x.example.net", "example.com", "example-x.com", "com", "b.com", "a.b.com", "q.a.b.com", "zb.com", "x.org", "example.com:80",
         "", ".", "org.", "xnet", "ä.org"]
PATHS = ["", "/", "/en/", "/en/a?x=1", "/de/", "/de", "/x", "/x/y", "/x/y/z", "/fr/#a", "?q://b", "/EN/", "/x/yy"]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = host.lower()
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_like_trying_every_rule(spark):
    pick = random.Random(3)
    urls = [(i, "http://" + pick.choice(HOSTS) + pick.choice(PATHS)) for i in range(2_000)]
    urls += [(3_000, None), (3_001, "none"), (3_002, ""), (None, "http://net/"), (3_003, "a\n://x.net/q\nb?"), (3_004, "http://net/"), (3_004, "http://net/")]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules)
    assert sorted(map(repr, got.toPandas().astype(object).where(lambda d: d.notna(), None).itertuples(index=False, name=None))) == sorted(
        repr((float(i) if i is not None else None, *judge(u))) for i, u in urls)
    assert url_rules.judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), rules.limit(0)).first().verdict == "allow"
