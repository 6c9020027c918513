import random

from civiclake.llm import url_filter as urls
from civiclake.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/de/"), Rule("allow", "com", "/fr/")]


def judged(spark, rows, rules=RULES, kind="page_id long, url string, score string, host string"):
    taken = urls.decided(spark.createDataFrame(rows, kind), rules)
    return {r.key: r for r in urls.judge(taken, rules, urls.train(taken, rules)).collect()}


def test_longest_rule_decides(spark):
    """Made-up URLs, with rules that must not fit half a host label or a path that only begins alike."""
    rows = {
        1: ("http://A.Bad.ORG/x/1?y#z", "a.bad.org", "/x/1", "bad.org/x/", "block"),
        2: ("https://notbad.org/x/1", "notbad.org", "/x/1", "org/", "allow"),
        3: ("https://bad.org?x=/x/", "bad.org", "", None, None),
        4: ("//bad.org/x/", "", "", None, None),
        5: (None, "", "", None, None),
        6: ("a://b://com/de/", "b:", "//com/de/", None, None),
        7: ("s://É.com/de/" + "é" * 5000, "É.com", "/de/" + "é" * 5000, "com/de/", "block"),
        8: ("", "", "", None, None),
    }
    found = judged(spark, [(k, v[0], "x", "y") for k, v in rows.items()])
    for key, (_, host, path, rule, verdict) in rows.items():
        assert (found[key].host, found[key].path, found[key].rule) == (host, path, rule)
        assert found[key].verdict == verdict if verdict else found[key].verdict in ("allow", "block")


def test_trees_judge_what_no_rule_decides(spark):
    """Made-up rules block one long host; URLs like it elsewhere, with many digits and parameters, are told from plain ones."""
    rng = random.Random(4)
    plain = lambda host: f"https://www.{host}/{rng.choice(['news', 'about', 'help'])}/page.html"
    odd = lambda host: f"http://{host}/{rng.randrange(10**12)}/{rng.randrange(10**9)}?a={rng.randrange(10**6)}&b=1&c=2"
    rules = [Rule("allow", "good.example", "/"), Rule("block", "bad.example", "/")]
    rows = [(i, plain("good.example") if i % 2 else odd("bad.example"), "", "") for i in range(600)]
    rows += [(1000 + i, plain(f"h{i}.test") if i % 2 else odd(f"h{i}.test"), "", "") for i in range(100)]
    found = judged(spark, rows, rules)
    right = [found[1000 + i].verdict == ("allow" if i % 2 else "block") and found[1000 + i].rule is None for i in range(100)]
    assert sum(right) >= 95


def test_nothing_to_learn_from(spark):
    assert judged(spark, [(1, "http://a.test/", "", "")])[1].verdict == "allow"
    assert judged(spark, []) == {}
