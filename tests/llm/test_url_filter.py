"""The bit-parallel automaton against regular expressions, and site rules against their definition."""

import random
import re

import numpy as np

from followgraph.llm.url_filter import Automaton, Rule, judge, literal, site_rule


def regular_expression(pattern):
    parts = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
    found = re.findall(r"\\.|\*\*|.", pattern, re.S)
    return re.compile("".join(parts.get(p, re.escape(p[1:] if p[0] == "\\" and len(p) > 1 else p)) for p in found))


def test_automaton_matches_like_regular_expressions():
    random.seed(3)
    letters = ["a", "b", "/", "é", "."]
    patterns = ["".join(random.choice([*letters, "*", "**", "?", "\\*"]) for _ in range(random.randrange(9))) for _ in range(60)]
    texts = ["".join(random.choice([*letters, "*"]) for _ in range(random.randrange(12))) for _ in range(400)]
    automaton = Automaton(patterns)  # several words of state
    assert automaton.words > 2
    parts = [t.encode() for t in texts]
    length = np.array([len(p) for p in parts])
    found = automaton.first_match(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(length) - length, length)
    expressions = [regular_expression(p) for p in patterns]
    for text, number in zip(texts, found):
        assert number == next((i for i, e in enumerate(expressions) if e.fullmatch(text)), -1), text


def test_site_rules(spark):
    rules = [site_rule("block", "net"), site_rule("allow", "example.net", "/en/"), site_rule("block", "a.b", "/x*y")]
    # addresses made up for the test, with the rule that should decide
    cases = {
        "http://net/": "net/", "http://NET/a?b": "net/", "https://x.example.net/en/1#top": "example.net/en/",
        "https://example.net/en": "net/", "http://subnet/": None, "http://evil.com/.example.net/en/": None,
        "http://a.net": None, "http://a.b/x*yz": "a.b/x*y", "http://a.b/x1yz": None, "no address": None,
        "": None, "x://y.net/ü\n?q": "net/", "http://a.com/" + "é" * 5000: None, None: None,
    }
    rows = spark.createDataFrame([(i, u, 1, 2) for i, u in enumerate(cases)], "id int, url string, judged int, host int")
    got = {r.id: r for r in judge(rows, rules).collect()}
    assert [got[i].judged.rule for i in range(len(cases))] == list(cases.values())
    verdicts = {None: "allow", "net/": "block", "example.net/en/": "allow", "a.b/x*y": "block"}
    assert all(r.judged.verdict == verdicts[r.judged.rule] for r in got.values())
    assert got[1].judged[:2] == ("net", "/a") and got[11].judged[:2] == ("y.net", "/ü\n")
    assert got[13].judged[:2] == ("", "") and got[0].host == 2


def test_longest_rule_wins_whatever_the_order(spark):
    rows = spark.createDataFrame([("http://a.b.c/d/e",)], "url string")
    rules = [site_rule("allow", "c"), site_rule("block", "b.c", "/d/"), site_rule("allow", "b.c", "/")]
    for some in (rules, rules[::-1]):
        assert judge(rows, some).collect()[0].judged.rule == "b.c/d/"
    assert judge(rows, [], default="block").collect()[0].judged[2:] == (None, "block")
    assert judge(rows, [Rule("all", literal(".a.b.c/d/e"), "block")]).collect()[0].judged.rule == "all"
    assert judge(rows.limit(0), rules).count() == 0
