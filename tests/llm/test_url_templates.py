"""Verdicts from learned path templates, on urls made up for the tests."""

import pytest

from plantsift.llm import url_templates

SCHEMA = "page_id long, url string, bad boolean, template string"
RULES = {"a.com/de/": "block", "b.com/spam/1": "block", "c.com/": "allow"}


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [f"http://a.com/{lang}/{k}" for lang, n in (("de", 200), ("nl", 200), ("it", 5)) for k in range(n)]
    urls += [f"https://b.com/spam/{k}?q=1" for k in range(100, 400)] + [f"http://b.com/about/{k}" for k in range(100)]
    urls += [f"http://c.com/news/{k}" for k in range(300)] + [None, "", "no scheme/spam/2", "http://b.com/" + "x/" * 5000]
    pages = spark.createDataFrame([(k, u, None, "other") for k, u in enumerate(urls)], SCHEMA).repartition(3)
    found = {r.page_id: r for r in url_templates.judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    return [(u, found[k]) for k, u in enumerate(urls)]


def blocked(verdicts, part):
    return {r.verdict for u, r in verdicts if u and part in u}


def test_branches_without_labels_are_not_blocked(verdicts):
    """A site's blocked language says nothing about its others, however many pages they have."""
    assert blocked(verdicts, "a.com/de/") == {"block"}
    assert blocked(verdicts, "a.com/nl/") == blocked(verdicts, "a.com/it/") == {"allow"}


def test_a_learned_template_blocks(verdicts):
    """The rule decides a third of the spam pages, and their common template the rest."""
    unruled = [r for u, r in verdicts if u and "/spam/3" in u]
    assert len(unruled) == 100 and {(r.rule, r.verdict) for r in unruled} == {(None, "block")}
    assert blocked(verdicts, "b.com/about/") == {"allow"}


def test_odd_urls(spark, verdicts):
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in verdicts[-4:-1]] == [("", "", None, "allow")] * 3
    assert verdicts[-1][1].host == "b.com" and verdicts[-1][1].verdict == "allow"
    assert url_templates.judge_urls(spark.createDataFrame([], SCHEMA), RULES).collect() == []
