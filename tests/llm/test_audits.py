"""Source divergence, address rules and conversation repair against brute force. All rows are made up."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from reelscope.llm import conversation_repair, source_divergence, url_filter
from tests.llm.corpus_rows import documents, odd_texts

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _divergence(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = Counter()
        for other in groups:
            if other[0] == lang:
                whole.update(counts[other])

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own, usual = shares(counts[lang, source]), shares(whole)
        pairs = []
        for other in groups:
            if other[0] == lang and other != (lang, source):
                theirs = shares(counts[other])
                pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other[1].encode()))
        terms = [(-((own[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept
                 if counts[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top", [(3, 200), (2, 5), (1000, 5)])
def test_source_divergence_matches_brute_force(spark, min_docs, top):
    texts = odd_texts() + [(100 + i, t) for i, t in enumerate(["Élan élan ELAN wörter, wörterbuch", "wörterbuch élan"] * 3)]
    docs = documents(spark, texts, sources=4).selectExpr("*", "1 AS term", "2 AS slot")
    docs = docs.selectExpr("* EXCEPT (lang)", "CASE WHEN doc_id % 4 = 0 THEN NULL WHEN doc_id % 2 = 0 THEN 'de' ELSE lang END AS lang")
    found = source_divergence.source_divergence(docs, min_docs, top).collect()
    assert sorted(map(tuple, found)) == _divergence([(r.lang, r.source, r.text) for r in docs.collect()], min_docs, top)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


PAGES = [
    (1, "http://a.org/x", None), (2, "https://shop.bad.net/p#top", ""), (3, None, "<p>"), (4, "no address", "<p>"),
    (5, "http://mirror.org/1", '<link href="HTTPS://shop.bad.net/p" rel="Canonical nofollow">'),
    (6, "http://old.org/1", '<meta http-equiv="Refresh" content="0; URL=\'http://mirror.org/1#part\'">'),
    (7, "http://x.org/a/b", '<base href="/c/"><link rel=canonical href="d?x=1&amp;y=2">'),
    (8, "http://x.org/c/d?x=1&y=2", '<link rel=canonical href="http://elsewhere.bad.net/">'),
    (9, "http://y.org/1", '<!-- <link rel=canonical href="http://bad.net/"> -->'),
    (10, "http://copy.org/1", '<link rel=canonical href="http://ok.bad.net/free/1">'),
    (11, "http://copy.org/2", '<link rel=canonical href="http://ok.bad.net/free/1">'
                              '<meta http-equiv=refresh content="5;url=http://bad.net/all">'),
    (12, "http://bad.net/all", None), (12, "http://bad.net/all", None), (13, "http://notbad.net/", None),
    (14, "http://BAD.net?x", None), (15, "ftp://bad.net/free/", '<link rel=canonical href="http://[">'),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(*p, "clash", 1) for p in PAGES],
                                  "page_id bigint, url string, html string, component string, rule int")
    rules = [("block", "bad.net/"), ("allow", "ok.bad.net/free/"), ("block", "ok.bad.net/fr"), ("allow", "bad.net/free/")]
    found = url_filter.url_verdicts(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(PAGES)
    assert got == {
        1: ("a.org", "/x", None, "allow"), 2: ("shop.bad.net", "/p", "bad.net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("mirror.org", "/1", None, "block"), 6: ("old.org", "/1", None, "block"),  # aliases of page 2
        7: ("x.org", "/a/b", None, "block"), 8: ("x.org", "/c/d", None, "block"),  # by an address outside the table
        9: ("y.org", "/1", None, "allow"),
        10: ("copy.org", "/1", None, "allow"), 11: ("copy.org", "/2", None, "allow"),  # an allowed alias outweighs
        12: ("bad.net", "/all", "bad.net/", "block"), 13: ("notbad.net", "/", None, "allow"),
        14: ("bad.net", "", None, "allow"), 15: ("bad.net", "/free/", "bad.net/free/", "allow")}
    assert url_filter.url_verdicts(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.url_verdicts(pages, []).collect()} == {"allow"}


def _cheapest(turns):
    """All repairs in order of cost, then letters, from a queue."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, made = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        for role in "ua":
            if re.fullmatch("(s?(ua)*u?)?", made + role) and len(made) < len(turns) * 2 + 2:
                heapq.heappush(queue, (cost + 3, audit + "I", i, made + role))
        if i < len(turns):
            initial, useless, truncated = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, made))
            if not useless:
                for letter, role, price in (("K", initial, 0), ("R", "u", 3), ("R", "a", 3)):
                    if re.fullmatch("(s?(ua)*u?)?", made + role):
                        heapq.heappush(queue, (cost + price + 3 * truncated, audit + letter, i + 1, made + role))


def test_cheapest_edits_match_exhaustive_search():
    pick = random.Random(7)
    for _ in range(300):
        turns = [conversation_repair.Turn(pick.choice("suaaut"), pick.random() < 0.15, pick.random() < 0.2)
                 for _ in range(pick.randrange(7))]
        assert conversation_repair.cheapest_edits(turns) == _cheapest(turns), turns


def test_long_conversations_cost_the_same_in_strides(monkeypatch):
    pick = random.Random(8)
    turns = [conversation_repair.Turn("ua"[i % 2] if pick.random() < 0.8 else "u", pick.random() < 0.1, pick.random() < 0.1)
             for i in range(300)]
    found = conversation_repair.cheapest_edits(turns)
    monkeypatch.setattr(conversation_repair, "STRIDE", 1000)
    assert conversation_repair.cheapest_edits(turns) == found


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello. "), (1, 4, "user", "More?"), (1, 4, "user", "More?"),
            (2, None, "system", "Be kind!"), (2, 1, None, "what"), (2, 2, "assistant", None), (None, 1, "user", "Yes.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, told string, cost int")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id bigint")
    found = {r.conv_id: r for r in conversation_repair.repaired_conversations(turns, ids).collect()}
    assert set(found) == {1, 2, 3, None}
    one, two = found[1], found[2]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 0, 1)
    assert (one.cost, one.audit) == (7, "KKKDI")
    assert [(t.role, t.text) for t in one.turns] == [("user", "Hi."), ("assistant", "Hello. "), ("user", "More?"), ("assistant", "")]
    assert (two.gaps, two.blank, two.truncated, two.illegal, two.cost, two.audit) == (0, 1, 1, 2, 12, "DDD")
    assert (found[3].cost, found[3].audit, found[3].turns) == (0, "", [])
    assert conversation_repair.repaired_conversations(turns.limit(0)).count() == 0
