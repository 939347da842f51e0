"""Quality rules, toxicity, page text, token counts and piece encoding on small made-up inputs."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import html_text, piece_encoding, quality_rules, token_counts, toxicity
from tests.llm.corpus_rows import documents, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text: str) -> tuple[int, ...]:
    found, seen, repeated_lines, covered = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
    counts = Counter(windows)
    for k, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(k, k + 5))
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_measures_match_brute_force(spark):
    texts = [*odd_texts(), (400, "a b\nc|d\na b\n a b\n\nc|d"), (401, "x y z # 1 " * 9), (402, "é\n" * 4)]
    rows = quality_rules.judged_documents(documents(spark, texts)).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((str(i), *_measures(t or "")) for i, t in texts)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)


def test_documents_of_shared_lines_only_are_depleted(spark):
    menu = "home about contact imprint terms privacy help login search more"
    texts = [(i, f"{menu}\n{' '.join(words(i, 30, 9999))}") for i in range(40)]
    copied = "\n".join(" ".join(words(70 + i, 12, 9999)) for i in range(5))
    texts += [(100, f"{menu}\nleft over"), *((200 + i, copied) for i in range(40))]
    rows = {r.doc_id: r for r in quality_rules.judged_documents(documents(spark, texts, sources=1)).collect()}
    assert not rows[100].kept and not rows[100].base_failed and rows[100].boilerplate_words == 10
    # Own text saves a document, and so does being one of many copies of a good one.
    assert all(r.kept for i, r in rows.items() if i != 100)


def test_pages_of_mostly_shared_lines_are_depleted(spark):
    menu = [" ".join(words(i, 6, 9999)) for i in range(40)]
    texts = [(i, "\n".join([*menu, f"own{i} line"])) for i in range(300)]
    texts += [(1000 + i, " ".join(words(500 + i, 30, 9999))) for i in range(300)]
    docs = documents(spark, texts).withColumn("source", F.lit("s"))
    rows = quality_rules.judged_documents(docs).collect()
    assert all(r.boilerplate_words == (240 if r.doc_id < 1000 else 0) and r.kept == (r.doc_id >= 1000) for r in rows)
    # Half of the documents hold the menu; a share of more than that is asked for only up to the highest limit.
    assert all(r.kept for r in quality_rules.judged_documents(docs, line_share=0.6).collect())
    rows = quality_rules.judged_documents(docs, line_share=0.6, line_documents_most=250).collect()
    assert all(r.kept == (r.doc_id >= 1000) for r in rows)


def test_furniture_is_taken_out_of_texts(spark):
    menu = "home about contact imprint terms privacy help login search more"
    own = {i: " ".join(words(i, 30, 9999)) for i in range(40)}
    texts = [(i, f"{menu}\n \n{own[i]}\n{menu.upper()}\nend {i}") for i in own]
    docs = documents(spark, [*texts, texts[0], (100, f"{menu}\nleft over"), (101, None)]).withColumn("source", F.lit("s"))
    rows = quality_rules.cleaned_documents(docs)
    assert rows.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in rows.collect()) == [(i, f" \n{own[i]}\nend {i}") for i in own]
    judged = quality_rules.judged_documents(docs).filter("doc_id < 40").collect()
    assert len(judged) == 41 and all(r.boilerplate_words == 20 for r in judged)


def test_toxicity_on_held_out_documents(spark):
    insults = ["vileword", "nastyword", "badword"]  # made up for this test
    texts = [(i, " ".join([*words(i, 40), *(insults[:1 + i % 3] if i % 5 == 0 else [])])) for i in range(600)]
    docs = documents(spark, [*texts, (9000, None), (None, "")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs.filter("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)])
    assert right > 0.95
    assert toxicity.train_toxicity(docs, labels.limit(0)).weights.max() == 0


@pytest.mark.parametrize("share", [0.4, 0.7])
def test_toxicity_where_much_text_is_toxic(spark, share):
    texts = [(i, " ".join([*words(i, 40), *(["vileword"] if i % 10 < 10 * share else [])])) for i in range(900)]  # made up for this test
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 < 10 * share)) for i in range(600)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs.filter("doc_id < 600"), labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 10 < 10 * share) for i in range(600, 900)]) > 0.95


def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><ul><li>Home</ul></nav><div id="cookie-notice">We use cookies</div>
      <div class="post"><h1>Big &amp; small</h1><p>First&nbsp;long   paragraph with <b>bold</b> words.<br>Next line
      <p>Short.</p><script>var t="</p>";</script><aside>Related</aside></div>
      <section class="comments"><p>A long comment that says a lot about nothing in particular.</p></section>
      <form>Name</form><footer>2020</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Big & small\n\nFirst long paragraph with bold words. Next line\n\nShort.")
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("plain <text") != ""


def test_names_do_not_drop_the_article():
    body = "<p>A first paragraph that is long enough to count.</p><p>A second paragraph that is as long as that.</p>"
    text = "A first paragraph that is long enough to count.\n\nA second paragraph that is as long as that."
    comments = '<div class="comments"><article class="comment-body"><p>Well said, I think.</p></article></div>'
    assert html_text.main_text(f'<article class="post category-social">{body}</article>{comments}') == text
    assert html_text.main_text(f'<div class="content with-sidebar">{body}<div class="sidebar">Links</div></div>') == text
    assert html_text.main_text(f'<form><div class="search-page"><article>{body}</article></div></form>') == text
    assert html_text.main_text(f'<article>{body}<section id="related-work"><p>Others did this before.</p></section>'
                               '<div class="share">Send</div></article>') == f"{text}\n\nOthers did this before."


def test_whole_article_around_a_long_part():
    long = "".join(f"<p>{' '.join(words(i, 60))}</p>" for i in range(5))
    parts = ["Title", "A lead paragraph.", *(" ".join(words(i, 60)) for i in range(5)), "A closing paragraph."]
    for part in (f"<div>{long}</div>", f"<table><tr><td>{long}</td></tr></table>"):
        inner = f"<h1>Title</h1><p>A lead paragraph.</p>{part}<p>A closing paragraph.</p>"
        for tag in ("article", "main"):
            page = f"<body><div>Site name</div><{tag}>{inner}</{tag}><div>Imprint</div></body>"
            assert html_text.main_text(page).split("\n\n") == parts
    # Without an article element, every cluster of content counts, however small its share.
    second = " ".join(words(9, 60))
    page = f"<body><div><div>{long}</div><div><p>{second}</p></div></div><footer>Imprint</footer></body>"
    assert html_text.main_text(page).split("\n\n") == [*parts[2:7], second]


def test_ratios_find_the_article_on_pages_of_plain_blocks(monkeypatch):
    # A made-up page whose elements and names say nothing about what they hold.
    long = " ".join(["Words that tell a story go on and on."] * 12)
    links = "".join(f"<div><a href=/{i}><b>Part {i}</b></a></div>" for i in range(12))
    page = (f"<body><div>{links}</div><div><h2>The title</h2><div>It was late.</div><div>{long}</div><div>{long}</div>"
            f"<div>So it ended.</div></div><div>{links}</div></body>")
    assert html_text.main_text(page) == "\n\n".join(["The title", "It was late.", long, long, "So it ended."])
    monkeypatch.setattr(html_text, "_smoothed", np.ones_like)  # without the ratios, links are as good as text
    assert "Part 3" in html_text.main_text(page)


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, "u", None), (None, None, "<p>a"), (1, "u", None)],
                                  "page_id bigint, url string, html string")
    assert sorted(r.text for r in html_text.extracted_texts(pages).collect()) == ["", "", "a"]


def test_token_counts_over_block_borders(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 0, 8, 9, 1, 2, 3, 4, 5, 0], "b": [1, 2, 3], "c": [0], "d": []}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype="<u2").tobytes())
    for block in (1, 3, 100):
        blocks = token_counts.token_blocks(spark, str(tmp_path), block_tokens=block)
        rows = token_counts.document_token_counts(blocks, separator=0, block_tokens=block).collect()
        got = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.closed) for r in rows)
        assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("a", 3, 6, 7, True),
                       ("b", 0, 0, 3, False), ("c", 0, 0, 0, True)]


def test_token_file_too_large_to_load(spark, tmp_path):
    with open(tmp_path / "large file", "wb") as file:  # sparse: zeros take no space on the disk
        file.truncate((1 << 31) + 10)
    (tmp_path / "small").write_bytes(bytes(6))
    blocks = token_counts.token_blocks(spark, str(tmp_path), block_tokens=1 << 23)
    rows = blocks.selectExpr("file", "block", "length(tokens) AS size").collect()
    assert sorted((r.file[-5:], r.block, r.size) for r in rows) == [
        *((" file", i, 1 << 24) for i in range(128)), (" file", 128, 10), ("small", 0, 6)]


def test_best_paths_match_brute_force(spark):
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.2, "abc": -4.0, "bc": -1.0, "c": -3.0, " ": -1.0, " a": -1.2}
    model = piece_encoding.PieceModel([*pieces], [*pieces.values()], byte_zero=len(pieces))

    def score(path):
        return sum(pieces[p] for p in path)

    def paths(word):
        return [[]] if not word else [[p, *rest] for p in pieces if word.startswith(p) for rest in paths(word[len(p):])]

    texts = ["abc", "aabcb", "cab", "abab abc", "bcbc"]
    docs = documents(spark, list(enumerate(texts)))
    for r in piece_encoding.encoded_texts(docs, model).collect():
        found = [[*pieces][i] for i in r.ids]
        parts = re.findall(" *[^ ]+", " " + texts[r.doc_id])
        assert "".join(found) == " " + texts[r.doc_id]
        assert abs(score(found) - sum(max(map(score, paths(w))) for w in parts)) < 1e-9


def test_long_runs_have_the_best_path(spark):
    pieces = {"a": -3.0, "b": -3.0, "c": -3.0, "abc": -1.0, "日": -3.0, "本": -3.0, "語": -3.0, "日本語": -1.0, " ": -1.0}
    names = [*pieces]
    model = piece_encoding.PieceModel(names, [*pieces.values()], byte_zero=len(pieces))
    texts = ["abc" * 200, "日本語" * 100, "c" + "abc" * 50 + "é" + "日本語" * 40]
    expected = [[" ", *["abc"] * 200], [" ", *["日本語"] * 100], [" ", "c", *["abc"] * 50, 0xC3, 0xA9, *["日本語"] * 40]]
    for limit in (piece_encoding.BROADCAST_BYTES, 0):
        for r in piece_encoding.encoded_texts(documents(spark, list(enumerate(texts))), model, limit).collect():
            assert [names[i] if i < len(names) else i - len(names) for i in r.ids] == expected[r.doc_id]


def test_round_trip_of_both_ways_to_encode(spark):
    model = piece_encoding.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark, odd_texts())
    for limit in (piece_encoding.BROADCAST_BYTES, 0):
        decoded = piece_encoding.decoded_texts(piece_encoding.encoded_texts(docs, model, limit), model)
        assert (sorted((str(r.doc_id), r.text) for r in decoded.collect())
                == sorted((str(i), t or "") for i, t in odd_texts()))
    assert piece_encoding.encoded_texts(docs.limit(0), model).count() == 0


def test_long_texts_are_encoded_in_little_memory_with_many_words(spark):
    model = piece_encoding.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = " ".join(f"word{i}" for i in range(40_000))
    docs = documents(spark, [(1, text), (2, "short"), (2, "short"), (None, None)])
    few, many = (sorted((str(r.doc_id), r.ids) for r in piece_encoding.encoded_texts(docs, model, limit).collect())
                 for limit in (piece_encoding.BROADCAST_BYTES, 0))
    assert few == many and len(few) == 4


def test_edges_of_words_are_not_collected_into_rows(spark):
    """Paths of many words are found together, and equal those of the loop for long words."""
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.5, "abc": -4.0, "bc": -1.0, " ": -1.0, " a": -2.0, "é": -2.0}
    model = piece_encoding.PieceModel([*pieces], [*pieces.values()], byte_zero=len(pieces))
    texts = ["a", "ab", " abc", "ababab", "x", "é日", "\U0001f600abc\x00", "bc" * 40, "abcx" * 20]
    rows = spark.createDataFrame([*enumerate(texts)], "word_id bigint, word string")
    found = piece_encoding.encoded_words(rows, model)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    known = [(p, i, s) for i, (p, s) in enumerate(pieces.items())]
    by_loop = piece_encoding._long_words(rows, known, 3, min(pieces.values()) - piece_encoding.UNKNOWN_PENALTY, len(pieces))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, by_loop.collect()))
