"""Main text, hard negatives and token alignment against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.llm import alignment, hard_negatives, main_text
from sparkrec.llm.labelled_pages import PAGES
from sparkrec.session import shared_dir


def test_main_text_of_labelled_pages():
    for page in PAGES:
        inner = "<p>".join(re.findall("<main-text>(.*?)</main-text>", page, re.DOTALL))
        inner = inner.replace("<br>", " ").replace("</td><td>", " ")
        want = [" ".join(re.sub("<.*?>", "", block).split()) for block in re.split("(?=<)", inner)]
        assert main_text.main_text(re.sub("</?main-text>", "", page)) == "\n".join(w for w in want if w)


def test_main_text_of_an_unseen_layout():
    page = """<body><header id=top>Our site</header><div class="ad-slot">Buy this now, it is cheap</div>
    <article class="post has-comments"><h1>One</h1><p>Two &amp; <b>thr</b>ee&nbsp;&lt;b&gt; <script>var a = "</p>";</script>
    <p>four<br>five</p><div class="ad">Buy that too, and soon</div><ul><li>six<li>seven</ul>
    <form><p>Sign here</p></form><p>eight</p><div class="comment">Wrong!</div></article><p>Terms</p>"""
    assert main_text.main_text(page) == "One\nTwo & three <b>\nfour five\nsix\nseven\neight"


def test_best_run_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 9))]
        begin, end = main_text.best_run(scores)
        assert sum(scores[begin:end]) == max(sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1))


def test_odd_pages_keep_their_rows(spark):
    html = [None, "", "plain & simple", "<", "a < b", "<p", '<p class="x>unfinished', "<!-- open", "<script>x", "</p></div>late", "x" * 300_000, "<p>a" * 3_000]
    rows = [(k if k else None, None, h, "clash") for k, h in enumerate(html)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    text = {r.page_id: r.text for r in got.collect()}
    assert [text[k or None] for k in range(len(html))] == [
        "", "", "plain & simple", "<", "a < b", "", "unfinished", "", "", "late", "x" * 300_000, "\n".join("a" * 3_000)
    ]
    assert main_text.extract_main_text(got.limit(0).withColumn("html", F.lit(""))).count() == 0


def negatives_by_brute_force(rows, anchors):
    rows = sorted({i: (i, np.array(v), label) for i, v, label in reversed(rows)}.values(), key=lambda r: r[0])
    for i, v, label in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p]
            yield from ((i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(inside[:5], 1))


@pytest.mark.parametrize("tree_rows, spread", [(16_384, 3), (150, 3), (16_384, 40), (300, 1 << 28)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tree_rows, spread):
    shared_dir(spark)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 20)
    rng = np.random.default_rng(spread)
    rows = [(int(i), rng.integers(-spread, spread, 6).tolist(), int(rng.integers(0, 3))) for i in range(-50, 550)]
    rows += [(600 + i, [spread - 1] * 6, i % 2) for i in range(200)]  # copies
    floats = [(i, [float(x) for x in v], label, "clash") for i, v, label in rows]
    nan, inf = float("nan"), float("inf")
    floats += [(900, None, 1, ""), (901, [nan] * 6, 1, ""), (902, [inf] * 6, 1, ""), (903, [None] * 6, 1, ""), (904, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, "")]
    frame = spark.createDataFrame([*floats, floats[0]], "vec_id long, embedding array<double>, label int, rank string")
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, scale=1.0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == set(negatives_by_brute_force(rows, {i for i, *_ in rows if i % 10 == 0}))
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def aligned_by_brute_force(pair, byte_level, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_level)
    tokenizer.encode_special_tokens = True
    links, figures = [], []
    for text in texts:
        data = f" {text}".encode()
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        at_a, at_b = ([0, *np.cumsum([len(known[i]) for i in ids]).tolist()] for known, ids in ((pair.bytes_a, a), (pair.bytes_b, b)))
        if b"".join(pair.bytes_a[i] for i in a) != data or b"".join(pair.bytes_b[i] for i in b) != data:
            a, b, at_a, at_b = [], [], [0], [0]
        links.append([(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if at_a[i] < at_b[j + 1] and at_b[j] < at_a[i + 1]])
        cuts = sorted(set(at_a) & set(at_b))
        groups = [
            ",".join(str(x) for x, s in zip(a, at_a, strict=False) if s0 <= s < s1) + "|" + ",".join(str(x) for x, s in zip(b, at_b, strict=False) if s0 <= s < s1)
            for s0, s1 in zip(cuts, cuts[1:], strict=False)
        ]
        figures.append([len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    counts = Counter(link for own in links for link in own)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    for own, figure in zip(links, figures, strict=True):
        figure[4:4] = [sum(counts[link] == highest[link[1]] for link in own), sum(counts[link] for link in own)]
    return figures


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
@pytest.mark.parametrize("block_chars, stretch", [(4 << 20, 1_024), (50, 3)])
def test_alignment_matches_brute_force(spark, monkeypatch, block_chars, stretch):
    shared_dir(spark)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(alignment, "_STRETCH", stretch)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(7)
    texts = ["The bridges, again: 12,345!", "", None, " leading  and\n\ttabs ", "naïve Übermut", "漢字と仮名 🙂", "<|endoftext|> <s> <0x41>", "▁ odd", "é\x00", "the the the", "the the the"]
    texts += [" ".join(rng.choice(["bridge", "unbelievable", "é", "42", "xyzzy;"]) for _ in range(60)) for _ in range(6)]
    rows = [(k if k else None, t, -1) for k, t in enumerate(texts)]
    got = {r.doc_id: [*r][1:] for r in alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, n_a int"), *paths).collect()}
    assert [got[k or None] for k in range(len(texts))] == aligned_by_brute_force(alignment.TokenizerPair(*paths), paths[0], [t or "" for t in texts])
    assert got[7] == [0, 0, 0, 0, 0, 0, ""]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(empty, *paths).count() == 0
