"""Collocations against counting every phrase of a small made-up corpus."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltaic.llm import collocations as co

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "É", "the", "a b", "of", "x-1"]
    texts = [None, "", " . ,\n", "one", "the " * 500, "very long text " * 3000 + "."]
    for _ in range(150):
        parts = ["new York city hall" if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(1, 60))]
        texts.append("".join(p + rng.choice([" ", " ", "\t", "  ", ", ", "\n", "!? "]) for p in parts))
    return [(i, t, rng.choice(["en", "en", "de", None, "und"]), 1) for i, t in enumerate(texts + texts[-20:])]


def counted(rows):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def expected(rows, least, top):
    counts, totals = counted(rows)
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in phrases.items():
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize("entries, burst", [(1_000_000, 4096), (40, 3)])
def test_collocations(spark, rows, monkeypatch, entries, burst):
    monkeypatch.setattr(co, "CHUNK", 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long")
    # Small limits, so that hash tables burst and subtrees leave the trie early; the task takes them along.
    task = co._count_task

    def limited(*args):
        def run(batches):
            co.ENTRIES, co.BURST = entries, burst
            yield from task(*args)(batches)

        return run

    monkeypatch.setattr(co, "_count_task", limited)
    found = sorted(map(tuple, co.collocations(docs, least=5, top=40).collect()))
    assert found == expected(rows, 5, 40)


def test_the_trie_bursts_and_releases_whole_subtrees(monkeypatch):
    monkeypatch.setattr(co, "BURST", 4)
    trie, truth, rng = co.HatTrie(4), Counter(), np.random.default_rng(1)
    for _ in range(30):
        windows = np.unique(rng.integers(1, 8, (200, 4)).astype(np.uint32), axis=0)
        truth.update({tuple(w): 2 for w in windows.tolist()})
        trie.add(windows, [2] * len(windows))
    assert len(trie) == len(truth) and any(type(child) is co.Branch for node in trie.root.values() for child in node.values())
    released = dict(zip(map(tuple, (part := trie.take(0.3))[0].tolist()), part[1].tolist()))
    firsts = {w[0] for w in released}
    assert released == {w: n for w, n in truth.items() if w[0] in firsts} and len(firsts) < 7
    left = dict(zip(map(tuple, (part := trie.take())[0].tolist()), part[1].tolist()))
    assert released | left == truth and len(trie) == 0


def test_an_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
