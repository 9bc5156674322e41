"""MinHash near-duplicates against a plain comparison of all sets, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from examforge.llm import near_duplicates


def edited(draw: random.Random, text: str, words: list[str], edits: int) -> str:
    out = text.split()
    for _ in range(edits):
        out[draw.randrange(len(out))] = draw.choice(words)
    return " ".join(out)


def made_up_texts() -> list[str | None]:
    """Random words: copies, chains of edited copies, a large group, and a passage in unrelated texts."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefg", k=draw.randint(2, 7))) for _ in range(500)]
    out = [" ".join(draw.choices(words, k=draw.randint(1, 200))) for _ in range(40)]
    out += [edited(draw, t, words, draw.randint(0, 5)) for t in out[:30]]
    base = " ".join(draw.choices(words, k=150))
    out += [edited(draw, base, words, 4) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=80))
    out += [passage + " " + " ".join(draw.choices(words, k=80)) for _ in range(30)]
    chain = base
    for _ in range(8):  # each like the last one, but not like the first
        chain = edited(draw, chain, words, 5)
        out.append(chain.upper())
    return [*out, None, "", " \n", "one", "One", "two words", "two words"]


def plain(texts: list[str | None]) -> dict:
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:], w[2:], w[3:], strict=False)) if len(w) > 3 else {tuple(w)} - {()})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                i, j = sorted((find(a), find(b)))
                root[j] = i
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


# The small ones put large groups into several blocks and large buckets into one cluster.
@pytest.mark.parametrize("tile, bucket", [(500, 4000), (7, 10)])
def test_near_duplicates(spark, monkeypatch, tile, bucket):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    monkeypatch.setattr(near_duplicates, "BUCKET", bucket)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest string, component int")
    found = near_duplicates.near_duplicates(docs, words=4, percent=80).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(texts)


def test_odd_rows(spark):
    texts = ["some words that are here twice " * 3] * 2 + ["y" * 100_000, "long text " * 20_000]
    data = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id is not None)
    assert found == [(0, 0, True), (0, 0, True), (1, 0, False), (2, 2, True), (3, 3, True)]
    assert near_duplicates.near_duplicates(docs).where("doc_id is null and kept and component_id is null").count() == 2
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_the_similarity():
    draw = np.random.default_rng(4)
    shared, rest = draw.integers(0, 1 << 63, (2, 200, 240), dtype=np.uint64)
    equal = [np.mean(near_duplicates.signature(s) == near_duplicates.signature(np.concatenate([s[:210], r[:22]])))
             for s, r in zip(shared, rest, strict=True)]
    assert abs(np.mean(equal) - 210 / 262) < 0.01


def test_posterior_bound():
    for hashes in (32, 180):
        least = near_duplicates.least_matches(hashes, 80)
        s = np.linspace(0, 1, 100_001)[1:-1]
        for matches, kept in ((least, True), (least - 1, False)):
            density = np.exp(matches * np.log(s) + (hashes - matches) * np.log(1 - s) + hashes)
            assert (density[s >= 0.8].sum() / density.sum() >= near_duplicates.MISS) == kept
