"""Text operators against plain versions of themselves, on made-up rows and small tables."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from examforge.llm import (common, decontamination, label_model, language_id, quality_classifier, quality_rules,
                           repeated_text, secret_scan, tokenizer, toxicity, url_filter)
from examforge.llm.common import components, documents, labels


def made_up_texts(seed: int = 5) -> list[str]:
    """Random words with copies, edited copies, shared passages and periodic texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefg", k=draw.randint(1, 7))) for _ in range(400)]
    out = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=110))
    for text in out[:25]:
        edited = text.split()
        for _ in range(draw.randint(0, 4)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        out.append(" ".join(edited).title() if draw.random() < 0.3 else " ".join(edited))
    out += [t + " " + passage for t in out[30:36]] + ["ab " * 400, "ab " * 300 + "c", "ab", "ab", out[3]]
    return out


@pytest.mark.parametrize("tile", [800, 2])
def test_repeated_text(spark, monkeypatch, tile):
    monkeypatch.setattr(repeated_text, "TILE", tile)
    texts, length = made_up_texts(), 150
    data = [t.encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - length + 1):
            if often[d[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        expected[i] = (len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in repeated_text.remove_repeats(docs, length).collect()}
    assert found == expected


def test_text_beside_a_common_passage_stays(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TILE", 2)
    draw = random.Random(3)
    passage, *own = ["".join(draw.choices("abcdefgh ", k=500)) for _ in range(31)]  # made up
    docs = spark.createDataFrame([(i, t + chr(65 + i) + passage) for i, t in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in repeated_text.remove_repeats(docs, 150).collect()}
    assert found == dict.fromkeys(range(30), len(passage))


@pytest.mark.parametrize("task_edges", [1_000_000, 0])  # 0: busy nodes are kept apart
def test_components(spark, monkeypatch, task_edges):
    monkeypatch.setattr(common, "TASK_EDGES", task_edges)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    edges += [(200, i) for i in range(201, 1500)]  # more than one task takes for a node
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | dict.fromkeys((90, 95, 100), 90) | dict.fromkeys(range(200, 1500), 200)


def test_tokenizer(spark, data_root):
    texts = [r.text for r in documents(spark, f"{data_root}/sf0.001").limit(60).collect()]
    texts += ["", "Hello  WORLD don't we'll 123 4x!!! <|endoftext|> aaaa AAAAAAA", "ΑΣ ΣΣ ς İstanbul ß é é 日本語 \u0001 a\x1cb",
              "🤷‍♂️ ♥ a　b <|startoftext|>x", "²½Ⅷ٣ a_b 's''s", "x" * 3000]
    # Letters of newer releases of Unicode than Python's, between and beside ordinary ones.
    texts += [f"a{c}b {c}1" for c in "".join(tokenizer.newer_letters())[::50]] + ["\u1c89x \ua7cb \ua7ce \U000105d2\u0307"]
    library = Tokenizer.from_file(tokenizer.default_vocabulary())
    codec = tokenizer.TextCodec(tokenizer.default_vocabulary())
    for text in texts:
        ids, decoded = codec.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_base_counts():
    assert quality_rules.text_counts("a b c a b c\nx\n\nx\n\n#1 é")[:5] == (10, 11, 1, 1, 6)


def test_label_model_finds_the_accurate_rules(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(3000):
        good = 1 if draw.random() < 0.7 else -1
        rows.append((*[good if draw.random() < p else -good for p in (0.95, 0.9, 0.85, 0.55)], good))
    votes = spark.createDataFrame(rows, "a int, b int, c int, d int, truth int")
    model = label_model.fit(votes, ["a", "b", "c", "d"])
    assert model.accuracy["a"] > 0.9 and model.accuracy["d"] < 0.65
    right = votes.where((model.probability() > 0.5) == (votes.truth > 0)).count()
    assert right > 0.94 * len(rows)


# Made-up credentials.
SECRETS = ["password = hunter2hunter2x, Token:'abc' api_key=\"ABCDEFGHIJKLMNOP\"", "AKIAABCDEFGHIJKLMN AKIAAB é deadbeefdeadbeef00",
           "token: secret: abcdefghijklmnop", "", "SECRET=0123456789abcdef0123", "no secrets"]


def plain_spans(text: str) -> str:
    kinds = [("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
             ("access", r"AKIA[A-Z0-9]+", 18, 0), ("hex", r"[0-9a-f]+", 16, 0)]
    found = [(m.start(), k, m.end()) for k, (_, regex, least, group) in enumerate(kinds)
             for m in re.finditer(regex, text) if len(m[group]) >= least]
    return ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets_and_ledger(spark):
    ledger = tempfile.mkdtemp(prefix="examforge-test-ledger-")
    docs = spark.createDataFrame(list(enumerate(SECRETS * 2)), "doc_id long, text string")
    found = secret_scan.scan(docs, ledger).select("doc_id", secret_scan.listing("spans").alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {i: plain_spans(t) for i, t in enumerate(SECRETS * 2)}
    seen = spark.read.parquet(ledger)
    assert seen.count() == len(SECRETS)  # each text once, however often it occurs
    more = docs.union(spark.createDataFrame([(99, "new text")], docs.schema))
    assert secret_scan.scan(more, ledger).count() == len(SECRETS) * 2 + 1
    assert spark.read.parquet(ledger).count() == len(SECRETS) + 1  # only the new text was scanned
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, ledger).collect()}
    assert clean[0] == "[secret], Token:'abc' [secret]\"" and clean[5] == "no secrets"


def test_secrets_of_every_document(spark, data_root):
    folder = f"{data_root}/odd"
    expected = {}
    for r in documents(spark, folder).collect():
        found = plain_spans(r.text or "")
        kinds = [span.split(":")[0] for span in found.split(",")]
        expected[r.doc_id] = (*[kinds.count(k) for k in ("assign", "access", "hex")], hashlib.sha256(found.encode()).hexdigest())
    rows = secret_scan.run_secret_scan(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == expected
    assert sum(e[0] for e in expected.values()) > 0


def test_base_counts_of_every_document(spark, data_root):
    folder = f"{data_root}/odd"
    expected = {}
    for r in documents(spark, folder).collect():
        text = r.text or ""
        words, lines = re.findall("[^ \t\n\v\f\r]+", text), [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        often = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if often[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected[r.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                              len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = quality_rules.run_quality_rules(spark, folder).select("doc_id", *columns).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_rules_of_every_url(spark, data_root):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]
    folder = f"{data_root}/odd"
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    for r in url_filter.run_url_filter(spark, folder).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = ("".join(c.lower() if c.isascii() else c for c in parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        assert r.rule == (max(fits)[1] if fits else None) and (not fits or r.verdict == max(fits)[2])


def test_url_rules(spark):
    urls = {"http://a.example.org/es/1": "block", "http://a.example.org/en/12": "block", "http://org/x": "allow",
            "https://x.com/fr/?q": "allow", "https://X.COM/de/1": "block", "http://notcom/de/": "allow",
            "http://x.net/listed/": "block", "https://www.x.net/listed.html?a=1": "block", "http://x.net/other": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.net/listed",)], "url string")
    found = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, listed).collect()}
    assert found == dict(enumerate(urls.values()))


def test_pages_on_unwanted_hosts_are_listed(spark):
    # Made-up hosts: one or more of each category, then ordinary ones that hold such words as parts.
    unwanted = ["lucky-slots.net", "bet.a.org", "mycasino24.com", "nude-pics.net", "ads.b.com", "x.tracking.io",
                "online-pharmacy.biz", "spam1.c.net"]
    wanted = ["downloads.net", "alphabet.com", "essex.gov.uk", "roads.org", "trackside-cafe.com", "adulthood.edu", "a.ad"]
    pages = spark.createDataFrame([(f"http://{h}/x",) for h in unwanted + wanted], "url string")
    found = {r.url for r in url_filter.pages_on_listed_hosts(pages).collect()}
    assert found == {f"http://{h}/x" for h in unwanted}


def test_templates(spark):
    item = spark.createDataFrame([(1, "say Anna has 3 apples and Anna gives 3 kg to Bob today")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "so: say Anna has 3 apples and Anna gives 3 kg to Bob today."),
        (2, "x y Carl has 5 apples and Carl gives 5 kg to Dora today ok"),  # other names and numbers
        (3, "x y Carl has 5 apples and Emil gives 7 kg to Dora today ok"),  # equal slots, unequal values
        (4, "Anna has apples and gives some to Bob")], "doc_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, item).collect()} == {1, 2}


def test_names_with_inner_capitals_and_short_items(spark):
    items = spark.createDataFrame([(1, "today Danny DeVito has 3 apples and Danny gives 3 kg to McCoy now"), (2, "Who was Ada?")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "so today Karl LeBlanc has 5 apples and Karl gives 5 kg to Ng now"),
        (2, "so today Karl LeBlanc has 5 apples and Emil gives 7 kg to Ng now"),  # equal slots, unequal values
        (3, "and who was ada then"), (4, "who was it, Ada?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (3, 2)}


def test_copies_in_other_case_and_long_quotes_are_leaks(spark):
    # Made-up item with many capitalised nouns.
    text = ("der Hund und die Katze sehen den Vogel auf dem Dach und der Mann ruft die Frau aus dem Haus weil das Kind "
            "im Garten den Ball sucht")
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    words = text.split()
    docs = spark.createDataFrame([
        (1, f"so {text.lower()} ok"), (2, text.upper()), (3, "x y " + " ".join(words[4:19]) + " z"),
        (4, " z ".join(" ".join(words[i:i + 9]) for i in (0, 18))), (5, " ".join(words[:9]))], "doc_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, items).collect()} == {1, 2, 3}


def test_leaks_are_found_without_a_broadcast(spark, data_root, monkeypatch):
    docs, items = documents(spark, f"{data_root}/sf0.001"), spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    usual = {tuple(r) for r in decontamination.find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in decontamination.find_leaks(docs, items).collect()} == usual


def test_language_of_held_out_texts(spark, data_root):
    found = language_id.run_language_id(spark, f"{data_root}/sf0.01").join(
        documents(spark, f"{data_root}/sf0.01").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95


def test_toxicity_of_held_out_texts(spark, data_root):
    found = toxicity.run_toxicity(spark, f"{data_root}/sf0.1").join(
        labels(spark, f"{data_root}/sf0.1"), "doc_id").where("held_out and toxic is not null").toPandas()
    assert found.loc[found["toxic"] == 1, "predicted"].mean() > 0.85
    assert found.loc[found["toxic"] == 0, "predicted"].mean() < 0.04


def test_targets_and_speech_count_on_either_side():
    # Made-up sentences; "moron" and "git" are the whole lexicon.
    grammar = toxicity.Grammar({"moro": "insult", "git": "insult"})
    expected = {"I will kill you": "aimed_threat", "you I will kill": "aimed_threat", "to kill time I will ask you": "threat",
                "'moron', he said": "quoted", "he said 'moron'": "quoted", "you are not a moron": "denied",
                "what morons": "insult", "you git": "aimed_insult", "a digital gittern": None}
    for text, finding in expected.items():
        found = [f for f, on in zip(toxicity.FINDINGS, grammar.findings(text), strict=True) if on]
        assert found == ([finding] if finding else []), text


def test_threats_count_without_an_insult(spark):
    # Made-up texts. The same words are a threat only when they are aimed at someone.
    kinds = [("you I will kill", 1), ("to kill time I will ask you", 0), ("a quiet day", 0)]
    docs = spark.createDataFrame([(i, *kinds[i % 3]) for i in range(150)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.where("doc_id < 3"), toxicity.learn(docs)).collect()
    assert {r.doc_id: (r.findings, r.predicted) for r in found} == {0: (["aimed_threat"], 1), 1: (["threat"], 0), 2: ([], 0)}


def test_the_classifier_rejects_bad_texts_and_keeps_good_ones(spark, data_root):
    found = quality_classifier.run_quality_classifier(spark, f"{data_root}/sf0.1").join(
        labels(spark, f"{data_root}/sf0.1"), "doc_id").where("quality is not null").toPandas()
    assert found.loc[found["quality"] == 0, "kept"].mean() < 0.1
    assert found.loc[found["quality"] == 1, "kept"].mean() > 0.99


def test_quality_of_labelled_texts(spark, data_root):
    found = quality_rules.run_quality_rules(spark, f"{data_root}/sf0.01").join(
        labels(spark, f"{data_root}/sf0.01"), "doc_id").where("not base_failed").toPandas()
    assert ((found["quality"] == 1) == found["kept"]).mean() > 0.95
