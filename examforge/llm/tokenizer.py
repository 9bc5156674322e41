"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton starts as one state that reads any single symbol. Merges are added in
order of rank. The gadget of a merge (u, v) -> w takes the arc v away from the state
reached by u and puts an arc w where u then v could be read. A state is therefore known
by the token that led to it, and the arcs of the state after w are those that the state
after v had when w was added. That makes every arc computable on its own, so the table
is filled as words need it instead of holding tens of thousands of arcs per state.

A path through the automaton is the one tokenisation that the merges produce. Encoding
walks a word once and keeps, for every position, the token that ends there; decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from examforge.llm.common import documents, texts

END = "</w>"


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Encodes words (bytes) to token ids by table-driven transitions."""

    #: Prefixes whose state is kept; beyond it the table starts anew.
    STATES = 300_000
    #: Bytes from which a word's states are kept by position.
    LONG = 100

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        self.labels = [""] * size
        for token, i in vocabulary.items():
            self.labels[i] = token
        self.left, self.right, self.rank = list(range(size)), list(range(size)), [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        letters = byte_letters()
        # Tokens by their bytes: those inside a word, and those that end it.
        self.inner: dict[bytes, int] = {}
        self.last: dict[bytes, int] = {}

        def add(token: str, i: int) -> None:
            ends = token.endswith(END) and token != END
            data = bytes(letters[c] for c in (token[:-len(END)] if ends else token))
            (self.last if ends else self.inner)[data] = i

        made = {a + b for a, b in merges}
        for token, i in vocabulary.items():
            if token not in made:
                add(token, i)
        for rank, (a, b) in enumerate(merges):
            u, v, w = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self._arc(u, v, rank):  # else no path reads u then v any more, and w is never made
                self.left[w], self.right[w], self.rank[w] = u, v, rank
                add(a + b, w)
            self.merged[u, v] = rank
        self.longest = max(map(len, [*self.inner, *self.last]))
        self.sizes = [0] * size
        for data, i in self.inner.items():
            self.sizes[i] = len(data)
        self.states: dict[bytes, int] = {}

    def _arc(self, state: int, token: int, before: int) -> bool:
        """Whether the state after ``state`` had an arc ``token`` before merge ``before``."""
        while True:
            if self.merged.get((state, token), before) < before:
                return False
            since, made = self.rank[state], self.rank[token]
            if since < 0 and made < 0:
                return True
            if since > made:  # the state was copied from the one after its right half
                before, state = since, self.right[state]
            else:  # the arc was put where its left half could be read; equal merges go left first
                before, token = made + 1, self.left[token]

    def _state(self, prefix: bytes) -> int:
        """The state after reading ``prefix``: the last token of its tokenisation."""
        state = self.states.get(prefix)
        if state is None:
            if len(self.states) >= self.STATES:
                self.states.clear()
            state = self.states[prefix] = self._step(prefix, self.inner)[0]
        return state

    def _step(self, data: bytes, tokens: dict[bytes, int]) -> tuple[int, int]:
        """The last token of ``data`` and where it starts: the longest one with an arc to it."""
        token = tokens.get(data)
        if token is not None:
            return token, 0
        known, arcs = self.states.get, self.arcs
        for start in range(max(1, len(data) - self.longest), len(data)):
            token = tokens.get(data[start:])
            if token is None:
                continue
            prefix = data[:start]
            state = known(prefix)
            step = (self._state(prefix) if state is None else state, token)
            fits = arcs.get(step)
            if fits is None:
                fits = arcs[step] = self._arc(*step, len(self.labels))
            if fits:
                return token, start
        raise ValueError(f"the vocabulary has no token for {data[-1:]!r}")

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word."""
        if len(word) > self.LONG:
            return self._encode_long(word)
        token, start = self._step(word, self.last)
        out = [token]
        while start:
            token = self._state(word[:start])
            out.append(token)
            start -= self.sizes[token]
        return out[::-1]

    def _encode_long(self, word: bytes) -> list[int]:
        """``encode`` with the states kept by position, since prefixes of long words add up."""
        states, sizes = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            tokens = self.inner if end < len(word) else self.last
            for start in range(max(0, end - self.longest), end):
                token = tokens.get(word[start:end])
                if token is None:
                    continue
                step = (states[start], token)
                if start and step not in self.arcs:
                    self.arcs[step] = self._arc(*step, len(self.labels))
                if not start or self.arcs[step]:
                    states[end], sizes[end] = token, end - start
                    break
        out, end = [], len(word)
        while end:
            out.append(states[end])
            end -= sizes[end]
        return out[::-1]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined as the vocabulary's library joins tokens."""
        return " ".join(self.labels[i] for i in ids)


def ranges(characters: str) -> str:
    """The inside of a pattern's set that holds ``characters`` (sorted)."""
    codes = np.array([*map(ord, characters)])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs if len(run))


def newer_letters() -> tuple[str, str]:
    """Letters and digits that Python's character tables lack, and those of them that vocabularies lack too.

    Vocabularies are read by the character tables of the tokenizers library, which belong to
    another release of Unicode than Python's and those of ``regex``.
    """
    unassigned = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn"]
    newer = "".join(regex.findall(r"[\p{L}\p{N}]+", "".join(unassigned)))
    known = normalizers.Replace(Regex(r"[^\p{L}\p{N}]+"), "").normalize_str(newer)
    return newer, "".join(sorted(set(newer) - set(known)))


class TextCodec:
    """Splits whole texts as the vocabulary file says, and encodes and decodes them."""

    #: Stretches of text kept with their codes; beyond it the table starts anew.
    WORDS = 400_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] != END or not split["invert"]:
            raise ValueError(f"{path} is not a lower-casing word-end vocabulary")
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]])
        newer, unknown = newer_letters()
        pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        if unknown:  # every set of characters leaves them out
            pattern = pattern.replace("]", f"--[{ranges(unknown)}]]")
        self.words = regex.compile(pattern, regex.VERSION1).findall
        self.newer = regex.compile(f"[{ranges(newer)}]").search if newer else lambda chunk: None
        self.normalize_newer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.packed = [i.to_bytes(4, "little") for i in range(1 + max(len(self.automaton.labels), *self.special.values()))]
        self.codes: dict[str, tuple[bytes, str]] = {}

    def _code(self, chunk: str) -> tuple[bytes, str]:
        """Ids (little-endian, 32 bits each) and labels of the words in one stretch of text."""
        plain = chunk if chunk.isascii() or not self.newer(chunk) else self.normalize_newer(chunk)
        words = (plain,) if plain.isalpha() else self.words(plain)
        ids = [i for word in words for i in self.automaton.encode(word.encode("utf-8", "surrogatepass"))]
        if len(self.codes) >= self.WORDS:
            self.codes.clear()
        code = self.codes[chunk] = (b"".join([self.packed[i] for i in ids]), self.automaton.decode(ids))
        return code

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (little-endian, 32 bits each) and decoded text of a whole text.

        Words never span a space, so codes are kept for the stretches between spaces.
        """
        found = []
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append((self.packed[self.special[part]], part))
                continue
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            chunks = plain.lower().replace("\n", " ").split(" ")
            codes = list(map(self.codes.get, chunks))
            if None in codes:
                codes = [code or self._code(chunk) for code, chunk in zip(codes, chunks, strict=True)]
            found += codes
        ids, labels = zip(*found, strict=True)
        return b"".join(ids), " ".join(labels if all(labels) else filter(None, labels))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded text of every whole text.

    ``vocabulary`` is a path that every executor can open. Null and empty texts have no ids
    and decode to an empty text; repeated rows each get a row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary)
        for batch, values in texts(batches):
            for start in range(0, len(batch), 500):
                rows = [codec.encode(t or "") for t in values[start:start + 500]]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[start:start + 500],
                    "ids": [np.frombuffer(ids, dtype="<u4").astype("int32") for ids, _ in rows],
                    "decoded": [decoded for _, decoded in rows]})

    return docs.select("doc_id", "text").mapInPandas(run, f"{_id(docs)}, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every whole text.

    The digests cover the ids as little-endian unsigned 32-bit integers and the decoded text
    as UTF-8, so two runs or two tokenizers can be compared without storing their output.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary)
        for batch, values in texts(batches):
            rows = []
            for text in values:
                ids, decoded = codec.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run, f"{_id(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


_CODECS: dict[str, TextCodec] = {}


def _codec(path: str) -> TextCodec:
    """One compiled automaton per Python worker."""
    if path not in _CODECS:
        _CODECS[path] = TextCodec(path)
    return _CODECS[path]


def _id(docs: DataFrame) -> str:
    return "doc_id " + docs.schema["doc_id"].dataType.simpleString()


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return encoding_digests(documents(spark, tables_dir), default_vocabulary())
