"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a tokenizer file define, in their order, a deterministic automaton
whose arcs are labelled with tokens: the gadget of a merge ``(a, b)`` takes the arc ``b`` out
of the state that ``a`` leads to, and adds an arc ``ab`` that leads where ``b`` leads. In the
finished automaton exactly one path spells each word, and its arc labels are the tokens.
The whole table would hold nearly every pair of tokens, so arcs are worked out when first met, and a
bounded number of them is kept. Encoding follows the longest arc over a pre-split word and steps back
from dead ends; decoding emits arc labels.

Null texts count as empty and have no tokens. The strings of special tokens found in a text
become those tokens, as the tokenizer file asks for.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
CACHED = 400_000
KEPT_ARCS = 500_000  # some 80 MB in each worker
BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010ffff]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class MergeAutomaton:
    """The deterministic automaton left by the gadgets of all merges, applied one after the other.

    The state that arc ``u`` leads to is named ``u``; ``START`` is the first state. Gadget number
    ``m``, of the merge ``(a, b)``, takes the arc ``b`` out of state ``a``. It adds the arc ``ab`` to
    every state that has the arc ``a`` just then, and state ``ab`` begins as a copy of state ``b``.
    So an arc's presence follows from the gadgets of its left parts and of the state's right
    parts, in the order of their numbers. Arcs are worked out when first met, and kept until there are ``KEPT_ARCS``.
    """

    START = -1

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.labels = {at: token for token, at in vocabulary.items()}
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # of a merged token: left, right, its gadget's number
        for number, (a, b) in enumerate(merges, 1):
            left, right, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if merged in self.parts:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.gadgets[left, right] = number
            self.parts[merged] = (left, right, number)
        self.arcs: dict[tuple[int, int], bool] = {}
        self.spellings: dict[str, tuple[int, int]] = {}  # prefix -> tokens spelled so inside and at the end of a word
        for token, at in vocabulary.items():
            body = token.removesuffix(WORD_END) or token
            for stop in range(1, len(body)):
                self.spellings.setdefault(body[:stop], (-1, -1))
            inner, last = self.spellings.get(body, (-1, -1))
            self.spellings[body] = (inner, at) if body != token else (at, last)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the arc ``token`` leaves ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[state, token] = not self._taken_out(state, token)
        return known

    def _taken_out(self, state: int, token: int) -> bool:
        until = len(self.gadgets)
        while True:
            own, before = state, until + 1
            while True:
                number = self.gadgets.get((own, token))
                if number is not None and number <= until and number < before:
                    return True
                if own not in self.parts:
                    break
                _, own, made = self.parts[own]
                before = min(before, made)
            if token not in self.parts:
                return False
            token, _, until = self.parts[token]

    def _spelled(self, word: str, start: int) -> list[tuple[int, int]]:
        """The tokens spelled from ``start`` on, shortest first, and where each ends."""
        found, n = [], len(word)
        for stop in range(start + 1, n + 1):
            tokens = self.spellings.get(word[start:stop])
            if tokens is None:
                break
            if (token := tokens[stop == n]) >= 0:
                found.append((token, stop))
        return found

    def encode(self, word: str) -> list[int]:
        """Tokens of one pre-split word, written in byte letters.

        Takes the longest arc first and steps back from dead ends. Only one path spells a word,
        so a position found dead stays dead, and the walk is linear in the word's length.
        """
        path, choices, dead, n = [self.START], [self._spelled(word, 0)], set(), len(word)
        starts, has_arc = [0], self.has_arc
        while starts[-1] < n:
            here = path[-1]
            while choices[-1]:
                token, stop = choices[-1].pop()
                if stop not in dead and has_arc(here, token):
                    path.append(token)
                    starts.append(stop)
                    choices.append(self._spelled(word, stop) if stop < n else [])
                    break
            else:
                dead.add(starts.pop())
                path.pop()
                choices.pop()
        return path[1:]

    def decode(self, tokens: list[int]) -> str:
        """The arc labels of ``tokens``, parted by spaces."""
        return " ".join([self.labels[t] for t in tokens])


def characters(category: str, size: int) -> str:
    """The code points below ``size`` of a Unicode category such as ``L``, as ranges for a regular expression."""
    codes = [c for c in range(size) if unicodedata.category(chr(c))[0] == category]
    ends = [i for i, (a, b) in enumerate(pairwise([*codes, -1])) if b != a + 1]
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b]:08x}" for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False))


def word_pattern(size: int) -> re.Pattern[str]:
    """Contraction endings, runs of letters, single digits, and runs of what is left, but for white space."""
    letters, digits = characters("L", size), characters("N", size)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{space}{letters}{digits}]+")


def _as_bytes(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}i", *tokens)


class Known(dict):
    """Token ids of the words met last, as bytes."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Codec:
    """Splits texts into words as the tokenizer file asks for, and encodes and decodes them."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = json.loads(tokenizer_json)
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        model = tokenizer["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]])
        self.automaton.labels |= {at: token for token, at in special.items()}
        self.special = special
        self.specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words, self.plane_words = word_pattern(0x110000), word_pattern(0x10000)
        self.letters = byte_letters()
        self.known_words = Known(self._encode_word)

    def _split(self, text: str) -> list[str]:
        # lower-casing goes letter by letter, so a final capital sigma gets no form of its own
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # the ranges beyond the first plane are slow to look through, and few texts need them
        return (self.words if BEYOND_FIRST_PLANE.search(plain) else self.plane_words).findall(plain)

    def _encode_word(self, word: str) -> bytes:
        return _as_bytes(self.automaton.encode("".join([self.letters[b] for b in word.encode("utf-8", "replace")])))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        found: list[bytes] = []
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                found.append(_as_bytes([self.special[part]]))
            else:
                found += map(self.known_words.__getitem__, self._split(part))
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, tokens: np.ndarray) -> str:
        """The text that the ids stand for: lower case, with word ends marked and tokens parted by spaces."""
        return self.automaton.decode(tokens.tolist())


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """The compiled automaton, which a worker process keeps for its later tasks."""
    return Codec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, which is of a fixed size and goes along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, tokenizer_json: str) -> Column:
    """A struct with the ``tokens`` of each text, and the text ``decoded`` from them."""

    @F.pandas_udf("tokens array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = codec(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), 500):
                tokens = [coder.encode(value) for value in batch.iloc[start : start + 500]]
                yield pd.DataFrame({"tokens": pd.Series(tokens, dtype=object), "decoded": [coder.decode(ids) for ids in tokens]})

    return encode(text)


def text_of(tokens: Column, tokenizer_json: str) -> Column:
    """The decoded text of each array of token ids; null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = codec(tokenizer_json)
        for batch in batches:
            yield pd.Series([None if ids is None else coder.decode(np.asarray(ids)) for ids in batch], dtype=object)

    return decode(tokens)


def token_digests(text: Column, tokenizer_json: str) -> Column:
    """A struct with the number of tokens and SHA-256 digests of the ids and of the decoded text."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = codec(tokenizer_json)
        for batch in batches:
            rows = []
            for value in batch:
                ids = coder.encode(value)
                decoded = coder.decode(ids).encode("utf-8", "replace")
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def run_encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of both."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = token_digests(F.col("text"), read_tokenizer(default_tokenizer()))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
