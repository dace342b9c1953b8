"""Byte-pair encoding and decoding of whole texts, with the vocabulary of a tokenizer file."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.pieces import WordIds
from retentia.llm.tables import map_texts, table

#: How byte-level tokenizers of this family split a text before they merge.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space inside or at the end of a run of white space; elsewhere a text can be cut before any space.
INNER_SPACE = regex.compile(r"\s (?:\s|\Z)")
#: Words of up to so many bytes merge in flat arrays, longer ones with a heap.
SHORT = 64
NEVER = np.iinfo(np.int64).max
#: Texts encoded at once.
TEXTS = 256


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes and decodes like the tokenizer whose JSON file is at `path`, without post-processing."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, value = spec["model"]["vocab"], printable_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(map(value.__getitem__, token)) if token not in special else b""
        for token, i in special.items():
            self.bytes_of[i] = token.encode()
        self.special = special
        self.special_pattern = regex.compile("|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in value.items():
            self.byte_ids[byte] = vocabulary[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order, pairs[order, 2]
        self.after_space = WordIds(lambda words: self.encode_words([f" {w}" for w in words]))
        self.as_it_is = WordIds(self.encode_words)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank of neighbouring parts (NEVER if they don't merge) and the id they merge to."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER), self.merged[at]

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length. Each row holds a word's parts side by side, and the ranks between them.

        Every step finds the lowest rank of each row, deletes that boundary by
        moving the rest of the row up, and looks up the two ranks beside it.
        """
        n = len(words[0])
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(-1, n)]
        length, rows = np.full(len(words), n), np.arange(len(words))
        done = parts.copy()
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])[0]
        while len(rows):
            at = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), at] < NEVER
            done[rows[~going], : parts.shape[1]] = parts[~going]
            rows, parts, ranks, at = rows[going], parts[going], ranks[going], at[going]
            if not len(rows):
                break
            own = np.arange(len(rows))
            new = self.ranks(parts[own, at], parts[own, at + 1])[1]
            columns = np.arange(parts.shape[1] - 1)
            source = columns + (columns > at[:, None])
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            parts = np.take_along_axis(parts, source, 1)
            parts[own, at] = new
            length[rows] -= 1
            left, right = at > 0, at + 1 < length[rows]
            ranks[own, at] = NEVER
            ranks[own[right], at[right]] = self.ranks(parts[own[right], at[right]], parts[own[right], at[right] + 1])[0]
            ranks[own[left], at[left] - 1] = self.ranks(parts[own[left], at[left] - 1], parts[own[left], at[left]])[0]
        flat = done.astype("<u4").tobytes()
        return [flat[4 * n * i : 4 * (n * i + k)] for i, k in enumerate(length.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges by a heap over linked parts, for words too long to scan again and again."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self.ranks(parts[:-1], parts[1:])[0]
        parts, after, before = parts.tolist(), [*range(1, len(word)), -1], list(range(-1, len(word) - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks.tolist()) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.ranks(np.array([a]), np.array([b]))[1][0]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = parts[left], parts[after[left]]
                    if (rank := int(self.ranks(np.array([pair[0]]), np.array([pair[1]]))[0][0])) < NEVER:
                        heapq.heappush(heap, (rank, left, *pair))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of pieces of text that begin and end where a text can be cut."""
        split = [[t.encode() for t in PATTERN.findall(w)] for w in words]
        by_length: dict[int, list[bytes]] = {}
        for token in set().union(*split) if split else ():
            by_length.setdefault(len(token), []).append(token)
        ids: dict[bytes, bytes] = {}
        for n, tokens in by_length.items():
            ids.update(zip(tokens, self.merge_short(tokens) if n <= SHORT else map(self.merge_long, tokens), strict=True))
        return [b"".join(map(ids.__getitem__, tokens)) for tokens in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers; null counts as empty."""
        heads, tails, odd = [], [], {}
        for i, text in enumerate(texts):
            if text and (INNER_SPACE.search(text) or (self.special_pattern and self.special_pattern.search(text))):
                odd[i] = self._encode_odd(text)
                text = ""
            head, *tail = (text or "").split(" ")
            heads.append([head] if head else [])
            tails.append(tail)
        out = [a + b for a, b in zip(self.as_it_is.join(heads), self.after_space.join(tails), strict=True)]
        for i, ids in odd.items():
            out[i] = ids
        return out

    def _encode_odd(self, text: str) -> bytes:
        """A text with special tokens or with wide gaps: split it before anything else."""
        out, at = [], 0
        for found in [*(self.special_pattern.finditer(text) if self.special_pattern else ()), None]:
            out += self.as_it_is.join([PATTERN.findall(text[at : found.start() if found else len(text)])])
            if found:
                out.append(self.special[found[0]].to_bytes(4, "little"))
                at = found.end()
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder(path: str) -> BytePairCoder:
    """The coder of this Python process for a tokenizer; its remembered words serve later tasks too."""
    if path not in _coders:
        _coders[path] = BytePairCoder(path)
    return _coders[path]


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """docs with ids: the token ids of each whole text as little-endian unsigned 32-bit numbers.

    path: a tokenizer's JSON file, readable on every machine. Null texts count as
    empty and get no ids. A column named ids is replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(path)
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                part = batch.slice(k, TEXTS)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(own.encode(part.column(text).to_pylist()), pa.binary())], names=[*kept, "ids"])

    kept = [c for c in docs.columns if c != "ids"]
    return map_texts(docs, add, docs.select(*kept).schema.add("ids", "binary"))


def decode_documents(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """encoded with decoded: the text of the ids, special tokens included. A column named decoded is replaced."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(path)
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                part = batch.slice(k, TEXTS)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array([own.decode(x or b"") for x in part.column(ids).to_pylist()], pa.string())], names=[*kept, "decoded"])

    kept = [c for c in encoded.columns if c != "decoded"]
    return map_texts(encoded, add, encoded.select(*kept).schema.add("decoded", "string"))


def document_round_trips(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode_documents(encode_documents(table(spark, base, "documents").select("doc_id", "text"), path).drop("text"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
