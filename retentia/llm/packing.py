"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retentia.llm.pieces import WordIds
from retentia.llm.tables import map_texts, shared_folder, table, written
from retentia.llm.text_arrays import byte_set, text_bytes

LENGTH = 2048
#: Windows that a partition keeps open.
OPEN = 64
#: Added after each document.
END = 1
#: Partitions whose last, partly filled windows are merged together.
MERGED = 512
#: Texts tokenized at once.
TEXTS = 256
#: Words encoded at once.
WORDS = 1024
PUNCTUATION = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: Second bytes of the Latin letters from À to ÿ in UTF-8, and the first byte of them all.
ACCENTED, ACCENT = byte_set((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF)), 0xC3
#: Words in which normalising changes nothing but the case.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: How special tokens begin.
SPECIAL = b"<|"

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"
COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


class Packer:
    """Places pieces into a fixed number of open windows and hands out each window when it is full.

    A piece goes, whole, where it leaves the least room. When it fits nowhere
    and no more windows may open, the fullest window takes as much of it as it
    has room for and is emitted without padding; the rest opens a new window.
    """

    def __init__(self, length: int, limit: int, first_id: int) -> None:
        self.length, self.limit, self.next_id = length, limit, first_id
        #: (room left, id), sorted; pieces by id as (key, start, ids, doc_tokens).
        self.rooms: list[tuple[int, int]] = []
        self.windows: dict[int, list[tuple]] = {}
        self.out: list[tuple] = []

    def add(self, key, start: int, ids: bytes, tokens: int) -> None:
        while (n := len(ids) // 4) > 0:
            if n >= self.length:
                self._emit(self._name(), [(key, start, ids[: 4 * self.length], tokens)], True)
                start, ids = start + self.length, ids[4 * self.length :]
                continue
            at = bisect_left(self.rooms, (n, -1))
            if at == len(self.rooms):
                if len(self.rooms) < self.limit:
                    window, room = self._name(), self.length
                    self.windows[window] = []
                else:
                    room, window = self.rooms.pop(0)
            else:
                room, window = self.rooms.pop(at)
            taken = min(n, room)
            self.windows[window].append((key, start, ids[: 4 * taken], tokens))
            start, ids = start + taken, ids[4 * taken :]
            if taken == room:
                self._emit(window, self.windows.pop(window), True)
            else:
                insort(self.rooms, (room - taken, window))

    def close(self, last: bool) -> None:
        """Merge what is left, fullest windows first, so that at most one window stays partly filled."""
        left = [piece for _, window in self.rooms for piece in self.windows[window]]
        self.rooms, self.windows, self.limit = [], {}, 1
        for piece in left:
            self.add(*piece)
        for _, window in self.rooms:
            self._emit(window, self.windows[window], last)

    def _name(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _emit(self, window: int, pieces: list[tuple], full: bool) -> None:
        offset = 0
        for key, start, ids, tokens in pieces:
            self.out.append((key, start, len(ids) // 4, ids, tokens, window, offset, full))
            offset += len(ids) // 4

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.out, strict=True) if self.out else [[]] * len(schema)
        self.out = []
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_words: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """Ids of UTF-8 words by the tokenizer file at `path`, which drops white space, so that words can be encoded one by one."""
    if path not in _words:
        # Spark's tasks use all cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_file(path)
        tokenize = own.model.tokenize
        # How the model spells letters: in lower case, those beyond ASCII as their bytes.
        spelled = {ord(c): own.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in map(chr, range(0x100)) if PLAIN.fullmatch(c)}

        def plain(word: bytes) -> str | None:
            """The word as the model takes it, or None if it has to be normalised and split."""
            text = word.decode()
            if word.isalpha() and word.islower():  # only a-z
                return text
            return text.translate(spelled) if PLAIN.fullmatch(text) else None

        def encode(words: list[bytes]) -> Iterator[bytes]:
            for i in range(0, len(words), WORDS):
                some = words[i : i + WORDS]
                # Normalising and splitting take most of the time, so only other words go through them.
                texts = [plain(w) for w in some]
                others = iter(own.encode_batch_fast([w.decode() for w, t in zip(some, texts, strict=True) if t is None], add_special_tokens=False))
                for text in texts:
                    ids = next(others).ids if text is None else [t.id for t in tokenize(text)]
                    yield struct.pack(f"<{len(ids)}I", *ids)

        _words[path] = WordIds(encode)
    return _words[path]


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """Words of each text, cut as well where a letter or digit meets punctuation, with A-Z lowered.

    The tokenizer does both, so the ids stay the same and there are far fewer
    words to encode. Texts that may hold special tokens are only cut at spaces.
    """
    data, offsets = text_bytes(texts)
    last = np.flatnonzero(PUNCTUATION[data[1:]])
    ends = last[ALPHANUMERIC[data[last]] | ACCENTED[data[last]] & (data[last - 1] == ACCENT)] + 1
    cut = np.insert(data, ends, ord(" ")).tobytes().lower()
    whole, at = data.tobytes(), (offsets + np.searchsorted(ends, offsets)).tolist()
    # A cut between two texts belongs to neither, as a space it adds no word.
    out = [cut[a:b].replace(b"\n", b" ").split(b" ") for a, b in zip(at, at[1:], strict=False)]
    if SPECIAL in whole:
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if SPECIAL in whole[a:b]:
                out[i] = whole[a:b].replace(b"\n", b" ").split(b" ")
    return out


def pack(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, open_windows: int = OPEN) -> DataFrame:
    """Pieces of all documents, packed into sequences of `length` tokens.

    Returns, for each piece: the document's key, start (its tokens before the
    piece), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (its place in the sequence, gapless from 0). Each document ends
    with the token END, so null and empty texts have one token. Other columns of
    docs are not used. path: a tokenizer file that every machine can read.

    Partitions pack on their own and leave at most one partly filled window
    each; those are merged, MERGED partitions at a time.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = word_ids(path), END.to_bytes(4, "little")
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                part = batch.slice(k, TEXTS)
                for own, found in zip(part.column("key").to_pylist(), ids.join(split_words(part.column("text"))), strict=True):
                    packer.add(own, 0, found + end, len(found) // 4 + 1)
                yield packer.rows(arrow)
        packer.close(False)
        yield packer.rows(arrow)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        packer = Packer(length, 1, (1 << 62) + group["sequence_id"][0].as_py())
        for row in zip(*(group[c].to_pylist() for c in ("key", "start", "ids", "doc_tokens")), strict=True):
            packer.add(*row)
        packer.close(True)
        return pa.Table.from_batches([packer.rows(arrow)])

    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {own.schema['key'].dataType.simpleString()}, {PIECE}"
    arrow = _arrow(own.schema["key"].dataType)
    placed = written(map_texts(own, place, schema), shared_folder(docs.sparkSession), "packed")
    merged = placed.filter(~F.col("full")).groupBy(F.expr(f"(sequence_id >> 36) div {MERGED}")).applyInArrow(merge, schema)
    return placed.filter("full").unionByName(merged).select(F.col("key").alias(key), *COLUMNS)


def _arrow(key_type) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    fields = [("key", to_arrow_type(key_type)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("full", pa.bool_())]
    return pa.schema(fields)


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a digest of its ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(table(spark, base, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
