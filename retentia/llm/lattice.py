"""A unigram model over subword pieces that sums over all ways to split a word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece

#: Odd factor of the substring hashes, and its inverse.
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
#: Stands before each word, as the mark of a word's start in the vocabulary.
START = b" "
#: Added to each piece's expected count, so that every word is possible.
PRIOR = 0.1
#: Words of one length worked on together, and their bytes at most (unless one word is longer).
ROWS, BYTES = 4096, 1 << 19


def vocabulary_pieces(path: str) -> list[bytes]:
    """Pieces of a sentencepiece model file, most frequent first as the file has them; all 256 single bytes are among them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in plain]
    return list(dict.fromkeys([p for p in pieces if START not in p[1:]] + [bytes([b]) for b in range(256)]))


def _hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of every substring follows; data: rows of bytes."""
    up = np.multiply.accumulate(np.full(data.shape[1], BASE, np.uint64)) if data.shape[1] else np.zeros(0, np.uint64)
    return np.concatenate([np.zeros((len(data), 1), np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, axis=1, dtype=np.uint64)], axis=1)


@dataclass
class PieceLattice:
    """Pieces with their log-probabilities (natural)."""

    pieces: list[bytes]
    scores: np.ndarray

    def __post_init__(self) -> None:
        hashes = np.array([_hash(np.frombuffer(p, np.uint8)[None])[0, -1] for p in self.pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes, self.longest = hashes[self.order], max(map(len, self.pieces))
        # By the first 20 bits of a hash: whether any piece has them.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def _spans(self, words: list[bytes]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For words of one length: by begin and end, the words that have a piece there, and which."""
        data = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        sums, spans, down = _hash(data), {}, 1
        for i in range(data.shape[1]):
            for j in range(i + 1, min(data.shape[1], i + self.longest) + 1):
                wanted = (sums[:, j] - sums[:, i]) * np.uint64(down)
                rows = np.flatnonzero(self.maybe[wanted >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, wanted[rows]), len(self.hashes) - 1)
                hit = self.hashes[at] == wanted[rows]
                if hit.any():
                    spans[i, j] = rows[hit], self.order[at[hit]]
            down = down * INVERSE % (1 << 64)
        return spans

    def _forward(self, count: int, length: int, spans: dict) -> np.ndarray:
        total = np.full((length + 1, count), -np.inf)
        total[0] = 0
        for (i, j), (rows, pieces) in sorted(spans.items(), key=lambda s: s[0][1]):
            total[j, rows] = np.logaddexp(total[j, rows], total[i, rows] + self.scores[pieces])
        return total

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Log-probability (natural) of each word, summed over all its segmentations."""
        out = np.zeros(len(words))
        for at, own in _by_length(words):
            out[at] = self._forward(len(own), len(own[0]), self._spans(own))[-1]
        return out

    def expected_counts(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in all words, segmentations weighted by their probability."""
        counts = np.zeros(len(self.pieces))
        for at, own in _by_length(words):
            n, spans = len(own[0]), self._spans(own)
            before = self._forward(len(own), n, spans)
            after = np.full((n + 1, len(own)), -np.inf)
            after[n] = 0
            for (i, j), (rows, pieces) in sorted(spans.items(), key=lambda s: -s[0][0]):
                after[i, rows] = np.logaddexp(after[i, rows], after[j, rows] + self.scores[pieces])
                # after[j] is complete: all spans that begin at j came earlier.
                share = np.exp(before[i, rows] + self.scores[pieces] + after[j, rows] - before[n, rows])
                counts += np.bincount(pieces, share * weights[at][rows], len(counts))
        return counts


def _by_length(words: list[bytes]):
    """Yields (places, words with START before them) for words of one length at a time."""
    lengths = np.fromiter(map(len, words), int, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else ():
        rows = max(1, min(ROWS, BYTES // (1 + lengths[group[0]])))
        for k in range(0, len(group), rows):
            at = group[k : k + rows]
            yield at, [START + words[i] for i in at]
