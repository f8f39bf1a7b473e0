"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by the split pattern and every piece is merged on its own, as
the rank file's public reference library does.  Pieces of equal length form
a matrix of token ids; in each round every row merges its leftmost pair of
minimum rank, pairs being found in a hash table, and rows without a pair left
drop out.  Repeated pieces are encoded once per task.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per text.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import heapq
import numpy as np
import regex
from pyspark.sql import DataFrame

from takedown.llm.batches import append_column

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line) by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def pair_table(tokens: list[bytes]) -> dict:
    """A hash table from two token ids to the id of the merged token."""
    rank = {token: i for i, token in enumerate(tokens) if token}
    pairs = [
        (rank[t[:k]] << 32 | rank[t[k:]], i)
        for t, i in rank.items() for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank
    ]
    keys, values = (np.array(x, np.int64) for x in zip(*(pairs or [(-2, 0)])))
    bits = int(np.ceil(np.log2(4 * len(keys))))
    table = {"keys": np.full(1 << bits, -1), "values": np.full(1 << bits, NONE, np.int32), "shift": 64 - bits, "probes": 0}
    slot, left = Pairs(table).slot(keys), np.arange(len(keys))
    while len(left):  # whoever finds its slot free stays; the others try the next one
        free = left[table["keys"][slot[left]] == -1]
        table["keys"][slot[free]] = keys[free]
        stays = table["keys"][slot[left]] == keys[left]
        table["values"][slot[left[stays]]] = values[left[stays]]
        left = left[~stays]
        slot[left] = (slot[left] + 1) % (1 << bits)
        table["probes"] += 1
    return table


class Pairs:
    """Looks pairs up in a ``pair_table``."""

    def __init__(self, table: dict):
        self.keys, self.values, self.probes = table["keys"], table["values"], table["probes"]
        self.shift = np.uint64(table["shift"])

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the merged pairs, ``NONE`` where there is no such token."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self.slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        keys, slot = keys.ravel(), slot.ravel()
        flat = out.reshape(-1)
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            hit = self.keys[slot[open_]] == keys[open_]
            flat[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (self.keys[slot[open_]] >= 0)]
        return flat.reshape(out.shape)


def char_classes() -> np.ndarray:
    """0 for other characters, 1 for letters, 2 for numbers, 3 for white space."""
    chars, out = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000))), np.zeros(0x110000, np.uint8)
    for value, kind in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
        for found in regex.finditer(kind, chars):
            a, b = found.span()
            out[[ord(chars[a]), ord(chars[b - 1])]] = value
            if b - a > 2:
                codes = np.arange(a, b)
                out[codes + 0x800 * (codes >= 0xD800)] = value
    return out


def split_texts(texts: list[str], classes: np.ndarray) -> tuple[list[str], list[int], list[int]]:
    """All matches of ``SPLIT_PATTERN`` in the texts, in order, and for every
    text the places in that list where its matches begin and end; ``classes``
    are the ``char_classes``."""
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = classes[codes]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind[ends] = 4  # the end of a text
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = kind[1:] != kind[:-1]
    starts[ends] = starts[ends + 1] = True
    # The last white space before a word stands alone, or joins the word if it is a blank.
    word = np.flatnonzero((kind[1:] < 3) & (kind[:-1] == 3)) + 1
    starts[word - 1] = True
    starts[word[codes[word - 1] == 0x20]] = False
    quote = np.flatnonzero((codes[:-1] == 0x27) & starts[:-2] & (kind[1:] == 1))
    for at in quote.tolist():
        size = 2 if joined[at + 1] in "stmd" else 3 if joined[at + 1 : at + 3] in ("re", "ve", "ll") else 0
        if size:
            starts[at + 1], starts[at + size] = False, True
    cuts = np.flatnonzero(starts)
    last = np.searchsorted(cuts, ends)
    cuts = cuts.tolist()
    pieces = list(map(joined.__getitem__, map(slice, cuts[:-1], cuts[1:])))
    return pieces, [0, *(last[:-1] + 1).tolist()], last.tolist()


def vocabulary(tokens: list[bytes]) -> dict:
    """What an ``Encoder`` needs, as plain values that can be broadcast."""
    return {
        "whole": {token: np.uint32(i).tobytes() for i, token in enumerate(tokens) if token},
        "byte": np.array([tokens.index(bytes([b])) for b in range(256)], np.int32),
        "pairs": pair_table(tokens), "classes": char_classes(), "seen": {},
    }


class Encoder:
    """Encodes texts; the pieces seen before, at most about ``keep``, stay in
    the vocabulary's values and so serve all tasks of a worker."""

    def __init__(self, vocabulary: dict, keep: int = 1_500_000, long: int = 512):
        self.keep, self.long = keep, long
        self.pairs, self.classes = Pairs(vocabulary["pairs"]), vocabulary["classes"]
        self.whole, self.byte, self.seen = vocabulary["whole"], vocabulary["byte"], vocabulary["seen"]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text."""
        pieces, begins, ends = split_texts(texts, self.classes)
        new = set(pieces)
        if len(self.seen) > self.keep:
            self.seen.clear()
        self._learn([p for p in new if p not in self.seen])
        ids = list(map(self.seen.__getitem__, pieces))
        return [b"".join(ids[a:b]) for a, b in zip(begins, ends)]

    def _learn(self, pieces: list[str]) -> None:
        by_size: dict[int, list] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            ids = self.whole.get(raw)
            if ids is not None:
                self.seen[piece] = ids
            elif len(raw) > self.long:
                self.seen[piece] = self._merge_long(raw)
            else:
                by_size.setdefault(len(raw), []).append((piece, raw))
        widths = sorted(by_size)
        while widths:  # rows of up to twice the shortest length share a matrix
            width = [w for w in widths if w <= max(8, 2 * widths[0])]
            widths = widths[len(width) :]
            rows = [row for w in width for row in by_size[w]]
            for i in range(0, len(rows), 8192):
                self._merge(rows[i : i + 8192], width[-1])

    def _merge(self, rows: list[tuple[str, bytes]], width: int) -> None:
        raw = np.frombuffer(b"".join(r.ljust(width, b"\0") for _, r in rows), np.uint8).reshape(-1, width)
        size = np.array([len(r) for _, r in rows])
        column = np.arange(width)
        ids = np.where(column < size[:, None], self.byte[raw], -1)
        rank = np.where(column[1:] < size[:, None], self.pairs(ids[:, :-1], ids[:, 1:]), NONE)
        at = np.arange(len(rows))
        while len(at):
            best = rank.argmin(1)
            low = rank[np.arange(len(at)), best]
            ended = low == NONE
            if ended.any():
                for i, found in zip(at[ended].tolist(), ids[ended]):
                    self.seen[rows[i][0]] = found[found >= 0].astype("<u4").tobytes()
                at, ids, rank, best, low = at[~ended], ids[~ended], rank[~ended], best[~ended], low[~ended]
                if not len(at):
                    return
            row = np.arange(len(at))
            shift = column[None, :-1] > best[:, None]
            ids[:, :-1] = np.where(shift, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[row, best] = low
            rank[:, :-1] = np.where(shift[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = NONE
            for near in (best - 1, best):  # the pairs that hold the new token
                ok = (near >= 0) & (near < width - 1)
                a, b = ids[row[ok], near[ok]], ids[row[ok], near[ok] + 1]
                rank[row[ok], near[ok]] = np.where(b < 0, NONE, self.pairs(a, np.maximum(b, 0)))
            used = int((ids >= 0).sum(1).max())
            ids, rank, column, width = ids[:, :used], rank[:, : max(used - 1, 1)], column[:used], used
            if width < 2:
                rank = np.full((len(at), 1), NONE)

    def _merge_long(self, raw: bytes) -> bytes:
        """One very long piece, by a queue of pairs instead of rounds."""
        ids = self.byte[np.frombuffer(raw, np.uint8)]
        first = self.pairs(ids[:-1], ids[1:]).tolist()
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NONE]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                n = after[k] if k >= 0 else len(ids)
                if n < len(ids):
                    rank = int(self.pairs(np.array([ids[k]]), np.array([ids[n]]))[0])
                    if rank != NONE:
                        heapq.heappush(queue, (rank, k, ids[k], ids[n]))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()


def encode(df: DataFrame, text_col: str, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Append the token ids of every text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary(read_ranks(ranks_path)))

    def make():
        encoder = Encoder(shared.value)

        return lambda texts: encoder.encode([t or "" for t in texts])

    return append_column(df, text_col, ids_col, "binary", make)


def decode(df: DataFrame, ids_col: str, ranks_path: str, bytes_col: str = "decoded") -> DataFrame:
    """Append the bytes that the token ids stand for."""
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def make():
        look = tokens.value.__getitem__
        return lambda values: [b"".join(map(look, np.frombuffer(v or b"", "<u4").tolist())) for v in values]

    return append_column(df, ids_col, bytes_col, "binary", make)
