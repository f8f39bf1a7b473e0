"""Fill-in-middle examples from whole documents, by piece tables.

A document is a list of pieces, each naming a range of a buffer that never
changes: the document's text or a sentinel.  Cutting the document splits
pieces, an arrangement puts its three parts and their sentinels in another
order, and the inverse order restores it; text is copied only when a result is
written out.  Checksums are taken piece by piece.

Documents are cut between lines, at places drawn from a checksum of the
document's id, so every run cuts alike.  A null text counts as empty, a null id
as an empty one.  Empty texts and texts that contain a sentinel stay as they
are (form ``plain``).  Repeated rows give repeated results.  Input columns are
kept; those with the name of an appended column are replaced.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.batches import append_columns

PLAIN = "plain"
# The order of the parts prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
# The sentinels before prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")


class Piece(NamedTuple):
    """The bytes of ``buffer`` from ``start`` to before ``end``."""

    buffer: bytes
    start: int
    end: int


def whole(buffer: bytes) -> list[Piece]:
    return [Piece(buffer, 0, len(buffer))]


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after the first ``at`` bytes of a document."""
    left = []
    for i, (buffer, start, end) in enumerate(pieces):
        if at < end - start:
            return left + [Piece(buffer, start, start + at)], [Piece(buffer, start + at, end), *pieces[i + 1 :]]
        left.append(pieces[i])
        at -= end - start
    return left, []


def arrange(parts: list[list[Piece]], form: str, sentinels: list[bytes]) -> list[Piece]:
    """The parts in the order of ``form``, each behind its sentinel."""
    return [piece for part in ORDERS[form] for piece in whole(sentinels[part]) + parts[part]]


def rebuild(output: bytes, form: str, sentinels: list[bytes]) -> list[Piece]:
    """The document's pieces, as ranges of an arranged ``output``."""
    if form == PLAIN:
        return whole(output)
    order, starts, at = ORDERS[form], [], 0
    for part in order:
        at = output.index(sentinels[part], at)
        starts.append(at)
        at += len(sentinels[part])
    ends = [*starts[1:], len(output)]
    return [Piece(output, starts[slot] + len(sentinels[part]), ends[slot]) for part, slot in enumerate(np.argsort(order))]


def write(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of a document, without putting its pieces together."""
    sha = hashlib.sha256()
    for buffer, start, end in pieces:
        sha.update(memoryview(buffer)[start:end])
    return sha.hexdigest()


def _chars(pieces: list[Piece]) -> int:
    """Code points: all bytes but those that continue a character."""
    return sum(int(np.count_nonzero(np.frombuffer(b, np.uint8, e - s, s) & 0xC0 != 0x80)) for b, s, e in pieces)


def _line_ends(text: bytes) -> np.ndarray:
    """Where the text may be cut: its start and the end of each line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return np.concatenate([[0], ends, [len(text)] if text and not text.endswith(b"\n") else []]).astype(int)


def _encoded(sentinels: tuple[str, str, str]) -> list[bytes]:
    for s in sentinels:
        if not s or any(s.startswith(s[i:]) for i in range(1, len(s))):
            raise ValueError(f"a sentinel must not be empty or end as it begins: {s!r}")
    return [s.encode() for s in sentinels]


def make_examples(
    docs: DataFrame, id_col: str, text_col: str, seed: int = 7, rate: int = 100, spm_rate: int = 50, sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """Append to every document its example.

    ``rate`` percent of the documents are arranged, ``spm_rate`` percent of
    those with the suffix first.  Appends ``n`` (lines), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null for plain texts), ``output``
    and ``output_sha256``.
    """
    marks = _encoded(sentinels)

    def convert(text: str | None, draw: str) -> dict:
        text = (text or "").encode()
        at, pieces = _line_ends(text), whole(text)
        first, second, arranged, suffix_first = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
        n, form, chars = len(at) - 1, PLAIN, (None, None)
        if text and arranged % 100 < rate and not any(mark in text for mark in marks):
            form = "spm" if suffix_first % 100 < spm_rate else "psm"
            begin, end = sorted((int(at[first % (n + 1)]), int(at[second % (n + 1)])))
            prefix, rest = cut(pieces, begin)
            middle, suffix = cut(rest, end - begin)
            pieces, chars = arrange([prefix, middle, suffix], form, marks), (_chars(prefix), _chars(middle))
        return {"n": n, "form": form, "prefix_chars": chars[0], "middle_chars": chars[1],
                "output": write(pieces).decode(), "output_sha256": digest(pieces)}

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    added = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    drawn = docs.withColumn("_draw", F.sha2(key, 256))
    return append_columns(drawn, [text_col, "_draw"], added, convert).drop("_draw")


def restore(examples: DataFrame, output_col: str = "output", form_col: str = "form", sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Append the original texts as ``restored``, and ``restored_sha256``,
    from nothing but the outputs and their forms."""
    marks = _encoded(sentinels)

    def convert(output: str, form: str) -> dict:
        pieces = rebuild(output.encode(), form, marks)
        return {"restored": write(pieces).decode(), "restored_sha256": digest(pieces)}

    return append_columns(examples, [output_col, form_col], "restored string, restored_sha256 string", convert)
