"""Packs documents into fixed-length training sequences, online, by the sum-of-squares rule.

Each task fills windows of its own.  A document's full windows are cut off first; the
rest goes to the fill level that leaves the smallest sum of squared counts of partially
filled windows, which keeps the levels varied, so that most later pieces find a window
they fill exactly.  The counts are kept in an array by level.  At the end of a task the
partial windows fill each other, and what is left becomes sequences of a power of two,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.tokens import PieceEncoder, tokenizer_json
from reachwise.llm.words import slices

LENGTH = 4096


class Piece(NamedTuple):
    """``ids`` of document ``doc_id`` from its token ``start`` on; the document has ``doc_tokens``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Packer:
    """Windows of one task; ``emit`` gets the pieces of each finished sequence."""

    def __init__(self, emit: Callable[[list[Piece]], None], length: int = LENGTH):
        self.emit, self.length = emit, length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        while piece.length >= self.length:
            full, piece = piece.cut(self.length)
            self.emit([full])
        if piece.length:
            self._place(piece)

    def _place(self, piece: Piece) -> None:
        size = piece.length
        # Moving a window from level h to h + size changes the sum by 2 (N[h + size] - N[h] + 1), a full
        # window leaves the array, and a new one adds 2 N[size] + 1.
        here = self.counts[: self.length - size + 1]
        there = self.counts[size:]
        change = np.where(here > 0, 2 * (there - here + 1), np.iinfo(np.int64).max)
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]
        change[0] = 2 * self.counts[size] + 1
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + size == self.length:
            self.emit(window)
        else:
            self.counts[level + size] += 1
            self.open[level + size].append(window)

    def finish(self) -> None:
        """Fills the fullest windows with pieces of the emptiest ones; splits the last by powers of two."""
        left = [(level, window) for level in sorted(self.open) for window in self.open[level]]
        low, spare = 0, []
        while left or spare:
            level, window = left.pop() if len(left) > low else (0, [])
            while level < self.length and (spare or len(left) > low):
                if not spare:
                    spare = left[low][1]
                    low += 1
                piece = spare.pop()
                if piece.length > self.length - level:
                    piece, rest = piece.cut(self.length - level)
                    spare.append(rest)
                window.append(piece)
                level += piece.length
            if level == self.length:
                self.emit(window)
            else:
                self._powers(window, level)
            if len(left) <= low:
                left, low = [], 0

    def _powers(self, window: list[Piece], level: int) -> None:
        while level:
            room = 1 << (level.bit_length() - 1)
            level -= room
            part = []
            while room:
                piece = window.pop(0)
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    window.insert(0, rest)
                part.append(piece)
                room -= piece.length
            self.emit(part)


_PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(docs: DataFrame, definition: str, length: int = LENGTH, slots: int = 1 << 21) -> DataFrame:
    """The pieces of all sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``definition`` is a tokenizer's JSON.  Every document ends with the end-of-document id,
    also an empty or null text, and each id lies in exactly one piece.  ``ids`` are
    little-endian unsigned 32-bit integers.  Repeated rows are packed like any others; a task
    without documents makes no sequence.  Other columns are ignored.  ``slots`` trades a
    worker's memory (41 bytes each) for speed.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, made = PieceEncoder.shared(sent.value, slots), [], 0
        first = TaskContext.get().partitionId() << 36

        def emit(window: list[Piece]) -> None:
            nonlocal made
            offset = 0
            for piece in window:
                out.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, first + made, offset))
                offset += piece.length
            made += 1

        def flush() -> Iterator[pa.RecordBatch]:
            if out:
                kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=names)
                out.clear()

        names = [field.split()[0] for field in _PIECES.split(", ")]
        packer = Packer(emit, length)
        for batch in batches:
            for at, to in slices(batch["text"], 1 << 20):
                ids, bounds = encoder.encode(batch["text"].slice(at, to - at))
                ids, bounds = ids.astype("<u4").tobytes(), bounds.tolist()
                for doc_id, start, end in zip(batch["doc_id"].slice(at, to - at).to_pylist(), bounds, bounds[1:]):
                    packer.add(Piece(doc_id, 0, ids[4 * start : 4 * end], end - start))
                yield from flush()
        packer.finish()
        yield from flush()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _PIECES)


def ids_crc32(ids: str) -> Column:
    """The unsigned CRC-32 of a binary column."""

    @F.arrow_udf("bigint")
    def checksum(values: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_buffer()) if x.is_valid else None for x in values], pa.int64())

    return checksum(ids)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table with the lower-case word vocabulary; a checksum stands for the ids."""
    pieces = pack(read(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
