"""A store of token ids: concatenated ids in blocks, with Elias-Fano coded document starts.

The store is a Parquet folder with one row per block: the ids of successive documents
in one byte string, and where each document starts.  Starts only grow, so they are split
into low bits, stored as they are, and high bits, stored as gaps in a bit string: about
two bits plus the low bits per document instead of 64.  The position of every 64th
document in the bit string is kept, so one start is found without decoding the others.
Blocks are in ascending order of ``doc_id``, over all parts of the store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.tokens import PieceEncoder, tokenizer_json
from reachwise.llm.words import slices
from reachwise.workspace import checkpointed, new_folder

BLOCK_BYTES = 1 << 20
SAMPLE = 64


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low).tobytes(), np.packbits(high).tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value ``i``, from the bits between two samples alone."""
        samples = np.frombuffer(self.samples, "<u4")
        start = int(samples[i // SAMPLE])
        end = int(samples[i // SAMPLE + 1]) if i // SAMPLE + 1 < len(samples) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[start // 8 : end // 8 + 1])[start % 8 :]
        high = start + int(np.flatnonzero(bits)[i % SAMPLE]) - i
        at = i * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[at // 8 : (at + self.low_bits) // 8 + 1])[at % 8 : at % 8 + self.low_bits]
        return (high << self.low_bits) + int((bits.astype(np.int64) << np.arange(self.low_bits)).sum())


_BLOCKS = "part int, block int, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary, low_bits int, low binary, high binary, samples binary"


def write_store(docs: DataFrame, definition: str, path: str, vocabulary: int) -> None:
    """Encodes ``doc_id, text`` with a tokenizer's JSON ``definition`` and writes the store to a new folder.

    Each document ends with the end-of-document id; a null text is an empty one.  Ids take two
    bytes where the ``vocabulary`` allows it.  Rows with the same ``doc_id`` stand next to each
    other in the order of their texts; null ids come first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    width = 2 if vocabulary <= 1 << 16 else 4

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, made = PieceEncoder.shared(sent.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, sizes = [], [], []

        def block() -> pa.RecordBatch:
            starts = EliasFano.encode(np.cumsum([0, *sizes[:-1]]))
            row = {"part": part, "block": made, "doc_ids": doc_ids, "n_ids": sum(sizes), "id_bytes": width, "ids": b"".join(texts)}
            row |= {"low_bits": starts.low_bits, "low": starts.low, "high": starts.high, "samples": starts.samples}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
        for batch in batches:
            for at, to in slices(batch["text"], 1 << 20):
                ids, bounds = encoder.encode(batch["text"].slice(at, to - at))
                doc_ids += batch["doc_id"].slice(at, to - at).to_pylist()
                texts.append(ids.astype(f"<u{width}").tobytes())
                sizes += np.diff(bounds).tolist()
                if sum(map(len, texts)) >= BLOCK_BYTES:
                    yield block()
                    made, doc_ids, texts, sizes = made + 1, [], [], []
        if texts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(blocks, _BLOCKS).write.parquet(path)


def read_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids_crc32, ids`` (little-endian, unsigned, 32 bits).

    ``start`` counts the ids of all documents before it in the store.  Without
    ``with_ids`` the ids are read and summed up, but not handed on.
    """
    stored = spark.read.schema(_BLOCKS).parquet(path)
    sizes = stored.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    bases = checkpointed(sizes.withColumn("inside", inside).join(parts, "part").select("part", "block", (F.col("before_part") + F.col("inside")).alias("base")), "bases")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row] for name in batch.schema.names}
                doc_ids, ids = one["doc_ids"].values, np.frombuffer(one["ids"].as_buffer(), f"<u{one['id_bytes'].as_py()}").astype("<u4")
                starts = EliasFano(len(doc_ids), *(one[c].as_py() for c in ("low_bits", "low", "high", "samples"))).decode()
                cut = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
                columns = [pa.array([one[c].as_py()] * len(cut), pa.int32()) for c in ("part", "block")]
                columns += [doc_ids, pa.array(starts, pa.int64()), pa.array(map(len, cut), pa.int64()), pa.array([zlib.crc32(x) for x in cut], pa.int64()), pa.array([x.tobytes() if with_ids else None for x in cut], pa.binary())]
                yield pa.record_batch(columns, names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32", "ids"])

    found = stored.mapInArrow(documents, "part int, block int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    return found.join(bases, ["part", "block"]).select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def documents_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the whole ``documents`` table with the byte-level vocabulary and reads the store back."""
    path = new_folder(spark, "token-store")
    write_store(read(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), path, vocabulary=50257)
    return read_store(spark, path, with_ids=False)
