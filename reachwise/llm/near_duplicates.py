"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes its set of five-word shingles, and equal sets become one class.
A class has 64 MinHash values.  They are read in 16 different orders, and the
classes are sorted in each order, so that similar ones stand side by side: the
neighbour with the longest common prefix is a candidate if four values agree.  The
depth adapts by itself, as neighbours in a crowded region share longer prefixes.
Each class yields at most one candidate per order, however many copies there are.

Candidates are confirmed on the full sets.  Classes that still stand apart in a
shared region are then compared with the region's hub, the class with the fewest
shingles of its own, and those that even this leaves apart with the rest of the region,
so nothing is lost in crowds.  Shingles that no other class has rule out most of these
pairs unseen.  With a similarity of 0.85, four of four values agree in none of the 16
orders in about one of 130,000 pairs (at 0.80, of 4,600); that is the only way to miss a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.llm.words import slices, words_of
from reachwise.operators.components import components
from reachwise.workspace import checkpointed

ORDERS, PREFIX, DEEP = 16, 4, 12
#: Of 64 one-bit MinHash values of a pair at 0.85 about five differ; the deviation is two.
MOST_BITS = 20
#: Size of the filter that spares texts a shuffle: 1,024 maps of 32,768 bits.
FILTER_BITS = 1 << 25
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, ORDERS * PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SETS = "doc_id bigint, text_id bigint, n_shingles bigint, class binary, bits bigint, orders array<binary>"
_NEIGHBOURS = "edge boolean, region binary, a binary, a_n bigint, a_bits bigint, b binary, b_n bigint, b_bits bigint"


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[None, at : at + 2048]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def _class_of(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _orders(signature: np.ndarray) -> list[bytes]:
    """The signature's first values in each order, as bytes that sort like the values."""
    short = np.concatenate([signature, signature]).astype(">u2")
    return [bytes([t]) + short[t * PREFIX : t * PREFIX + DEEP].tobytes() for t in range(ORDERS)]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch["text"]):
            words = words_of(batch["text"].slice(at, to - at))
            sizes, classes, bits, orders = [], [], [], []
            for i in range(to - at):
                shingles = words.shingles(i)
                sizes.append(len(shingles))
                signature = _signature(shingles)
                classes.append(_class_of(shingles) if len(shingles) else None)
                bits.append(int(np.packbits((signature >> np.uint32(17)).astype(np.uint8) & 1).view(">i8")[0]))
                orders.append(_orders(signature) if len(shingles) else [])
            yield pa.record_batch(
                [batch["doc_id"].slice(at, to - at), batch["text_id"].slice(at, to - at), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bits, pa.int64()), pa.array(orders, pa.list_(pa.binary()))],
                names=["doc_id", "text_id", "n_shingles", "class", "bits", "orders"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of successive rows with a common prefix; the partition's ends, to be joined with the next ones."""
    names = ["place", "class", "n_shingles", "bits"]
    end = None
    head = 1 + 2 * PREFIX
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch.select(names)])
        if end is None:
            yield _edge(rows.slice(0, 1))
        else:
            rows = pa.concat_tables([end, rows])
        end = rows.slice(rows.num_rows - 1)
        rows = rows.combine_chunks()
        place = np.array(rows["place"].to_pylist(), dtype=f"S{1 + 2 * DEEP}").view(np.uint8).reshape(rows.num_rows, -1)[:, :head]
        at = pa.array(np.flatnonzero((place[1:] == place[:-1]).all(axis=1)))
        a, b = rows.take(at), rows.slice(1).take(at) if rows.num_rows > 1 else rows.slice(0, 0)
        yield from pa.table(
            [pa.array([False] * len(at)), pc.binary_slice(a["place"], 0, head), a["class"], a["n_shingles"], a["bits"], b["class"], b["n_shingles"], b["bits"]],
            names=["edge", "region", "a", "a_n", "a_bits", "b", "b_n", "b_bits"],
        ).to_batches()
    if end is not None:
        yield _edge(end)


def _edge(row: pa.Table) -> pa.RecordBatch:
    none = [pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())]
    row = row.combine_chunks()
    columns = [pa.array([True]), *(row[c].combine_chunks() for c in row.column_names), *none]
    return pa.record_batch(columns, names=["edge", "region", "a", "a_n", "a_bits", "b", "b_n", "b_bits"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in slices(batch["text"]):
            words = words_of(batch["text"].slice(at, to - at))
            sets = [words.shingles(i) for i in range(to - at)]
            yield pa.record_batch([pa.array(map(_class_of, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["class", "shingles"])


def _similar(percent: int):
    """Whether two sets of sorted 64-bit shingles share ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return similar


def _likely(percent: int) -> str:
    """A cheap test that no pair of the wanted similarity fails: set sizes and one-bit signatures."""
    return f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n) AND bit_count(a_bits ^ b_bits) <= {MOST_BITS}"


def _possible(percent: int) -> str:
    """``_likely``, and an exact bound from the shingles that no other class has.

    These are never shared, so they count in the union and not in the intersection.
    """
    shared = "least(a_n - a_own, b_n - b_own)"
    union = "(a_own + b_own + greatest(a_n - a_own, b_n - b_own))"
    return f"{_likely(percent)} AND 100 * {shared} >= {percent} * {union}"


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("b_set"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", _similar(percent)("a_set", "b_set").alias("similar"))
    return checkpointed(found, "confirmed").where("similar").select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their shingle sets share ``percent`` of their union, and a
    component is what links connect; its id is its smallest ``doc_id``, and ``kept`` marks
    the rows with that id.  Texts without words are linked with nothing and stay.  Repeated
    rows get the same answer; null ids take part and come out as null ids.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    return _labelled(docs, percent).drop("text_id")


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each component, the one with the smallest ``doc_id``, all columns as they are.

    Of repeated rows one stays.  An id with several texts is judged text by text.
    """
    found = checkpointed(_labelled(docs, percent), "labelled")
    repeated = found.where("kept").groupBy("doc_id", "text_id").count().where("count > 1").select("doc_id", "text_id")
    repeated = checkpointed(repeated, "repeated")
    other = found.where("NOT kept").select("doc_id", "text_id").distinct().unionByName(repeated)
    out = _among(docs, other, "left_anti")
    if repeated.isEmpty():
        return out
    return out.unionByName(_among(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def _among(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are among ``keys`` (``left_semi``) or are not (``left_anti``).

    Only rows that may be among them take part in the join, so the other texts stay where they are.
    """
    keys = checkpointed(keys, "keys")
    possible, others = _parted(docs, keys)
    same = possible["doc_id"].cast("bigint").eqNullSafe(keys["doc_id"]) & (F.xxhash64(possible["text"].cast("string")) == keys["text_id"])
    found = possible.join(keys, same, how)
    return found if how == "left_semi" else others.unionByName(found)


def _parted(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may be among ``keys``, and those that surely are not.

    Each key sets one of ``FILTER_BITS`` bits, which every task gets: 4 MB, however many keys there are.
    """
    def bit(doc_id: Column, text_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id, text_id), F.lit(FILTER_BITS))

    places = keys.select(bit(F.col("doc_id"), F.col("text_id")).alias("_bit")).select(F.expr("_bit DIV 32768").alias("_part"), F.expr("_bit % 32768").alias("_bit"))
    maps = places.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    marked = docs.withColumn("_bit", bit(F.col("doc_id").cast("bigint"), F.xxhash64(F.col("text").cast("string")))).withColumn("_part", F.expr("_bit DIV 32768"))
    marked = marked.join(F.broadcast(maps), "_part", "left")
    byte = "CAST(conv(hex(substring(_map, CAST(_bit % 32768 DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    possible = F.coalesce(F.expr(f"getbit({byte}, CAST(_bit % 8 AS INT)) = 1"), F.lit(False))
    return tuple(marked.where(rows).drop("_bit", "_part", "_map") for rows in (possible, ~possible))


def _labelled(docs: DataFrame, percent: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("text_id"))
    rows = checkpointed(texts.mapInArrow(_sets, _SETS), "shingle-sets")
    classes = rows.where("class IS NOT NULL").groupBy("class", "n_shingles", "bits", "orders").agg(F.min("doc_id").alias("doc_id"))
    places = classes.select(F.explode("orders").alias("place"), "class", "n_shingles", "bits")
    side_by_side = checkpointed(places.repartitionByRange("place", "class").sortWithinPartitions("place", "class").mapInArrow(_neighbours, _NEIGHBOURS), "neighbours")
    ends = side_by_side.where("edge").select(F.col("region").alias("place"), F.col("a").alias("class"), F.col("a_n").alias("n_shingles"), F.col("a_bits").alias("bits"))
    across = ends.repartition(1).sortWithinPartitions("place", "class").mapInArrow(_neighbours, _NEIGHBOURS)
    near = side_by_side.unionByName(across).where("NOT edge AND a != b")
    pairs = near.where(_likely(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    members = near.select("region", F.explode(F.array(F.struct(F.col("a").alias("class"), F.col("a_n").alias("n"), F.col("a_bits").alias("bits")), F.struct(F.col("b").alias("class"), F.col("b_n").alias("n"), F.col("b_bits").alias("bits")))).alias("x")).select("region", "x.*").distinct()
    wanted = checkpointed(rows.join(members.select("class").distinct(), "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id")), "wanted")
    sets = texts.join(wanted.select("doc_id").distinct(), texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").mapInArrow(_shingles, "class binary, shingles binary")
    sets = checkpointed(sets.dropDuplicates(["class"]), "sets")

    def extended(links: DataFrame, groups: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        more = _confirmed(checkpointed(candidates.join(pairs, ["a", "b"], "left_anti"), "apart"), sets, percent)
        if more.isEmpty():
            return links, groups
        return links.unionByName(more), components(links.unionByName(more))

    links = _confirmed(pairs, sets, percent)
    groups = components(links)
    crowds = _crowds(members, groups, sets, percent)
    links, groups = extended(links, groups, _with_hub(crowds, percent))
    links, groups = extended(links, groups, _apart(crowds, groups, percent))

    labels = rows.groupBy("class").agg(F.min("doc_id").alias("doc_id")).where("class IS NOT NULL").join(groups.withColumnRenamed("node", "class"), "class")
    least = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = labels.join(least, "component").select("class", "component_id")
    alone = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("own_id"))
    known = alone.join(linked, "class", "left").select("class", F.coalesce("component_id", "own_id").alias("component_id"))
    out = rows.select("doc_id", "text_id", "n_shingles", "class").join(known, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _shingle_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for owner, shingles in zip(batch["owner"], batch["shingles"]):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.record_batch([pa.array(values), pa.array(np.full(len(values), owner.as_py()))], names=["shingle", "owner"])


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` of the regions that hold more than one component, with theirs and the region's largest."""
    placed = members.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    placed = checkpointed(placed, "regions")
    mixed = placed.groupBy("region").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(mixed.select("region", "main"), "region")


def _crowds(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``region, class, n, bits, own`` of classes that may have a link to another component of their region.

    ``own`` counts the shingles that no other class in such regions has.  A class with too
    many of them is similar to none.
    """
    mixed = checkpointed(_placed(members, groups).select("region", "class", "n", "bits", F.xxhash64("class").alias("owner")), "mixed")
    owned = sets.join(mixed.select("class", "owner").distinct(), "class").select("owner", "shingles").mapInArrow(_shingle_owners, "shingle bigint, owner bigint")
    single = owned.groupBy("shingle").agg(F.count("*").alias("owners"), F.min("owner").alias("owner")).where("owners = 1")
    own = checkpointed(single.groupBy("owner").agg(F.count("*").alias("own")), "own-shingles")
    crowds = mixed.join(own, "owner", "left").drop("owner").withColumn("own", F.coalesce("own", F.lit(0)))
    return checkpointed(crowds.where(F.expr(f"100 * (n - own) >= {percent} * n")), "crowds")


def _with_hub(crowds: DataFrame, percent: int) -> DataFrame:
    """Each class of a region with the one that has the smallest share of shingles of its own."""
    hubs = crowds.groupBy("region").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "class", "n", "bits", "own")).alias("hub"))
    one = crowds.select("region", F.col("class").alias("x"), F.col("n").alias("a_n"), F.col("bits").alias("a_bits"), F.col("own").alias("a_own"))
    hubs = hubs.select("region", F.col("hub.class").alias("y"), F.col("hub.n").alias("b_n"), F.col("hub.bits").alias("b_bits"), F.col("hub.own").alias("b_own"))
    met = one.join(hubs, "region").where("x != y").where(_possible(percent))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _apart(crowds: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs in a region that no link connects yet: each class outside its largest component with the others.

    Two classes may share several regions, one for each order at most; they meet in the first.
    """
    regions = crowds.groupBy("class").agg(F.collect_set("region").alias("regions"))
    placed = checkpointed(_placed(crowds, groups).join(regions, "class"), "placed")
    one = placed.where("component != main").select("region", F.col("class").alias("x"), F.col("n").alias("a_n"), F.col("bits").alias("a_bits"), F.col("own").alias("a_own"), F.col("component").alias("x_component"), F.col("regions").alias("x_regions"))
    other = placed.select(F.col("region").alias("of"), "main", F.col("class").alias("y"), F.col("n").alias("b_n"), F.col("bits").alias("b_bits"), F.col("own").alias("b_own"), F.col("component").alias("y_component"), F.col("regions").alias("y_regions"))
    new = F.expr("x_component != y_component AND (y_component = main OR x < y)")
    first = F.array_min(F.array_intersect("x_regions", "y_regions")) == F.col("region")
    met = one.join(other, (F.col("region") == F.col("of")) & new & F.expr(_possible(percent)) & first)
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
