"""A Merkle manifest of a table: proves that a row belongs to it, and shows if a row was changed.

Every row is hashed to a leaf.  Leaves form one tree for each part of the table (a language,
a source), and the roots of the parts form a tree on top.  Only every tenth level is stored.
What lies between is worked out again when proofs are wanted: the nodes of a subtree come
from the stored ones below it, give each of them its siblings, and are forgotten.  So no
task holds more than 1,024 stored nodes, however large the table is.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachwise.llm.tables import read
from reachwise.workspace import checkpointed, new_folder

#: Successive nodes that are hashed together.
RUN = 2
_SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "array<struct<before: string, after: string>>"


def leaf_of(*columns: Column) -> Column:
    """The SHA-256 of a row in lower-case hex: every value behind its length in bytes and a colon, or ``-`` for null."""

    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _subtree(nodes: list[str], n: int, span: int) -> list[list[str]]:
    """All levels above ``nodes`` up to the next stored one, or to the root of a tree of ``n`` nodes."""
    levels, width = [nodes], 1
    while width < min(n, span):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        width *= RUN
    return levels


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, the place in their ``tree``, and ``n``, the tree's size; no task sees a whole tree."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = checkpointed(rows.withColumn("place", F.monotonically_increasing_id()), "leaves-in-order").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    parts = parts.withColumn("before", F.sum("size").over(tree.orderBy("part")) - F.col("size")).withColumn("n", F.sum("size").over(tree))
    rows = rows.join(parts, ["tree", "part"]).withColumn("at", F.col("place") - F.col("first") + F.col("before"))
    return rows.drop("part", "place", "first", "size", "before")


def _above(span: int) -> Column:
    return F.floor(F.col("at") / span).alias("above")


def _stored_levels(nodes: DataFrame, folder: str, span: int) -> list[DataFrame]:
    """Writes ``nodes`` and each level with a node for ``span`` of the last one, up to the one that holds only roots."""

    def root(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("at")
        n = subtree["n"][0].as_py()
        top = _subtree(subtree["digest"].to_pylist(), n, span)[-1][0]
        return pa.table({"tree": subtree["tree"][:1], "at": [subtree["at"][0].as_py() // span], "n": [-(-n // span)], "digest": [top]})

    spark, levels = nodes.sparkSession, []
    while True:
        path = f"{folder}/{len(levels)}"
        nodes.write.parquet(path)
        levels.append(spark.read.schema(nodes.schema).parquet(path))
        if levels[-1].where("n > 1").isEmpty():
            return levels
        nodes = levels[-1].select("tree", "at", "n", "digest").groupBy("tree", _above(span)).applyInArrow(root, "tree string, at bigint, n bigint, digest string")


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the parts' trees and of the tree over their roots, leaves first."""

    parts: list[DataFrame]
    top: list[DataFrame]
    span: int


def write_manifest(leaves: DataFrame, folder: str, levels: int = 10) -> Manifest:
    """Builds the trees over ``leaves`` (``part``, ``doc_id``, ``leaf``) in a new folder and stores every ``levels``-th level.

    All other columns stay with the leaves in a struct named ``row``.  Leaves stand in the order of ``doc_id`` (null first, equal ids by leaf), parts in the
    order of their names as bytes (null first).  Repeated rows are leaves like others.  Without
    rows there is no root.
    """
    # A part's name behind a mark, so that null and the empty name differ and null comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    row = F.struct(*(F.col(c) for c in leaves.columns if c not in ("doc_id", "leaf")))
    nodes = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), row.alias("row"))
    parts = _stored_levels(_numbered(checkpointed(nodes, "leaves"), "doc_id", "digest"), f"{folder}/parts", RUN**levels)
    roots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest")
    return Manifest(parts, _stored_levels(_numbered(roots, "branch"), f"{folder}/top", RUN**levels), RUN**levels)


def _with_paths(levels: list[DataFrame], tops: DataFrame, span: int) -> DataFrame:
    """The lowest level with each node's ``path``: its siblings on the way up to ``tops``, whose paths go on from there.

    Further columns of ``tops`` are handed down.
    """
    handed = [c for c in tops.columns if c not in ("tree", "at", "path")]
    for nodes in reversed(levels):
        schema = StructType([*nodes.schema, *tops.select("path", *handed).schema])
        tops = nodes.groupBy("tree", _above(span)).cogroup(tops.withColumnRenamed("at", "above").groupBy("tree", "above")).applyInArrow(_siblings(handed, span), schema)
    return tops


def _siblings(handed: list[str], span: int):
    def paths(subtree: pa.Table, top: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("at")
        levels = _subtree(subtree["digest"].to_pylist(), subtree["n"][0].as_py(), span)[:-1]
        onwards = top["path"][0].as_py()
        before, after, rows = [], [], subtree.num_rows
        for i in range(rows):
            for level in levels:
                start = i - i % RUN
                before.append("".join(level[start:i]))
                after.append("".join(level[i + 1 : start + RUN]))
                i //= RUN
            before += [step["before"] for step in onwards]
            after += [step["after"] for step in onwards]
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_SIBLINGS))
        ends = pa.array(range(0, len(before) + 1, max(len(before) // rows, 1))[: rows + 1] if before else [0] * (rows + 1), pa.int32())
        subtree = subtree.append_column("path", pa.ListArray.from_arrays(ends, steps))
        for name in handed:
            subtree = subtree.append_column(name, pa.repeat(top[name][0], rows))
        return subtree

    return paths


def with_proofs(manifest: Manifest) -> DataFrame:
    """``doc_id, leaf, row, path, subroot, root`` for every leaf; ``subroot`` is the root of its part.

    A step of ``path`` has the siblings ``before`` and ``after`` the node, as hex text; both
    are empty where a node is hashed alone.
    """
    root = manifest.top[-1].select("tree", "at", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    branches = _with_paths(manifest.top, root, manifest.span)
    subroots = branches.select(F.col("branch").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(manifest.parts, subroots, manifest.span).select("doc_id", F.col("digest").alias("leaf"), "row", "path", "subroot", "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of the whole ``documents`` table by language, and what it says of rows of which a seventh is changed."""
    docs = read(spark, data_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        F.col("lang").alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"),
        leaf_of(*rest, F.col("n_chars"), F.col("text")).alias("leaf"), F.when(changed, leaf_of(*rest, F.col("n_chars") + 1, F.col("text"))).alias("changed"),
    )
    proofs = with_proofs(write_manifest(leaves, new_folder(spark, "manifest")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    out = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("row.changed", "leaf"), F.col("path")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
