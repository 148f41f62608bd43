"""Per-brand stage tables.

A stage table is a Parquet dataset partitioned by ``brand`` and, below each
brand, by ``version``.  Storing a brand's result adds a new version folder
and readers see only each brand's newest version, so replacing a slice
deletes nothing, and a version counts only once its write was committed: other brands are untouched, an empty result hides the old
rows (Spark writes a schema-only file for it), a rerun after a stop simply
adds a newer version, and a reader never sees two runs mixed.  Versions are
named by UTC write time plus a random tag, so they sort in write order.
Older versions stay until whoever owns the storage prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reachwise.workspace import fixed_folder, is_finished

VERSION = "version"

# Characters that are percent-escaped in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\{[]^\x7f')


def escape_partition_value(value: str) -> str:
    return "".join(
        f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value
    )


def stage_root(spark: SparkSession, root: str | None = None) -> str:
    return root if root is not None else fixed_folder(spark, "stage")


def slice_path(root: str, table: str, brand: str) -> str:
    return f"{root.rstrip('/')}/{table}/brand={escape_partition_value(brand)}"


def new_version() -> str:
    """A version name that sorts after every earlier one written by this clock."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version folder under ``folder`` (never over existing files)."""
    path = f"{folder.rstrip('/')}/{VERSION}={new_version()}"
    df.write.format(fmt).save(path)
    return path


def stored_versions(paths: Sequence[str]) -> list[str]:
    """The ``version=`` folder names found along ``paths``, the newest first."""
    return sorted({seg.split("=", 1)[1] for p in paths for seg in p.split("/") if seg.startswith(f"{VERSION}=")}, reverse=True)


def read_newest(spark: SparkSession, base: str, keys: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Rows of the newest version under ``base`` for each value of the partition columns ``keys``.

    The newest versions are found from the file listing the reader already
    holds (``inputFiles``), not from the rows, so an empty newest version
    still wins; the rows are then read with the version filter pruning every
    other version's files.  A version whose write never finished is passed
    over.  The partition columns ``keys`` are read as text.
    """
    base = base.rstrip("/")
    df = spark.read.format(fmt).option("basePath", base).load(base)
    if keys:
        fields = [StructField(f.name, StringType()) if f.name in keys else f for f in df.schema.fields]
        df = spark.read.format(fmt).schema(StructType(fields)).option("basePath", base).load(base)
    versions: dict = defaultdict(dict)
    for path in df.inputFiles():
        folders = path.split("/")[:-1]
        if not folders or not folders[-1].startswith(f"{VERSION}="):
            continue
        version = unquote(folders[-1].split("=", 1)[1])
        key = tuple(folders[-1 - len(keys):-1]) if keys else ()
        versions[key][version] = "/".join(folders)
    newest = [next((v for v in sorted(found, reverse=True) if is_finished(spark, found[v])), None) for found in versions.values()]
    if versions and not any(newest):
        raise FileNotFoundError(f"no finished version under {base}")
    return df.where(F.col(VERSION).isin(sorted(filter(None, newest)))).drop(VERSION)


def replace_brand_slice(df: DataFrame, root: str, table: str, brand: str) -> str:
    """Store ``df`` as ``brand``'s whole slice of ``table`` under ``root`` (a new version)."""
    body = df.drop("brand") if "brand" in df.columns else df
    return write_version(body, slice_path(root, table, brand))


def read_brand_slice(spark: SparkSession, root: str, table: str, brand: str) -> DataFrame:
    return read_newest(spark, slice_path(root, table, brand))


def read_stage_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The whole table with its ``brand`` partition column, newest version of each brand."""
    return read_newest(spark, f"{root.rstrip('/')}/{table}", ["brand"])


def store_and_reload(spark: SparkSession, df: DataFrame, table: str, brand: str, root: str | None = None) -> DataFrame:
    """Store a new version of the brand's slice of a stage table and return what was stored."""
    r = stage_root(spark, root)
    replace_brand_slice(df, r, table, brand)
    return read_brand_slice(spark, r, table, brand)
