"""Keyed tables kept current by merging batches, on plain Parquet.

A keyed table lives in one folder:

* ``log/batch_id=<n>`` holds batch ``n`` as it was merged (one row per key);
* ``base/upto=<n>`` is a compacted snapshot of every batch up to ``n``.

Merging a batch writes only that batch, in overwrite mode, so a batch
applied again after a stop rewrites the same folder with the same rows and
changes nothing. The current table is, per key, the row of the newest batch
that carries it (newest base first, then later batches); :func:`compact`
folds the batches into a new snapshot so reads stay one scan of the
snapshot plus a few small batches. Writing a batch costs the batch, not the
table; the per-key choice is one shuffle on the key, with a map-side
partial step.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION = "__version"


def _read_or_none(spark: SparkSession, schema: StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _with_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields, StructField(name, LongType())])


def newest_per_key(rows: DataFrame, keys: list[str], version: str = VERSION) -> DataFrame:
    """Per key, the row with the highest ``version`` (version column dropped)."""
    values = [c for c in rows.columns if c not in keys and c != version]
    if not values:
        return rows.select(*keys).distinct()
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(version)).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in values])


def merge_batch(batch: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Merges ``batch`` into the keyed table at ``root`` as batch ``batch_id``.

    Equal-key rows within one batch are whole-row copies, so any one is
    kept. Rerunning the same batch id with the same rows changes nothing.
    """
    one_per_key = batch.dropDuplicates(keys)
    one_per_key.write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")


def _snapshot_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    marks = _read_or_none(spark, StructType([StructField("upto", LongType())]), f"{root}/base")
    if marks is None:
        return None
    if before is not None:
        marks = marks.where(F.col("upto") < before)
    return marks.agg(F.max("upto")).first()[0]


def stored_versions(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Every stored row that may be the newest of its key, with its batch as ``VERSION``.

    ``schema`` may name only some of the columns. With ``before``, only
    batches before that one count. Batch folders are kept after compaction, so
    the table before any batch can be rebuilt, which lets a batch be replayed
    against the state it first met.
    """
    upto = _snapshot_version(spark, root, before)
    parts: list[DataFrame] = []
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{root}/base/upto={upto}")
        parts.append(base.withColumn(VERSION, F.lit(upto).cast("bigint")))
    log = _read_or_none(spark, _with_field(schema, "batch_id"), f"{root}/log")
    if log is not None:
        if upto is not None:
            log = log.where(F.col("batch_id") > upto)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        parts.append(log.withColumnRenamed("batch_id", VERSION))
    if not parts:
        return spark.createDataFrame([], _with_field(schema, VERSION))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def current(
    spark: SparkSession, root: str, schema: StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """The keyed table as of its last merged batch, or as it was before batch ``before``."""
    return newest_per_key(stored_versions(spark, root, schema, before), keys).select(*schema.fieldNames())


def compact(spark: SparkSession, root: str, schema: StructType, keys: list[str], upto: int) -> None:
    """Writes the current table as the snapshot of every batch up to ``upto``.

    A snapshot at ``upto`` or later already holds those batches, so
    compacting again after a restart does nothing.
    """
    done = _snapshot_version(spark, root)
    if done is not None and done >= upto:
        return
    current(spark, root, schema, keys).write.mode("overwrite").parquet(f"{root}/base/upto={upto}")
