"""Near-duplicate documents by SimHash fingerprints and distances to pivots.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Two documents are near-duplicates if their fingerprints
differ in at most two bits, and groups are the connected components.

Pairs are found without comparing all of them. Every distinct fingerprint
gets a table of Hamming distances to fixed reference fingerprints (pivots),
kept apart for five blocks of the 64 bits. Two differing bits touch two blocks at most,
so near fingerprints have the same distances in three blocks: these triples
are the join keys. No distance of a near pair differs by more than two, which
discards most of the remaining candidates before their bits are compared.

A key that many fingerprints share would still give a square number of
candidates. Its fingerprints take another exact way: two fingerprints are
within two bits if and only if both are within one bit of a common third, so
each is listed under its 65 closest bit patterns and links to the smallest
entry of each list. A list holds at most 65 fingerprints.

Defined cases: a text without words, or NULL, has fingerprint zero and links
like any other; rows that repeat a ``doc_id`` count as that one document; rows
without a ``doc_id`` take part, but a group made of such rows only has no component id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortix.llm import words
from cohortix.llm.components import components
from cohortix.llm.documents import read_table, text_bytes
from cohortix.sources.workspace import materialize

SHINGLE = 3
MOST_BITS = 2
SEED = 42
PIVOTS = [int(x) for x in words.mix(np.arange(1, 13, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)]
BLOCKS = [(0, 13), (13, 26), (26, 39), (39, 52), (52, 64)]
BUSY_KEY = 64


def _normal(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts in lower case with one space between them, their spans, and each text's first word."""
    begin, end, first = words.word_spans(data, offsets)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = ~words.BLANK[data]
    gaps = np.delete(begin, first[:-1][first[:-1] < len(begin)]) - 1
    data[gaps], inside[gaps] = 32, True
    place = np.cumsum(inside) - 1
    start = place[begin]
    return data[inside].tobytes(), start, start + (end - begin), first


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    out = []
    for _, _, data, offsets in words.slices(*words.flat(texts)):
        text, start, end, first = _normal(data, offsets)
        n_words = np.diff(first)
        count = np.where(n_words >= shingle, n_words - shingle + 1, np.minimum(n_words, 1))
        at = np.repeat(first[:-1], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        last = np.minimum(at + shingle, np.repeat(first[1:], count)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(start[at].tolist(), end[last].tolist())), np.uint64, len(at))
        result = np.zeros(len(n_words), np.uint64)
        full, begins = np.flatnonzero(count), (np.cumsum(count) - count)[count > 0]
        if len(full):
            votes = np.empty((len(full), 64), np.int64)
            for byte in range(8):
                bits = np.unpackbits(((hashes >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.uint8)[:, None], axis=1, bitorder="little")
                votes[:, 8 * byte : 8 * byte + 8] = np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
            result[full] = ((2 * votes > count[full][:, None]).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        out.append(result)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column as a signed long."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts, shingle).view(np.int64)), LongType()).asNondeterministic()(text_bytes(text))


def _pivot_table(prints: DataFrame) -> DataFrame:
    """``print`` with its distance to each pivot and the keys made of the distances within each three blocks."""
    block = {}
    for i, (low, high) in enumerate(BLOCKS):
        mask = (((1 << high) - 1) ^ ((1 << low) - 1)) - ((1 << 64) if high == 64 else 0)
        block[f"block{i}"] = F.struct(*[F.bit_count(F.col("print").bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(mask))).cast("byte").alias(f"d{j}") for j, p in enumerate(PIVOTS)])
    tabled = prints.select("print", *[c.alias(name) for name, c in block.items()])
    keys = F.array(*[F.xxhash64(F.lit(i), *triple) for i, triple in enumerate(combinations(block, len(BLOCKS) - MOST_BITS))])
    whole = F.array(*[sum((F.col(f"{b}.d{j}") for b in block), F.lit(0)).cast("byte") for j in range(len(PIVOTS))])
    return tabled.select("print", whole.alias("distances"), F.explode(keys).alias("key"))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all within two bits of each other."""
    table = _pivot_table(prints)
    shared = materialize(table.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    rows = materialize(table.join(shared, "key"), "pivot-rows")
    few = rows.where(F.col("n") <= BUSY_KEY)
    one, two = few.alias("one"), few.alias("two")
    differences = [F.abs(F.col("one.distances")[j] - F.col("two.distances")[j]) for j in range(len(PIVOTS))]
    pairs = (
        one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.print") < F.col("two.print")) & (F.greatest(*differences) <= MOST_BITS))
        .where(F.bit_count(F.col("one.print").bitwiseXOR(F.col("two.print"))) <= MOST_BITS)
        .select(F.col("one.print").alias("a"), F.col("two.print").alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - ((1 << 64) if i == 63 else 0)).cast("long") for i in range(64)])
    lists = (
        rows.where(F.col("n") > BUSY_KEY)
        .select("print")
        .distinct()
        .select("print", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("pattern"))
        .agg(F.collect_list("print").alias("near"))
        .where(F.size("near") > 1)
    )
    stars = lists.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint as a long), ``component_id`` and ``root``, one fingerprint of the group, of every row."""
    printed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    distinct = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_fingerprints(distinct))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(first, "root").select("print", "component_id", "root"), "components")
    return printed.join(named, "print").select("doc_id", "print", "component_id", "root")


def keep_first_of_each_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns unchanged.

    Rows without an id, or with an id that others have too, are told apart by their texts; they follow all others of their group.
    """
    groups = materialize(near_duplicates(docs, shingle), "groups")
    unclear = materialize(groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("id")), "unclear-ids")
    later = groups.where("component_id < doc_id").select(F.col("doc_id").alias("id"))
    if unclear.isEmpty():
        return docs.join(later, docs["doc_id"] == later["id"], "left_anti")
    same = docs["doc_id"].eqNullSafe(unclear["id"])
    clear = docs.join(unclear, same, "left_anti").join(later, docs["doc_id"] == later["id"], "left_anti")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.join(unclear, same, "left_semi").select(row, fingerprint(F.col("text"), shingle).alias("print"))
    named = rows.join(groups.select("print", "component_id", "root").distinct(), "print").where(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    return clear.union(named.groupBy("root").agg(F.min_by("row", F.xxhash64("row.text")).alias("row")).select("row.*"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one text of each."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
