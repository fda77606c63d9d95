"""Toxicity scores from a sparse logistic regression over hashed words and word pairs.

A document's features are its distinct words, pairs of neighbours and skip pairs
(words with one between them), in lower case, as 32-bit hashes. FTRL-Proximal learns one
weight for each, document by document: every feature has its own learning
rate, which falls as it gathers gradient, and an L1 penalty keeps all weights at
zero that little evidence supports. What is left are a few hundred to a few thousand weights,
which are small enough to travel with the tasks that score the whole corpus.

The model is fitted by one task on at most about ``SAMPLE`` labelled documents, drawn by
a hash of their ids. The driver only receives the weights.

Defined cases: a NULL or empty text has no features and gets the score of the intercept; NULL labels are ignored; a document
with several labels counts as toxic if one says so; without labels of both kinds every document gets the share
of toxic labels (0 if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortix.llm import words
from cohortix.llm.documents import read_table, text_bytes

SAMPLE = 20_000
LEAST = 3  # features that fewer documents of the sample have get no weight
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 12.0, 0.1
PASSES = 6

# Lower case, and blanks for all ASCII characters but letters and digits; other bytes stay.
_PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.int64)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN = _PLAIN.astype(np.uint8)


class Weights(NamedTuple):
    """Feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def document_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature hashes of all texts, repeats included, and the text of each."""
    data = _PLAIN[data]
    begin, end, first = words.word_spans(data, offsets)
    one = words.span_hashes(data, begin, end)
    text = words.owners(first)
    hashes, texts = [one], [text]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        hashes.append(words.mix(one[:-step][same] * np.uint64(2 * step + 1) + one[step:][same]))
        texts.append(text[step:][same])
    return np.concatenate(hashes).astype(np.uint32), np.concatenate(texts)


def fit(features: list[np.ndarray], toxic: np.ndarray) -> Weights:
    """FTRL-Proximal over documents given as arrays of distinct features."""
    if len(np.unique(toxic)) < 2:
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-9), 1 - 1e-9)
        return Weights(np.zeros(0, np.uint32), np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    known, count = np.unique(np.concatenate(features), return_counts=True)
    known = known[count >= LEAST]
    # The last coordinate is the intercept, which has no penalty.
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    penalty = np.append(np.full(len(known), L1), 0.0)
    rows = []
    for f in features:
        at = np.searchsorted(known, f)
        found = at < len(known)
        found[found] = known[at[found]] == f[found]
        rows.append(np.append(at[found], len(known)))

    def weight(at) -> np.ndarray:
        excess = np.maximum(0, np.abs(z[at]) - penalty[at])
        return -np.sign(z[at]) * excess / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    for _ in range(PASSES):
        for at, label in zip(rows, toxic):
            w = weight(at)
            slope = 1 / (1 + np.exp(-min(max(w.sum(), -30), 30))) - label
            total = n[at] + slope * slope
            z[at] += slope - (np.sqrt(total) - np.sqrt(n[at])) / RATE * w
            n[at] = total
    w = weight(slice(None))
    used = np.flatnonzero(w[:-1])
    return Weights(known[used], w[used].astype(np.float32), float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """Weights from the labelled documents; ``labels`` has ``doc_id`` and ``toxic``."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    part = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(part * 1_000_000))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for _, _, data, offsets in words.slices(*words.flat(batch["text"])):
                hashes, text = document_features(data, offsets)
                keys = np.unique((text.astype(np.uint64) << np.uint64(32)) | hashes)
                bounds = np.searchsorted(keys >> np.uint64(32), np.arange(len(offsets)))
                packed += [keys[a:b].astype(np.uint32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["order"], batch["toxic"], pa.array(packed, pa.binary())], ["order", "toxic", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            features += [np.frombuffer(f, np.uint32) for f in batch["features"].to_pylist()]
            toxic += batch["toxic"].to_pylist()
        w = fit(features, np.array(toxic, float))
        yield pa.RecordBatch.from_pydict({"features": [w.features.tobytes()], "values": [w.values.tobytes()], "intercept": [w.intercept]})

    labelled = docs.select("doc_id", "text").join(drawn, "doc_id").select(F.xxhash64("doc_id", F.lit(12)).alias("order"), "toxic", text_bytes().alias("text"))
    featured = labelled.mapInArrow(extract, "order long, toxic int, features binary")
    got = featured.repartition(1).sortWithinPartitions("order", "features", "toxic").mapInArrow(train, "features binary, values binary, intercept double").first()
    if got is None:
        return fit([], np.zeros(0))
    return Weights(np.frombuffer(got.features, np.uint32), np.frombuffer(got["values"], np.float32), got.intercept)


def score(text: Column, weights: Weights) -> Column:
    """The probability that each text is toxic."""
    near = np.zeros(1 << 20, bool)
    near[weights.features >> np.uint32(12)] = True
    near = np.packbits(near)

    def run(texts: pa.Array) -> pa.Array:
        listed, out = np.unpackbits(near).astype(bool), []
        for _, _, data, offsets in words.slices(*words.flat(texts)):
            hashes, text = document_features(data, offsets)
            maybe = listed[hashes >> np.uint32(12)]
            keys = np.unique((text[maybe].astype(np.uint64) << np.uint64(32)) | hashes[maybe])
            hashes, text = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)
            at = np.minimum(np.searchsorted(weights.features, hashes), max(0, len(weights.features) - 1))
            found = weights.features[at] == hashes if len(hashes) else np.zeros(0, bool)
            out.append(np.bincount(text[found], weights.values[at[found]], len(offsets) - 1))
        total = np.concatenate([*out, np.zeros(0)]) + weights.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))), pa.float64())

    return F.arrow_udf(run, DoubleType())(text_bytes(text))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels the model may not learn from: a fifth of all, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out to measure it by."""
    docs = read_table(spark, data_dir, "documents")
    weights = learn(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
