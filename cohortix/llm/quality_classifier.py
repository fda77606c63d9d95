"""A text-quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector. Its word vector is the
sum of the index vectors of the words around it, over the whole corpus, so
words used alike get similar vectors. Words share a hashed vocabulary of
``BUCKETS`` entries, which keeps the table of vectors at a fixed size however
large the corpus is. A document is the mean and the spread of its words'
vectors. A two-layer network, trained on a bounded sample of labelled
documents, turns this into a score; a temperature fitted on labelled
documents that took no part in the training makes the scores probabilities.

Defined cases: a NULL or empty text has all-zero features and is scored like
any other; NULL labels are ignored; without labels of both kinds every
document gets the share of good labels (0.5 if there are none).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from cohortix.llm import words
from cohortix.llm.documents import read_table, text_bytes
from cohortix.sources.workspace import materialize

BUCKETS = 1 << 14
SIZE = 32
REACH = 2
SAMPLE = 50_000
HIDDEN = 32
_STEP = 1 << 17


def index_vectors() -> np.ndarray:
    """The random index vectors: ``SIZE`` rows of -1, 0 or 1, a quarter of them set, one column for each bucket."""
    draws = np.random.default_rng(7).integers(0, 8, (SIZE, BUCKETS))
    return ((draws == 0).astype(np.int8) - (draws == 1).astype(np.int8)).astype(np.int8)


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end, first = words.word_spans(data, offsets)
    return (words.span_hashes(data, begin, end) >> np.uint64(50)).astype(np.int64), first


def _context_sums(batches):
    """Sums the index vectors around each word over one task's texts."""
    index = index_vectors()
    sums, seen = np.zeros((SIZE, BUCKETS), np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in words.slices(*words.flat(batch.column(0))):
            bucket, first = _buckets(data, offsets)
            text = words.owners(first)
            for a in range(0, len(bucket), _STEP):
                b = min(a + _STEP, len(bucket))
                around = np.zeros((SIZE, b - a), np.int8)
                for shift in (*range(-REACH, 0), *range(1, REACH + 1)):
                    i, j = max(a, -shift), min(b, len(bucket) - shift)
                    if i < j:
                        around[:, i - a : j - a] += index[:, bucket[i + shift : j + shift]] * (text[i:j] == text[i + shift : j + shift])
                for k in range(SIZE):
                    sums[k] += np.bincount(bucket[a:b], around[k], BUCKETS).astype(np.int64)
                seen += np.bincount(bucket[a:b], minlength=BUCKETS)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(seen[used]), *(pa.array(sums[k, used]) for k in range(SIZE))],
        ["bucket", "seen", *(f"v{k}" for k in range(SIZE))],
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vectors of the whole corpus: ``BUCKETS`` rows, so at most a few MB."""
    dims = [f"v{k}" for k in range(SIZE)]
    partial = docs.select(text_bytes()).mapInArrow(_context_sums, "bucket int, seen long, " + ", ".join(f"{d} long" for d in dims))
    rows = partial.groupBy("bucket").agg(F.sum("seen").alias("seen"), *[F.sum(d).alias(d) for d in dims]).toArrow()
    table = np.zeros((BUCKETS, SIZE))
    if rows.num_rows:
        at, seen = rows["bucket"].to_numpy(), rows["seen"].to_numpy().astype(float)
        means = np.stack([rows[d].to_numpy() for d in dims], axis=1) / seen[:, None]
        means -= np.average(means, axis=0, weights=seen)
        table[at] = means / (np.linalg.norm(means, axis=1, keepdims=True) + 0.05)
    return table.astype(np.float32)


def pool(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, one row for each."""
    out = []
    for _, _, data, offsets in words.slices(*words.flat(texts)):
        bucket, first = _buckets(data, offsets)
        text, sums = words.owners(first), np.zeros((len(offsets) - 1, 2 * SIZE))
        for a in range(0, len(bucket), _STEP):
            part = text[a : a + _STEP]
            vectors = table[bucket[a : a + _STEP]]
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sums[part[starts], :SIZE] += np.add.reduceat(vectors, starts, axis=0)
            sums[part[starts], SIZE:] += np.add.reduceat(vectors * vectors, starts, axis=0)
        sums /= np.maximum(1, np.diff(first))[:, None]
        sums[:, SIZE:] = np.sqrt(np.maximum(0, sums[:, SIZE:] - sums[:, :SIZE] ** 2))
        out.append(sums.astype(np.float32))
    return np.concatenate(out) if out else np.zeros((0, 2 * SIZE), np.float32)


def features(text: Column, table: np.ndarray) -> Column:
    """The pooled features of a text column as packed 32-bit floats."""

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pool(texts, table)], pa.binary())

    return F.arrow_udf(pack, BinaryType()).asNondeterministic()(text_bytes(text))


class Network:
    """Two dense layers and a temperature, in numpy."""

    def __init__(self, x: np.ndarray, y: np.ndarray, calibration: np.ndarray, seed: int = 3, epochs: int = 60):
        """Trains on rows where ``calibration`` is false and fits the temperature on the others."""
        self.share = float(y.mean()) if len(y) else 0.5
        self.constant = len(np.unique(y[~calibration])) < 2
        if self.constant:
            return
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        rng = np.random.default_rng(seed)
        parts = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.parts, self.temperature = parts, 1.0
        inputs, truth = (x[~calibration] - self.mean) / self.scale, y[~calibration]
        first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for epoch in range(epochs):
            order = rng.permutation(len(inputs))
            for a in range(0, len(order), 256):
                rows, target = inputs[order[a : a + 256]], truth[order[a : a + 256]]
                hidden = np.maximum(0, rows @ parts[0] + parts[1])
                error = (1 / (1 + np.exp(-np.clip(hidden @ parts[2] + parts[3], -30, 30))) - target) / len(rows)
                back = np.outer(error, parts[2]) * (hidden > 0)
                slopes = [rows.T @ back + 1e-4 * parts[0], back.sum(0), hidden.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
                step += 1
                rate = 0.003 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for p, s, m, v in zip(parts, slopes, first, second):
                    m += 0.1 * (s - m)
                    v += 0.001 * (s * s - v)
                    p -= rate * m / (np.sqrt(v) + 1e-8)
        if len(np.unique(y[calibration])) == 2:
            logits, truth = self.logits(x[calibration]), y[calibration]
            choices = np.geomspace(0.25, 16, 97)
            losses = [np.mean(np.logaddexp(0, -(2 * truth - 1) * logits / t)) for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum(0, (x - self.mean) / self.scale @ self.parts[0] + self.parts[1])
        return hidden @ self.parts[2] + self.parts[3]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        if self.constant:
            return np.full(len(x), self.share)
        return 1 / (1 + np.exp(-np.clip(self.logits(x.astype(float)) / self.temperature, -500, 500)))


def draw_labels(labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``quality`` of at most about ``sample`` labelled documents, drawn by a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    part = min(1.0, sample / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(part * 1_000_000))


def train(featured: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fits the network on a sample of the labelled documents.

    ``featured`` has ``doc_id`` and ``features``; ``labels`` has ``doc_id`` and ``quality``.
    """
    rows = featured.join(draw_labels(labels, sample), "doc_id").select("doc_id", "features", "quality", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)).alias("fold"))
    got = rows.toArrow().sort_by([("doc_id", "ascending")])
    x = np.frombuffer(b"".join(got["features"].to_pylist()), np.float32).reshape(-1, 2 * SIZE).astype(float)
    return Network(x, got["quality"].to_numpy().astype(float), got["fold"].to_numpy() == 0)


def score(packed: Column, network: Network) -> Column:
    """Scores of packed features, from 0 to 1."""

    def run(rows: pa.Array) -> pa.Array:
        x = np.frombuffer(b"".join(rows.to_pylist()), np.float32).reshape(-1, 2 * SIZE)
        return pa.array(network.scores(x), pa.float64())

    return F.arrow_udf(run, DoubleType()).asNondeterministic()(packed)


def keep_likely_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents scored at ``least`` or more, with their columns unchanged.

    The ids of the training sample, which has a fixed bound, go to the documents, so that no text is shuffled.
    """
    table = word_vectors(docs)
    sample = F.broadcast(draw_labels(labels).select("doc_id"))
    featured = materialize(docs.join(sample, "doc_id", "left_semi").select("doc_id", features(F.col("text"), table).alias("features")), "features")
    network = train(featured, labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, features(F.col("text"), table).alias("features")).where(score(F.col("features"), network) >= least).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a third of all, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out to measure it by."""
    docs = read_table(spark, data_dir, "documents")
    table = word_vectors(docs)
    featured = materialize(docs.select("doc_id", features(F.col("text"), table).alias("features")), "features")
    network = train(featured, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = featured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("features"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
