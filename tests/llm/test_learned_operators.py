"""The classifier on held-out labels, the neighbour search against all pairs, and the whole pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from cohortix.llm import neighbours, quality_classifier, toxicity


def test_classifier_on_held_out_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null")
    rows = quality_classifier.quality_scores_job(spark, sf_dir).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_classifier_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, None)]):
        assert quality_classifier.keep_likely_good(docs, spark.createDataFrame(labels, "doc_id long, quality int")).count() == 3


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 16)).astype(np.float32) * rng.uniform(0.5, 2, (700, 1)).astype(np.float32)
    vectors[300:330] = vectors[20]  # copies of a query
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0")).toPandas().sort_values(["query_id", "rank"])
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = []
    for query in range(0, 700, 20):
        best = np.lexsort((np.arange(700), -exact[query]))[:20]
        found = got[got.query_id == query]
        hits.append(len(set(found.vec_id) & set(best)) / 20)
        assert found["rank"].tolist() == list(range(1, 21)) and np.allclose(found.score, exact[query, found.vec_id], atol=1e-12)
    assert np.mean(hits) >= 0.9 and set(got.query_id) == set(range(0, 700, 20))
    assert got[got.query_id == 20].vec_id.tolist()[:20] == best_copies(exact)


def test_graph_links_a_cluster_larger_than_a_leaf(spark, monkeypatch):
    """Near vectors that rarely share a leaf are found by following links until the graph settles."""
    monkeypatch.setattr(neighbours, "LEAF", 64)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 24))
    vectors[:2000] = rng.normal(size=24) + 0.05 * vectors[:2000]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbours.build_graph(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, embedding array<double>"))
    near = {r.id: r.near[:20] for r in graph.collect()}
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    best = np.argsort(-exact, axis=1)[:, :20]
    recall = np.array([len(set(near[i]) & set(best[i])) / 20 for i in range(6000)])
    assert recall[:2000].mean() > 0.9 and recall[2000:].mean() > 0.9, (recall[:2000].mean(), recall[2000:].mean())


def best_copies(exact: np.ndarray) -> list[int]:
    """The nearest to vector 20, ties to the smaller id."""
    return np.lexsort((np.arange(len(exact)), -exact[20]))[:20].tolist()


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), name)
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == count


def test_toxicity_on_held_out_labels(spark, sf_dir):
    """The largest small table has some 80 toxic documents among the held-out labels."""
    data_dir = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null")
    rows = toxicity.toxicity_scores_job(spark, data_dir).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = (rows.score[rows.toxic == t].to_numpy() for t in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.95
    assert (toxic >= 0.5).mean() > 0.75 and (clean >= 0.5).mean() < 0.01


def test_toxicity_of_odd_texts(spark):
    """Made-up texts: the marked word alone, in a pair, repeated, in a very long text, and none at all."""
    texts = [f"some plain words {i} of no note" + (" GRUNK, he said" if i % 4 == 0 else " she said") for i in range(200)]
    texts += [None, "", " \n", "grunk", "?!", "words " * 50_000 + "grunk"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "grunk", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    weights = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score(docs.text, weights).alias("score")).collect()}
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[200] == scores[201] == scores[202] == scores[204] < 0.5
    assert scores[205] > scores[200] and 0 < len(weights.features) < 40
    for few in ([], [(1, 1), (2, 1)], [(1, None)]):
        constant = toxicity.learn(docs, spark.createDataFrame(few, "doc_id long, toxic int"))
        assert docs.select(toxicity.score(docs.text, constant).alias("s")).distinct().count() == 1
    assert docs.limit(0).select(toxicity.score(docs.text, weights)).count() == 0
