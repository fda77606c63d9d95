"""Text operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortix.llm import byte_bpe, packing, quality_rules, repeated_bytes, repeated_passages, sharding, simhash, token_files
from cohortix.llm.components import components
from cohortix.llm.encoders import json_encoder, rank_encoding, vocabulary
from cohortix.llm.words import flat

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: shared passages, near copies, repeated lines, empty, blank, NULL and very long ones."""
    rng = np.random.default_rng(4)
    pick = lambda n: " ".join(rng.choice(["ab", "cde", "fgh,", "Ij", "ké", "漢字", "x#", "zzz."], n))
    passage, base = pick(60), pick(150)
    near = base.replace("cde", "cdE", 1)
    texts = [pick(30) + " " + passage, passage + "\n" + pick(30), pick(5) + "\t" + passage + "  " + pick(5), base, base, near, near + " end"]
    texts += ["", None, " \n\t ", "one", "one two", "same words " * 40, "line a\nline b\nline a\n\n line a", pick(20_000), "a b   c\r\n", "ONE"]
    return texts + [pick(n) for n in range(1, 40, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids from 10 on, in mixed order, and extra columns whose names the operators use themselves."""
    rows = [(10 + i, t, "en" if i % 3 else None, i, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, lang string, block int, keys string").repartition(3)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {10 + i: t or "" for i, t in enumerate(_texts())}


def test_measures(docs, texts):
    got = {r.doc_id: r.measures for r in quality_rules.measure_documents(docs).collect()}
    for doc_id, text in texts.items():
        found = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        twice = collections.Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if twice[run] > 1 for j in range(8)}
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[doc_id]) == expected, doc_id


def test_cutoffs_are_proven():
    assert quality_rules.binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality_rules.binomial_tail(2, 50, 0.1) == pytest.approx(0.9**50 + 50 * 0.1 * 0.9**49 + 1225 * 0.01 * 0.9**48)
    good, bad = np.array([5000, 0, 3, 0]), np.array([10, 5, 5, 80])
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.01) == 0
    assert quality_rules.choose_cutoff(good // 100, bad, 0.01, 0.01) is None  # too few labels to prove anything


def test_rules_keep_columns_and_good_documents(spark, docs):
    labels = spark.createDataFrame([(10, 1), (11, None), (22, 0)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {10, 13} <= {r.doc_id for r in kept.collect()} and not {17, 18, 22} & {r.doc_id for r in kept.collect()}


def test_few_labels_prove_joint_cutoffs(spark):
    """300 good labels suffice to reject two kinds of bad documents; the texts are made up."""
    plain, symbols, long = "word " * 3, "## $$ ", "incomprehensibilities "
    texts = [" ".join(f"{plain}{i}x{j}" for j in range(12)) for i in range(600)]
    texts += [" ".join(f"{symbols}{i}x{j}" for j in range(12)) for i in range(20)] + [" ".join(f"{long}{i}incomprehensibility{j}" for j in range(12)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "de") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i in [*range(300), *range(600, 610), *range(620, 630)]], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()} == set(range(600))


def _fingerprint(text: str) -> int:
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:  # the smallest reachable id, by repeated relaxing
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r["print"] % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in texts}


def test_many_fingerprints_with_one_key(spark):
    """More near fingerprints than a busy key allows still form one group, and far ones stay apart."""
    center = 0x0123456789ABCDE
    near = sorted({center ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20)})
    prints = spark.createDataFrame([(p,) for p in [*near, ~center]], "print long")
    assert {r.node: r.root for r in components(simhash.near_fingerprints(prints)).collect()} == {p: near[0] for p in near[1:]}


def test_components(spark):
    links = [(i, i + 1) for i in range(100) if i % 25] + [(200, i) for i in range(201, 260)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert all(got.get(i, i) == (i - 1) // 25 * 25 + 1 for i in range(1, 101)) and all(got[i] == 200 for i in range(201, 260))


def _without_repeats(texts: dict[int, list], length: int) -> dict[int, list[bool]]:
    first: dict = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(tuple(texts[i][a : a + length]), i)
    gone = {i: [False] * len(t) for i, t in texts.items()}
    for i, t in texts.items():
        for a in range(len(t) - length + 1):
            if first[tuple(t[a : a + length])] < i:
                gone[i][a : a + length] = [True] * length
    return gone


def test_repeated_passages(docs, texts):
    found = {i: WORD.findall(t) for i, t in texts.items()}
    gone = _without_repeats(found, 13)
    assert any(map(any, gone.values()))
    for r in repeated_passages.remove_repeated_passages(docs, ["lang"]).collect():
        assert WORD.findall(r.text) == [w for w, g in zip(found[r.doc_id], gone[r.doc_id]) if not g]
        assert (r.n_words, r.n_removed) == (len(found[r.doc_id]), sum(gone[r.doc_id]))
    assert repeated_passages.drop_repeated_passages(docs).schema.names == docs.columns


@pytest.mark.parametrize("shard_bytes", [repeated_bytes.SHARD_BYTES, 20_000, 1])
def test_repeated_bytes(docs, texts, shard_bytes):
    data = {i: list(t.encode()) for i, t in texts.items()}
    gone = _without_repeats(data, 50)
    for r in repeated_bytes.remove_repeated_bytes(docs, shard_bytes).collect():
        g = gone[r.doc_id]
        assert bytes(r.bytes) == bytes(b for b, x in zip(data[r.doc_id], g) if not x)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(g), sum(g), sum(x and not y for x, y in zip(g, [False, *g])))


def test_byte_bpe_round_trip(docs, texts):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoding = rank_encoding(ranks)
    encoded = byte_bpe.encode_documents(docs, ranks)
    for r in encoded.withColumn("text", byte_bpe.decode(encoded.token_ids, ranks)).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id])
        assert bytes(r.text).decode() == texts[r.doc_id]


def _library(name: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary(name).decode())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("letters", [1024, 4096])
def test_long_words_alike_under_polynomial_hashes(spark, letters):
    """Made-up words on the Thue-Morse pattern and its complement, which any polynomial modulo 2**64 takes for equal."""
    odd = [i.bit_count() % 2 for i in range(letters)]
    one, two = ("".join(pair[b] for b in odd) for pair in ("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(12))
    texts = [f"{one} {rest}", f"{two} {rest}", f"{one}\n{two}\n{rest}"]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeated_passages(df).collect()} == {0: 0, 1: 0, 2: 13}
    assert all(r.measures.n_dup_lines == 0 for r in quality_rules.measure_documents(df).collect())
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    for r in byte_bpe.encode_documents(df, ranks).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == rank_encoding(ranks).encode_ordinary(texts[r.doc_id])
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        data, offsets = flat(pa.array(texts))
        ids, bounds = json_encoder(vocabulary(name))(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == _library(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_whatever_sign_follows(name):
    encoder = json_encoder(vocabulary(name))
    encoder.clear()
    encoder(*flat(pa.array([" " + " ".join("Wört" + "a" * n + sign for n in range(30) for sign in ".,;:!?")])))
    assert np.count_nonzero(encoder.keys) <= 30 + 6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_signs_next_to_letters(name):
    """Made-up texts that join letters, digits, signs and marks in every order."""
    parts = ["don't", "'s", "'", "''re", "Ab", "é", "e\u0301", "İ", "ı", "ſ", "ß", "×", "÷", "Ÿ", "Ωσς", "ж", "漢", "7", "٣", "²", "…", ".", "=", "\u0338", "_", "\u2003", " ", "  ", "\n", "\x01", "\x7f", "<|endoftext|>"]
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(1, 12, 4000)] + [a + b for a in parts for b in parts] + [f" a{chr(i)}.{chr(i)}" for i in range(1, 0x250)]
    ids, bounds = json_encoder(vocabulary(name))(*flat(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == _library(name, texts)


def test_token_files(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary("byte_bpe_50k.json"), 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for i, ids in zip(sorted(texts), _library("byte_bpe_50k.json", [texts[i] for i in sorted(texts)])):
        assert (got[i].start, np.frombuffer(got[i].token_ids, "<u4").tolist()) == (start, [*ids, 2])
        start += len(ids) + 1


def test_packed_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000)
    ids[::40] = 2**31
    for n in (0, 1, 255, 256, 257, 5000):
        assert (token_files.unpack_blocks(token_files.pack_blocks(ids[:n]))[:n] == ids[:n]).all()
    assert (token_files.unpack_blocks(token_files.pack_blocks(ids), 3, 5) == ids[768:1280]).all()


def test_packing(docs, texts):
    rows = packing.pack_documents(docs).collect()
    for i, ids in zip(texts, _library("word_bpe_49k.json", list(texts.values()))):
        pieces = sorted((r.piece, r.start, r.length, bytes(r.token_ids)) for r in rows if r.doc_id == i)
        assert b"".join(p[3] for p in pieces) == np.array([*ids, 1], "<u4").tobytes()
        assert all(p[:3] == (k, 4096 * k, len(p[3]) // 4) for k, p in enumerate(pieces)) and all(p[2] == 4096 for p in pieces[:-1])
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))] and sum(n for _, n in inside) <= 4096


def test_two_documents_replace_one():
    sequence, _ = packing.best_two_fit(np.array([60, 35, 30, 9]), 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs.select("doc_id", "text"), 4).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_shards_replace_columns_of_their_names(docs):
    rows = sharding.shard_documents(docs.selectExpr("doc_id", "'old' AS shard", "'old' AS slot", "'old' AS row_number"), 4)
    assert sorted(rows.columns) == ["doc_id", "row_number", "shard", "slot"]
    assert sorted(r.row_number for r in rows.collect()) == list(range(docs.count()))


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 1000])
def test_permutation_has_every_place_once(spark, total):
    places = spark.range(total).select(sharding.permute(F.col("id"), total).alias("p"))
    assert sorted(r.p for r in places.collect()) == list(range(total))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.keep_good_documents(none, labels).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert byte_bpe.encode_documents(none, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, passage), (None, passage), (1, passage), (1, passage), (2, passage)], "doc_id long, text string")
    removed = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeated_passages(df).collect())
    assert removed == [(False, 1, 0), (False, 1, 0), (False, 2, 20), (True, 0, 20), (True, 0, 20)]
    assert {r.component_id for r in simhash.near_duplicates(df).collect()} == {1}
    other = spark.createDataFrame([(2, "another text"), (None, "a third one"), (None, "a third one"), (3, passage + " end")], df.schema)
    kept = simhash.keep_first_of_each_group(df.union(other)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.doc_id != 3) == [(0, "a third one"), (1, passage), (2, "another text")]
    assert sharding.shard_documents(df, 2).count() == 5


def test_checksums_of_the_tables(spark, small_dir):
    """The reports over the shared tables agree with the texts they describe."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = byte_bpe.byte_bpe_job(spark, small_dir).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    rows = sharding.shards_job(spark, small_dir).collect()
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32(t.encode()) for i, t in texts.items()}


def test_only_segments_that_can_share_a_string_are_sorted():
    # Made-up bytes: one frequent phrase in ever new surroundings, and one string that two segments share.
    random = np.random.default_rng(5)
    phrase = b"as a matter of fact"
    texts = [random.bytes(40) + phrase + random.bytes(40) for _ in range(300)]
    shared = random.bytes(20) + phrase + random.bytes(11)
    texts += [random.bytes(20) + shared + random.bytes(29), random.bytes(29) + shared + random.bytes(20)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.arange(len(texts) + 1) * 99
    low = repeated_bytes._gram_hashes(np.frombuffer(phrase[:16], np.uint8))
    assert np.flatnonzero(repeated_bytes.alike(data, offsets, np.repeat(low, len(texts)))).tolist() == [300, 301]
