"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Each document is measured (symbols per word, repeated lines, repeated word
windows, word length). A rule rejects documents whose measure lies above a
cutoff. Cutoffs are chosen per stratum (language), for all rules together: they
are allowed only if an exact binomial test shows, at the stated confidence,
that the rules jointly reject at most the stated share of good documents.
Strata share the error probability equally (Bonferroni). Within a stratum,
joint cutoffs are tested in one sequence, from the loosest inwards until the first
failure, which needs no further correction, since the sequence is laid
without a look at the good labels: it first lowers the cutoffs that catch most bad
documents for each unlabelled one. Of the allowed steps, the one that rejects most bad
documents, less the good ones, is used. A stratum with too few labels to prove
anything rejects nothing by these rules.

Defined cases: a NULL text counts as empty; a NULL stratum as the empty
string; documents labelled more than once count as bad if any label says so;
NULL labels are ignored. Repeated rows are each judged alike.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortix.llm import words
from cohortix.llm.documents import read_table, text_bytes
from cohortix.sources.workspace import materialize

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
LEVELS = 200
FALSE_REJECTION = 0.02
ERROR = 0.05


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The measures of some texts; see ``MEASURES``."""
    n = len(offsets) - 1

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    begin, end, first = words.word_spans(data, offsets)
    letters = ~words.BLANK[data] & ((data & 0xC0) != 0x80)

    # Lines end at a line feed or with their text; those without a word don't count.
    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], feeds[feeds + 1 < len(data)] + 1]))
    stops = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
    stops = stops - ((stops > starts) & (data[stops - 1] == 10)) if len(starts) else stops
    solid = np.concatenate([[0], np.cumsum(~words.BLANK[data])])
    with_word = solid[stops] > solid[starts]
    starts, stops = starts[with_word], stops[with_word]
    text_of = np.searchsorted(offsets, starts, "right") - 1
    n_lines = np.bincount(text_of, minlength=n)
    keys = words.mix(words.span_hashes(data, starts, stops) + text_of.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    n_dup = np.bincount(text_of[again], minlength=n)

    runs = words.ngram_hashes(words.span_hashes(data, begin, end), WINDOW)
    word_text = words.owners(first)
    at = np.flatnonzero(words.whole_ngrams(first, WINDOW))
    twice = at[words.repeated(words.mix(runs[at] + word_text[at].astype(np.uint64)))]
    repeats = words.covered(twice, WINDOW, len(begin))
    return [np.diff(first), per_text(letters, offsets), per_text(SYMBOLS[data], offsets), n_lines, n_dup, per_text(repeats, first)]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    parts = [_measure_slice(part, bounds) for _, _, part, bounds in words.slices(*words.flat(texts))]
    columns = [np.concatenate([p[i] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


measure_text = _measure.asNondeterministic()


def rule_levels(measures: Column) -> dict[str, Column]:
    """Each rule's measure as a whole number from 0 to ``LEVELS``; higher is worse."""
    m = measures.getField
    shares = {
        "symbols": m("n_symbols") / (2 * m("n_words")),
        "repeated_lines": m("n_dup_lines") / m("n_lines"),
        "repeated_windows": m("n_repeat_words") / m("n_words"),
        "long_words": m("word_chars") / (20 * m("n_words")),
    }
    return {name: F.least(F.ceil(F.coalesce(share, F.lit(0.0)) * LEVELS), F.lit(LEVELS)).cast("int") for name, share in shares.items()}


def base_failed(measures: Column) -> Column:
    """Fewer than 20 words, or over 30% of the words in repeated windows."""
    m = measures.getField
    return (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` hits in ``n`` trials of chance ``p``, for ``k`` below the mean."""
    if k >= n * p:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total, term, i = 0.0, 1.0, k
    while term > 1e-17 * total:
        total += term
        if i == 0:
            break
        term *= i * (1 - p) / ((n - i + 1) * p)
        i -= 1
    return total * math.exp(log)


def choose_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float) -> int | None:
    """The best cutoff proven to reject at most ``share`` of good documents, or None.

    ``good`` and ``bad`` count labelled documents per level; levels above the
    cutoff are rejected.
    """
    n, best, gain = int(good.sum()), None, 0
    for cutoff in range(len(good) - 2, -1, -1):
        lost = int(good[cutoff + 1 :].sum())
        if n == 0 or binomial_tail(lost, n, share) > error:
            break
        if (value := int(bad[cutoff + 1 :].sum()) - lost) > gain:
            best, gain = cutoff, value
    return best


def cutoff_sequence(bad: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Joint cutoffs (one column for each rule) from the loosest inwards; each step lowers one of them.

    ``bad`` and ``unlabelled`` count documents per rule and level. The cutoffs that catch most bad
    documents for each unlabelled one come first; a level counts a little too, so that the order is
    defined without unlabelled documents.
    """
    moves = []
    for rule in range(len(bad)):
        caught, cost = (np.append(np.cumsum(x[rule][::-1])[::-1][1:], 0.0) for x in (bad, unlabelled + 1 / bad.shape[1]))
        cutoff, slope = bad.shape[1] - 1, np.inf
        while cutoff and caught[0] > caught[cutoff]:
            rates = (caught[:cutoff] - caught[cutoff]) / (cost[:cutoff] - cost[cutoff])
            target, slope = int(np.argmax(rates)), min(slope, float(rates.max()))
            moves += [(-slope, rule, -c) for c in range(cutoff - 1, target - 1, -1) if bad[rule, c + 1]]
            cutoff = target
    steps = np.full((len(moves), len(bad)), bad.shape[1] - 1)
    for i, (_, rule, cutoff) in enumerate(sorted(moves)):
        steps[i:, rule] = -cutoff
    return steps


def fit_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Cutoffs per stratum: ``stratum`` and a map from rule to cutoff.

    ``measured`` has ``doc_id``, ``stratum`` and ``measures``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    truth = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = rule_levels(F.col("measures"))
    rules = list(levels)
    passed = measured.where(~base_failed(F.col("measures"))).join(truth, "doc_id", "left")
    leveled = materialize(passed.select("stratum", "quality", F.array(*levels.values()).alias("levels")), "rule-levels")
    good, bad = F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    counts = leveled.select("stratum", "quality", F.posexplode("levels").alias("rule", "level")).groupBy("stratum", "rule", "level")

    def lay(rows: pd.DataFrame) -> pd.DataFrame:
        """The joint cutoffs to test, and for each rule and level how early they reject it (0: never)."""
        known = np.zeros((2, len(rules), LEVELS + 1))
        known[:, rows["rule"], rows["level"]] = rows[["bad", "unlabelled"]].to_numpy().T
        steps = cutoff_sequence(*known)
        early = (np.arange(LEVELS + 1) > steps[:, :, None]).sum(axis=0)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "steps": [steps.tolist()], "early": [early.tolist()]})

    marginal = counts.agg(bad, F.count_if(F.col("quality").isNull()).alias("unlabelled"))
    laid = materialize(marginal.groupBy("stratum").applyInPandas(lay, "stratum string, steps array<array<int>>, early array<array<int>>"), "rule-steps")
    rejected = F.greatest(*[F.col("early")[i][F.col("levels")[i]] for i in range(len(rules))]).alias("early")
    labelled = leveled.where("quality is not null").join(laid.select("stratum", "early"), "stratum").select("stratum", "quality", rejected)
    tally = materialize(labelled.groupBy("stratum", "early").agg(good, bad), "rule-tally")
    tests = max(1, tally.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        steps = rows["steps"].iloc[0]
        good, bad = (np.bincount(rows["early"], weights=rows[c], minlength=len(steps) + 1) for c in ("good", "bad"))
        kept = choose_cutoff(good, bad, false_rejection, error / tests)
        cutoffs = [] if kept is None else [dict(zip(rules, map(int, steps[len(steps) - kept - 1])))]
        return pd.DataFrame({"stratum": rows["stratum"][: len(cutoffs)], "cutoffs": pd.Series(cutoffs, dtype=object)})

    return materialize(tally.join(laid.select("stratum", "steps"), "stratum").groupBy("stratum").applyInPandas(choose, "stratum string, cutoffs map<string, int>"), "rule-cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows with ``stratum`` and ``measures``."""
    above = [F.coalesce(level > F.col("cutoffs")[name], F.lit(False)) for name, level in rule_levels(F.col("measures")).items()]
    rejected = base_failed(F.col("measures"))
    for one in above:
        rejected = rejected | one
    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumns({"base_failed": base_failed(F.col("measures")), "kept": ~rejected})
        .drop("cutoffs")
    )


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("stratum")


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum`` and ``measures`` of every document, written to the work folder."""
    return materialize(docs.select("doc_id", _stratum(stratum), measure_text(text_bytes()).alias("measures")), "measures")


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    cutoffs = fit_cutoffs(measure_documents(docs, stratum), labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = docs.select(row, _stratum(stratum), measure_text(text_bytes()).alias("measures"))
    return judge(measured, cutoffs).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, to see which texts a corpus should leave out."""
    measured = measure_documents(read_table(spark, data_dir, "documents"))
    cutoffs = fit_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return judge(measured, cutoffs).select(
        "doc_id", *[F.col(f"measures.{name}") for name in MEASURES if name != "n_lines"], "base_failed", "kept"
    )
