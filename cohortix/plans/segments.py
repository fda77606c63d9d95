"""Customer segmentation of the travel cohort and the statistics behind its charts.

The feature table is handed over as delimited text (as a separate team's
job would receive it), read back with a declared schema, prepared (gender
encoded as a flag, missing values zero-filled), standardised, and split into
five segments by k-means. The segment statistics are the tables a report
draws from: sizes, centres, per-segment means, box-plot figures and their
outliers, and the correlation matrix of the profiled features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortix.operators.kmeans import assign_clusters, fit_kmeans
from cohortix.operators.quantiles import approx_quantiles, exact_quantiles
from cohortix.operators.reshape import unpivot_columns
from cohortix.operators.scaling import attach_row, standardize
from cohortix.plans.perks import assign_perks, perk_scores, PERKS
from cohortix.plans.travel import FEATURE_COLUMNS, load_travel_tables, user_features
from cohortix.sources.tables import read_csv, write_csv
from cohortix.sources.workspace import materialize, work_dir

K = 5
SEED = 0

DOUBLE_FEATURES = FEATURE_COLUMNS[7:]

FEATURE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("num_trips", LongType()),
        StructField("num_sessions", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("married", BooleanType()),
        StructField("has_children", BooleanType()),
        *[StructField(c, DoubleType()) for c in DOUBLE_FEATURES],
    ]
)

# The thirteen features a segment profile describes.
PROFILED = ["num_trips", "num_sessions", "age", *DOUBLE_FEATURES]

# Gender codes mapped to the clustering flag; any other value is unknown.
GENDER_FLAG = {"F": True, "O": True, "M": False}


def export_features(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Writes the features as CSV with a header, reads them back, and checks the round trip.

    Raises ``ValueError`` when the read-back differs from what was written.
    """
    ordered = features.select(*FEATURE_COLUMNS)
    write_csv(ordered, path)
    back = read_csv(spark, path, FEATURE_SCHEMA)
    if _fingerprint(ordered) != _fingerprint(back):
        raise ValueError(f"feature file at {path} does not read back as written")
    return back


def _fingerprint(df: DataFrame) -> tuple:
    """Order-independent digest of a table: row count and two sums of 64-bit row hashes.

    One aggregation with a map-side partial step, so comparing two tables
    costs a scan of each rather than a shuffle of both.
    """
    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(1), *cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return (row["n"], row["h1"], row["h2"])


def value_counts(df: DataFrame, col: str, name: str = "user_count") -> DataFrame:
    """Rows per non-NULL value of ``col``, largest first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), col)
    )


def encode_category(df: DataFrame, col: str, mapping: dict[str, bool]) -> DataFrame:
    """Replaces ``col`` by its mapped value, compared exactly; unmapped values become NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(col, F.try_element_at(m, F.col(col)))


def fill_missing(df: DataFrame) -> DataFrame:
    """Every NULL becomes 0 in number columns and false in boolean ones."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, BooleanType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(False))
        elif isinstance(f.dataType, (LongType, IntegerType, DoubleType)):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(fills)


def prepare(features: DataFrame) -> DataFrame:
    """Clustering-ready rows: gender encoded first, then missing values filled."""
    return fill_missing(encode_category(features.select(*FEATURE_COLUMNS), "gender", GENDER_FLAG))


def head_rows(df: DataFrame, order_by: str = "user_id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, not a full sort)."""
    return df.orderBy(order_by).limit(n)


def sample_rows(df: DataFrame, key: str = "user_id", n: int = 5, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` distinct rows drawn uniformly without replacement.

    Rows are ordered by a seeded hash of the key and the first ``n`` taken
    (each partition keeps only its own top ``n``), so the draw is exact in
    size and repeatable for a seed, unlike fraction-based sampling.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def standardized(prepared: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``user_id`` and population z-scores ``z_<col>`` of the prepared columns."""
    z = standardize(prepared, cols)
    return z.select("user_id", *[f"z_{c}" for c in cols])


def segment(prepared: DataFrame, k: int = K, seed: int = SEED, cols: list[str] = FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """K-means segments of the standardised prepared columns.

    ``cols`` are the clustering features; every feature column is used by
    default, ``user_id`` included, though leaving identifiers out is usually
    wiser. Returns ``(z, assignment)``: the z-scores (written to the shared work folder) and
    ``(user_id, cluster)``.
    """
    z = materialize(standardized(prepared, cols), "zscores")
    zcols = [f"z_{c}" for c in cols]
    centers = fit_kmeans(z, zcols, k, seed)
    return z, assign_clusters(z, "user_id", zcols, centers)


def cluster_centers(z: DataFrame, assignment: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per cluster: members and the mean z-vector, in feature order."""
    j = z.join(assignment, "user_id")
    agg = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("user_count"), *[F.avg(f"z_{c}").alias(c) for c in cols])
    return agg.select("cluster", "user_count", F.array(*[F.col(c) for c in cols]).alias("center"))


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Users per cluster."""
    return assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("user_count"))


def group_means(prepared: DataFrame, assignment: DataFrame, cols: list[str]) -> DataFrame:
    """Mean of each column per cluster; booleans count as 1 and 0."""
    j = prepared.join(assignment, "user_id")
    return j.groupBy("cluster").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def feature_correlation(prepared: DataFrame, cols: list[str] = PROFILED) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Two passes: the column means (a one-row aggregate, read as a scalar
    subquery), then plain sums of centred products for each unordered pair
    in one aggregation. Centring first keeps the sums stable, and sums plan
    and compile far faster than the same number of covariance aggregates.
    NULL when either column is constant; the diagonal is exactly 1
    otherwise.
    """
    x = prepared.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = x.agg(*[F.avg(c).alias(f"m__{c}") for c in cols])
    centred = attach_row(x, means).select(*[(F.col(c) - F.col(f"m__{c}")).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = centred.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"s__{a}__{b}") for a, b in pairs])

    def entry(a: str, b: str):
        first, second = sorted((a, b), key=cols.index)
        sums = {"ab": f"s__{first}__{second}", "aa": f"s__{a}__{a}", "bb": f"s__{b}__{b}"}
        return F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), *[F.col(c).alias(n) for n, c in sums.items()])

    # The pairs become rows first, so the formula is compiled once.
    rows = row.select(F.inline(F.array(*[entry(a, b) for a in cols for b in cols])))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("ab") / F.sqrt(F.col("aa") * F.col("bb"))))
    r = F.when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0)).otherwise(clamped)
    return rows.select("feature_a", "feature_b", F.when((F.col("aa") > 0) & (F.col("bb") > 0), r).alias("r"))


def long_features(prepared: DataFrame, assignment: DataFrame, cols: list[str] = PROFILED) -> DataFrame:
    """(cluster, user_id, feature, value) rows of the prepared features."""
    j = prepared.join(assignment, "user_id")
    return unpivot_columns(j, ["cluster", "user_id"], cols, "feature", "value")


def box_stats(long: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, and whiskers at the furthest values within 1.5 IQR of the box, per cluster and feature."""
    keys = ["cluster", "feature"]
    names = ["q1", "median", "q3"]
    fn = approx_quantiles if approximate else exact_quantiles
    q = fn(long, keys, "value", [0.25, 0.5, 0.75], names, accuracy)
    fences = q.withColumns(
        {
            "__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per (cluster, feature): at most k x 13 rows, safe to broadcast.
    j = long.join(F.broadcast(fences.select(*keys, "__lo", "__hi")), keys)
    whiskers = j.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("__lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("__hi"), F.col("value"))).alias("upper_whisker"),
    )
    return q.join(whiskers, keys).select(*keys, "n", *names, "lower_whisker", "upper_whisker")


def box_outliers(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows beyond the 1.5 IQR fences of their cluster and feature (a fence value is not one)."""
    keys = ["cluster", "feature"]
    fences = stats.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"),
    )
    j = long.join(F.broadcast(fences), keys)
    return j.where((F.col("value") < F.col("__lo")) | (F.col("value") > F.col("__hi"))).select(
        *keys, "user_id", "value"
    )


def perk_mix(assignment: DataFrame, assigned_perks: DataFrame) -> DataFrame:
    """Users per cluster and assigned perk, with the share within the cluster."""
    j = assignment.join(assigned_perks.select("user_id", "top_perk"), "user_id")
    counts = j.groupBy("cluster", "top_perk").agg(F.count(F.lit(1)).alias("user_count"))
    sizes = cluster_sizes(assignment).withColumnRenamed("user_count", "__size")
    return counts.join(sizes, "cluster").select(
        "cluster", "top_perk", "user_count", (F.col("user_count") / F.col("__size")).alias("share")
    )


def perk_scores_by_cluster(assignment: DataFrame, scores: DataFrame) -> DataFrame:
    """Users and mean of each perk score per cluster."""
    j = assignment.join(scores, "user_id")
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("user_count"),
        *[F.avg(F.col(f"score_{p}").cast("double")).alias(f"mean_score_{p}") for p in PERKS],
    )


# Jobs over a folder of tables.

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_features(load_travel_tables(spark, data_dir))


def user_features_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table written as CSV to a fresh work folder and read back, checked."""
    return export_features(spark, _features(spark, data_dir), work_dir(spark, "features_csv"))


def run_customer_segments(spark: SparkSession, features_path: str, output_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Job: read the exported feature file with its schema, write ``(user_id, cluster)``."""
    prepared = prepare(read_csv(spark, features_path, FEATURE_SCHEMA))
    _, assignment = segment(prepared, k, seed)
    assignment.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def segmented_cohort(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepared features, z-scores and the segment assignment, from the exported file."""
    path = work_dir(spark, "features_csv")
    export_features(spark, _features(spark, data_dir), path)
    prepared = materialize(prepare(read_csv(spark, path, FEATURE_SCHEMA)), "prepared-features")
    z, assignment = segment(prepared)
    out = work_dir(spark, "segments")
    assignment.write.parquet(out)
    return prepared, z, spark.read.parquet(out)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment assignment per cohort user."""
    return segmented_cohort(spark, data_dir)[2]


def gender_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users per recorded gender value."""
    return value_counts(_features(spark, data_dir), "gender")


def prepared_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering-ready feature rows."""
    return prepare(_features(spark, data_dir))


def head_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five feature rows by user id."""
    return head_rows(_features(spark, data_dir))


def sample_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five feature rows drawn at random (fixed seed)."""
    return sample_rows(_features(spark, data_dir))


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the seventeen prepared columns."""
    return standardized(prepare(_features(spark, data_dir)))


def cluster_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment centres in standardised space."""
    _, z, a = segmented_cohort(spark, data_dir)
    return cluster_centers(z, a)


def cluster_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per segment."""
    return cluster_sizes(segmented_cohort(spark, data_dir)[2])


def cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the thirteen profiled features per segment."""
    p, _, a = segmented_cohort(spark, data_dir)
    return group_means(p, a, PROFILED)


def cluster_means_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all seventeen prepared columns per segment."""
    p, _, a = segmented_cohort(spark, data_dir)
    return group_means(p, a, FEATURE_COLUMNS)


def feature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the profiled features."""
    return feature_correlation(prepare(_features(spark, data_dir)))


def cluster_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures per segment and feature."""
    p, _, a = segmented_cohort(spark, data_dir)
    return box_stats(long_features(p, a))


def approx_cluster_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures from quantile sketches."""
    p, _, a = segmented_cohort(spark, data_dir)
    return box_stats(long_features(p, a), approximate=True)


def cluster_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users beyond their segment's box-plot fences."""
    p, _, a = segmented_cohort(spark, data_dir)
    long = long_features(p, a)
    return box_outliers(long, box_stats(long))


def cluster_perk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean perk scores per segment."""
    _, _, a = segmented_cohort(spark, data_dir)
    return perk_scores_by_cluster(a, perk_scores(load_travel_tables(spark, data_dir)))


def segment_perk_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned perks per segment."""
    _, _, a = segmented_cohort(spark, data_dir)
    return perk_mix(a, assign_perks(perk_scores(load_travel_tables(spark, data_dir))))
