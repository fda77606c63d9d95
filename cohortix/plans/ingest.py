"""Loading raw tables: declared schemas, exact repeats dropped, bad rows quarantined.

Each table is read whole with its declared schema. Exact repeated rows are
collapsed (a hash aggregate on all columns, partially aggregated before the
shuffle), every rule is evaluated on the distinct rows, and the rows are
split into a clean table (written unchanged) and a quarantine table that
also names every rule the row breaks. A rule whose value is NULL fails.

Reference rules (a child key must exist in a parent table) are left-semi
style joins against the parent's distinct keys, so each check is one
shuffle on the key; the parent is never broadcast, because it grows with
the data. The flagged rows are written once to the shared work folder so
the clean and quarantine writes and the counts read them instead of
recomputing the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.sources.schemas import AB_TABLES, RIDE_TABLES, TABLES, TRAVEL_TABLES
from cohortix.sources.tables import load_many
from cohortix.sources.workspace import materialize, work_dir


@dataclass
class Reference:
    """``column`` of the table must appear in ``parent_column`` of table ``parent``."""

    name: str
    column: str
    parent: str
    parent_column: str


@dataclass
class TableRules:
    """The checks one table's rows must pass."""

    checks: dict[str, Column] = field(default_factory=dict)
    references: list[Reference] = field(default_factory=list)
    drop_repeats: bool = True


def _first_not_null(table: str) -> dict[str, Column]:
    first = TABLES[table].fields[0].name
    return {f"{first}_not_null": F.col(first).isNotNull()}


def ride_rules() -> dict[str, TableRules]:
    """Rules of the five ride-app tables."""
    return {
        "app_downloads": TableRules(_first_not_null("app_downloads")),
        "signups": TableRules(
            _first_not_null("signups"),
            [Reference("session_id_is_download", "session_id", "app_downloads", "app_download_key")],
        ),
        "ride_requests": TableRules(
            _first_not_null("ride_requests"),
            [Reference("user_id_is_signup", "user_id", "signups", "user_id")],
        ),
        "ride_transactions": TableRules(
            {
                **_first_not_null("ride_transactions"),
                "charge_status_known": F.col("charge_status").isin("Approved", "Declined"),
            },
            [Reference("ride_id_is_request", "ride_id", "ride_requests", "ride_id")],
        ),
        "reviews": TableRules(
            _first_not_null("reviews"),
            [Reference("ride_id_is_request", "ride_id", "ride_requests", "ride_id")],
        ),
    }


def travel_rules() -> dict[str, TableRules]:
    """Rules of the four travel tables."""
    return {
        "sessions": TableRules(
            {
                **_first_not_null("sessions"),
                "end_not_before_start": F.col("session_end").isNull()
                | (F.col("session_end") >= F.col("session_start")),
            },
            [Reference("user_id_is_user", "user_id", "users", "user_id")],
        ),
        "users": TableRules(_first_not_null("users")),
        "hotels": TableRules(
            _first_not_null("hotels"), [Reference("trip_id_in_sessions", "trip_id", "sessions", "trip_id")]
        ),
        "flights": TableRules(
            _first_not_null("flights"), [Reference("trip_id_in_sessions", "trip_id", "sessions", "trip_id")]
        ),
    }


def ab_rules() -> dict[str, TableRules]:
    """Rules of the two banner-test tables; purchases have no key, so none is a repeat."""
    return {
        "ab_assignments": TableRules(
            {"user_id_not_null": F.col("user_id").isNotNull(), "arm_known": F.col("arm").isin("A", "B")}
        ),
        "ab_activity": TableRules(
            {
                "user_id_not_null": F.col("user_id").isNotNull(),
                "dt_not_null": F.col("dt").isNotNull(),
                "spent_not_null": F.col("spent").isNotNull(),
            },
            [Reference("user_id_is_assigned", "user_id", "ab_assignments", "user_id")],
            drop_repeats=False,
        ),
    }


def flag_rows(table: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows (or all rows) with ``broken_rules``, the names of the rules each breaks."""
    rows = table.distinct() if rules.drop_repeats else table
    marks = {}
    for i, ref in enumerate(rules.references):
        keys = (
            parents[ref.parent]
            .select(F.col(ref.parent_column).alias(f"__ref{i}"))
            .where(F.col(f"__ref{i}").isNotNull())
            .distinct()
            .withColumn(f"__hit{i}", F.lit(True))
        )
        rows = rows.join(keys, rows[ref.column] == keys[f"__ref{i}"], "left").drop(f"__ref{i}")
        marks[ref.name] = F.col(f"__hit{i}").isNotNull()
    checks = {**rules.checks, **marks}
    broken = F.array_compact(
        F.array(*[F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in checks.items()])
    )
    hits = [f"__hit{i}" for i in range(len(rules.references))]
    return rows.withColumn("broken_rules", broken).drop(*hits)


def ingest(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    rules: dict[str, TableRules],
    output_dir: str,
) -> DataFrame:
    """Writes ``<output_dir>/clean/<table>`` and ``<output_dir>/quarantine/<table>``; returns the counts.

    Parents of reference rules are read from ``tables`` as they are (all
    rows, repeats and bad rows included).
    """
    counts = []
    for name, table in tables.items():
        flagged = materialize(flag_rows(table, rules[name], tables), f"flagged_{name}")
        ok = F.size("broken_rules") == 0
        flagged.where(ok).drop("broken_rules").write.mode("overwrite").parquet(f"{output_dir}/clean/{name}")
        flagged.where(~ok).write.mode("overwrite").parquet(f"{output_dir}/quarantine/{name}")
        stats = flagged.agg(F.count(F.lit(1)).alias("kept"), F.count_if(~ok).alias("bad")).first()
        read = table.count()
        counts.append((name, read, read - stats["kept"], stats["bad"], stats["kept"] - stats["bad"]))
    return spark.createDataFrame(
        counts,
        "table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, rows_written bigint",
    )


def run_ingest(spark: SparkSession, input_dir: str, output_dir: str, names: tuple[str, ...], rules: dict[str, TableRules]) -> DataFrame:
    """Job: ingest the named tables of ``input_dir`` into ``output_dir``, write and return the counts."""
    counts = ingest(spark, load_many(spark, input_dir, names), rules, output_dir)
    counts.write.mode("overwrite").parquet(f"{output_dir}/counts")
    return spark.read.parquet(f"{output_dir}/counts")


def ingest_ride_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five ride-app tables into a fresh work folder."""
    return run_ingest(spark, data_dir, work_dir(spark, "ingest_rides"), RIDE_TABLES, ride_rules())


def ingest_travel_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four travel tables into a fresh work folder."""
    return run_ingest(spark, data_dir, work_dir(spark, "ingest_travel"), TRAVEL_TABLES, travel_rules())


def ingest_ab_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the two banner-test tables into a fresh work folder."""
    return run_ingest(spark, data_dir, work_dir(spark, "ingest_ab"), AB_TABLES, ab_rules())
