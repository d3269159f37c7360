"""Store profile exports: ingestion with quarantine, and the merge into the master."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.copies import collapse_copies
from footfall.operators.csv_lines import PROFILE_COLUMNS, parse_export_lines
from footfall.session import join_path, new_work_path, read_if_written
from footfall.sources import tables

EXPORT_COLUMNS = ["file_name", "line_no", "exported_at", *PROFILE_COLUMNS]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_lines(tables.profile_export_lines(spark, data_dir))


def valid_export_rows(lines: DataFrame) -> DataFrame:
    """Typed profile rows of the valid data lines (one per line, repeats kept)."""
    p = parse_export_lines(lines)
    return p.filter(~F.col("skip") & F.col("reason").isNull()).select(*EXPORT_COLUMNS)


def export_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines that fail validation, with the line unchanged."""
    p = parse_export_lines(lines)
    return p.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _committed(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Rows of one ingestion table that finished runs wrote; None before the first run."""
    commits = read_if_written(spark, join_path(out_dir, "commits"))
    if commits is None:
        return None
    return spark.read.parquet(join_path(out_dir, name)).join(commits, "run", "left_semi").drop("run")


def ingest_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ingest the export files not ingested before, and return the tables of all valid rows
    and of all quarantined lines ingested so far.

    Each run writes its rows and the names of its files under an id of its own, and last a
    commit record.  Readers take committed runs only: what a failed run left behind counts
    for nothing, and its files are ingested by the next run.  Runs must not overlap.
    """
    done = _committed(spark, out_dir, "files")
    new_lines = lines if done is None else lines.join(done, "file_name", "left_anti")
    if done is None or not new_lines.isEmpty():
        run = f"run=r{uuid.uuid4().hex}"
        parsed = parse_export_lines(new_lines).persist()
        try:
            parsed.filter(~F.col("skip") & F.col("reason").isNull()).select(*EXPORT_COLUMNS) \
                .write.parquet(join_path(out_dir, "profiles", run))
            parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS) \
                .write.parquet(join_path(out_dir, "quarantine", run))
            parsed.select("file_name").distinct().write.parquet(join_path(out_dir, "files", run))
        finally:
            parsed.unpersist()
        spark.range(1).select(F.current_timestamp().alias("committed_at")).coalesce(1) \
            .write.parquet(join_path(out_dir, "commits", run))
    return _committed(spark, out_dir, "profiles"), _committed(spark, out_dir, "quarantine")


def ingest_profile_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw export lines, write valid rows and the quarantine as tables,
    and return the valid profile table as written."""
    target = out_dir or new_work_path(spark, "profile-exports")
    profiles, _ = ingest_exports(spark, tables.profile_export_lines(spark, data_dir), target)
    return profiles.select(*EXPORT_COLUMNS)


def profile_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that fail validation, with the reason (field_count or bad_integer)."""
    return export_rejects(tables.profile_export_lines(spark, data_dir))


MASTER_COLUMNS = [*PROFILE_COLUMNS, "source", "updated_at"]


def merge_profile_updates(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Each customer's most recent profile across the master and export rows.

    ``master`` has the profile columns and optionally source/updated_at plus the
    provenance columns file_name/line_no of an earlier merge.  An export row wins
    over a master row unless the master row itself came from a later export, so
    applying the same exports twice, or batches in any order, gives the same table.
    Recency is (exported_at, file_name, line_no); one grouped max per customer,
    combined map-side, picks the winner.
    """
    m = collapse_copies(master, count_col=None)
    for c, t in [("updated_at", "timestamp"), ("file_name", "string"), ("line_no", "int")]:
        if c not in m.columns:
            m = m.withColumn(c, F.lit(None).cast(t))
    if "source" not in m.columns:
        m = m.withColumn("source", F.lit("master"))
    cand_m = m.select("customer_id", "updated_at", "file_name", "line_no", "source",
                      *PROFILE_COLUMNS[1:])
    cand_u = updates.select("customer_id", F.col("exported_at").alias("updated_at"), "file_name",
                            "line_no", F.lit("export").alias("source"), *PROFILE_COLUMNS[1:])
    best = cand_m.union(cand_u).groupBy("customer_id").agg(
        F.max(F.struct("updated_at", "file_name", "line_no", "source", *PROFILE_COLUMNS[1:])).alias("b"))
    return best.select("customer_id", *[F.col(f"b.{c}").alias(c) for c in PROFILE_COLUMNS[1:]],
                       F.col("b.source").alias("source"), F.col("b.updated_at").alias("updated_at"),
                       F.col("b.file_name").alias("file_name"), F.col("b.line_no").alias("line_no"))


def read_latest_version(spark: SparkSession, path: str, key: str = "version") -> tuple[DataFrame | None, int]:
    """The latest version of a table written in ``<key>=N`` folders, and N (0 if none)."""
    table = read_if_written(spark, path)
    latest = None if table is None else table.agg(F.max(key)).first()[0]
    if latest is None:
        return None, 0
    return table.filter(F.col(key) == F.lit(latest)).drop(key), int(latest)


def upsert_profiles(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Merge validated export rows into the shopper master and write the new master.

    The master table at ``master_path`` is versioned (``version=N`` folders): the merge reads
    the latest version, adds customers that have come to the loaded shopper table since,
    writes version N+1, and returns it.  A table cannot be overwritten while it is being
    read, so each rewrite is a new version; readers take the latest.  Provenance columns are
    kept so that later merges stay order-independent, and re-applying the same exports gives
    the same content.
    """
    target = master_path or new_work_path(spark, "shoppers-master")
    current, version = read_latest_version(spark, target)
    master = tables.shoppers(spark, data_dir)
    if current is not None:
        master = current.unionByName(master.join(current, "customer_id", "left_anti")
                                     .withColumn("source", F.lit("master")), allowMissingColumns=True)
    lines = tables.profile_export_lines(spark, data_dir)
    merged = merge_profile_updates(master, valid_export_rows(lines))
    written = join_path(target, f"version={version + 1}")
    merged.write.mode("overwrite").parquet(written)
    return spark.read.parquet(written).select(*MASTER_COLUMNS)
