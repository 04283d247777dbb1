"""Table writers: append, whole-table replacement, clustered layout, compaction
and resumable incremental loads.

No writer deletes data it did not create in the same call. Replacing a
table's contents therefore writes a new snapshot folder, and readers take
the newest committed snapshot; an incremental load writes each batch to a
new folder and the ledger decides which batches belong to the table.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.functions import dates
from botsift.operators import listing
from botsift.sources import files


def load_append(df: DataFrame, target: str, ingest_date=None) -> int:
    """Append ``df`` to a table partitioned by ingestion day; return its row count.

    The table is created by the first load. Nothing is de-duplicated.
    """
    day = dates.as_date(ingest_date) if ingest_date is not None else dt.datetime.now(dt.timezone.utc).date()
    df.withColumn("ingest_date", F.lit(day)).write.mode("append").partitionBy("ingest_date").parquet(target)
    return df.sparkSession.read.parquet(target).count()


def _snapshots(spark: SparkSession, target: str) -> list[str]:
    done = files.glob(spark, f"{target.rstrip('/')}/snapshot=*/_SUCCESS")
    return sorted(p.rsplit("/", 1)[0] for p in done)


def load_overwrite(df: DataFrame, target: str) -> int:
    """Replace the table's contents with all of ``df`` in one commit; return its row count.

    The rows go to a new snapshot folder named by commit time; once Spark's
    job commit marks it complete, it is the table. Older snapshots stay on
    storage until an operator removes them.
    """
    name = f"snapshot={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}")
    return read_snapshot(df.sparkSession, target).count()


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed snapshot of a table written by :func:`load_overwrite`."""
    snaps = _snapshots(spark, target)
    if not snaps:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return spark.read.parquet(snaps[-1])


def write_clustered(df: DataFrame, target: str, partition_col: str = "event_date",
                    cluster_by=("experiment_key",), tiebreak: str | None = None,
                    max_records_per_file: int = 5_000_000, mode: str = "errorifexists") -> int:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``cluster_by`` in each file.

    Range partitioning on ``(partition_col, *cluster_by, tiebreak)`` spreads
    a large day, or a hot key inside a day, over many tasks while keeping
    each task's rows in one contiguous key range; each file is then sorted
    so Parquet min/max statistics prune reads by the cluster key. Returns the
    table's row count. The number of tasks follows the size of the rows, up to
    ``spark.sql.shuffle.partitions``. With ``mode="append"`` the rows join an
    existing table of the same layout.
    """
    spark = df.sparkSession
    order = [partition_col, *cluster_by] + ([tiebreak] if tiebreak else [])
    laid_out = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order]) \
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    (laid_out.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(target))
    return spark.read.parquet(target).count()


def compact_files(spark: SparkSession, source: str, target: str, target_mb: int = 256) -> int:
    """Rewrite the Parquet files under ``source`` as files near ``target_mb`` at ``target``.

    There are ``ceil(input bytes / target)`` files, or up to as many more as the
    table has folders that hold column values, such as ``event_date=...``; those folders are kept. Rows
    and columns are unchanged and ``source`` is left as it is. Returns the number of files written.
    """
    size = files.total_bytes(spark, source)
    n = max(1, math.ceil(size / (target_mb * 1024 * 1024)))
    folders = files.folder_columns(spark, source)
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
    if folders:
        with files.text_partitions(spark):
            df = reader.parquet(source)
        # Rows of a folder stay together, so that few output files hold more than one folder.
        place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
        df.repartitionByRange(n, *folders, *place).write.mode("errorifexists").partitionBy(*folders).parquet(target)
    else:
        reader.option("recursiveFileLookup", "true").parquet(source).repartition(n).write.mode("errorifexists").parquet(target)
    return len(files.glob(spark, f"{target.rstrip('/')}/{'*/' * len(folders)}*.parquet"))


# ---------------------------------------------------------------------------
# Incremental, resumable loads
# ---------------------------------------------------------------------------

#: Types of columns that stand in folder names; all others are text, whatever their values look like.
FOLDER_TYPES = {"account_id": "long", "date": "date", "export_date": "date", "event_date": "date", "ingest_date": "date"}

#: Batches that are written side by side. Small files keep few cores busy, so one batch at a time would leave most idle.
AT_ONCE = 4

#: What a failed read or write raises, depending on where it fails.
FAILED_JOB = (PySparkException, Py4JJavaError)

LEDGER_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if not files.exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _readable(batches, root: str):
    import pyarrow as pa
    import pyarrow.parquet as pq

    fs, base = files.arrow_fs(root)

    def opens(key: str) -> bool:
        try:
            pq.read_metadata(f"{base}/{key}", filesystem=fs)
            return True
        except PermissionError:
            raise
        except (pa.ArrowException, OSError):
            return False

    for pdf in batches:
        yield pdf.assign(readable=[opens(key) for key in pdf["key"]])


def check_footers(candidates: DataFrame, root: str) -> DataFrame:
    """Add ``readable``: the file exists and its Parquet footer can be read. Tasks read the footers in parallel.

    A missing permission is an error, not an unreadable file.
    """
    schema = T.StructType(candidates.schema.fields + [T.StructField("readable", T.BooleanType())])
    return candidates.mapInPandas(lambda it: _readable(it, root), schema)


def ingest_incremental(spark: SparkSession, manifest: DataFrame, ledger: str, target: str, root: str,
                       batch_size: int = 500, dry_run: bool = False) -> DataFrame:
    """Load new or changed files in batches and record every outcome in the ledger.

    ``manifest`` lists ``(key, size)``; a key whose latest successful ledger
    row has the same size is ``skipped``. The rest are read from ``root/key``
    in batches of at most ``batch_size`` files of one folder layout and written
    to ``target/batch_id=<id>``; files without a readable footer are ``failed``.
    A batch that can't be read is halved until the damaged file stands alone.
    Returns ``(key, size, status)`` for every manifest file. A dry run writes
    nothing and reports planned files as ``ok``.

    Each batch gets its ledger rows right after its write, and they are the
    commit record: :func:`read_ingested` reads only batches with ledger rows.
    ``AT_ONCE`` batches are written side by side. A stop costs at most these, whose
    folders stay unreferenced; the rerun loads their files again without duplicating rows.
    """
    from botsift import tables

    plan = listing.plan_ingest(manifest.select("key", "size"), read_ledger(spark, ledger))
    planned = plan if dry_run else tables.materialize(plan, "ingest-plan")
    skipped = planned.filter(F.col("action") == "skip").select("key", "size", F.lit("skipped").alias("status"))
    to_load = planned.filter(F.col("action") == "load").select("key", "size")
    if dry_run:
        return skipped.unionByName(to_load.withColumn("status", F.lit("ok")))

    run = f"load-{uuid.uuid4().hex}"
    checked = tables.materialize(check_footers(to_load, files.qualify(spark, root)), "ingest-footers")
    _append_ledger(checked.filter(~F.col("readable")), ledger, "failed", f"{run}-unreadable")
    # Folder names without their values; files of one layout yield the same columns.
    layout = F.regexp_replace("key", "=[^/]*|[^/]*$", "").alias("layout")
    waiting = checked.filter("readable").select(layout, "key", "size").orderBy("layout", "key").toLocalIterator()
    batches = _batches(waiting, batch_size)
    # Values that stand in folder names become columns.
    with files.text_partitions(spark), ThreadPoolExecutor(AT_ONCE) as pool:
        while some := list(itertools.islice(batches, AT_ONCE)):
            # The ledger takes one batch after the other, as appends to one folder get in each other's way.
            for outcomes in pool.map(lambda batch: _load_batch(spark, batch, root, target, run), some):
                for loaded, status, batch_id in outcomes:
                    _append_ledger(spark.createDataFrame(loaded, "key string, size long"), ledger, status, batch_id)
    outcome = read_ledger(spark, ledger).filter(F.col("batch_id").startswith(run)).select("key", "size", "status")
    return skipped.unionByName(outcome)


def _batches(waiting, batch_size: int):
    """Keys and sizes of at most ``batch_size`` files of one layout each."""
    for _, same in itertools.groupby(waiting, key=lambda row: row["layout"]):
        while batch := [(row["key"], row["size"]) for row in itertools.islice(same, batch_size)]:
            yield batch


def _load_batch(spark: SparkSession, batch: list[tuple[str, int]], root: str, target: str, run: str) -> list[tuple[list, str, str]]:
    """Write one batch; one that fails is halved. Returns the files, status and id of each part for the ledger."""
    batch_id = f"{run}-{uuid.uuid4().hex[:12]}"
    paths = [files.literal(f"{root.rstrip('/')}/{key}") for key, _ in batch]
    try:
        # Files may differ in their columns.
        rows = spark.read.option("basePath", root).option("mergeSchema", "true").parquet(*paths)
        named = set(re.findall("([^/=]+)=[^/]*/", batch[0][0]))
        typed = {c: F.col(f"`{c}`").try_cast(kind) for c, kind in FOLDER_TYPES.items() if c in named}
        rows.withColumns(typed).write.parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
        return [(batch, "ok", batch_id)]
    except FAILED_JOB:
        if len(batch) > 1:
            middle = len(batch) // 2
            return [done for half in (batch[:middle], batch[middle:]) for done in _load_batch(spark, half, root, target, run)]
        if _decodes(spark, paths[0]):
            raise  # the file is fine, so the target is not
        return [(batch, "failed", batch_id)]


def _decodes(spark: SparkSession, path: str) -> bool:
    """All pages of the file can be read; a count would only read the footer."""
    try:
        spark.read.parquet(path).write.format("noop").mode("overwrite").save()
        return True
    except FAILED_JOB:
        return False


def _append_ledger(done: DataFrame, ledger: str, status: str, batch_id: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    done.select("key", "size", F.lit(status).alias("status"), F.lit(now).alias("loaded_at"),
                F.lit(batch_id).alias("batch_id")).coalesce(1).write.mode("append").parquet(ledger)


def read_ingested(spark: SparkSession, target: str, ledger: str) -> DataFrame:
    """Rows of the batches the ledger records as loaded; unrecorded folders are ignored."""
    recorded = read_ledger(spark, ledger).filter(F.col("status") == "ok").select("batch_id").distinct()
    return spark.read.option("mergeSchema", "true").parquet(target).join(recorded, "batch_id", "left_semi")


def sync_export_files(spark: SparkSession, listing_df: DataFrame, ledger: str, target: str, root: str,
                      start=dates.WINDOW_START, end=dates.WINDOW_END, batch_size: int = 500,
                      dry_run: bool = False) -> DataFrame:
    """Load the committed export days of every account and type in a range.

    Candidates are Parquet files under day folders that hold a ``_SUCCESS``
    marker; they go through :func:`ingest_incremental`.
    """
    candidates = listing.sync_candidates(listing_df, start, end)
    return ingest_incremental(spark, candidates, ledger, target, root, batch_size, dry_run)
