"""Analysis of export object listings: ``(key, size)`` rows.

Keys of the Hive-style export look like
``v1/account_id=<id>/type=<type>/date=<YYYY-MM-DD>/[event=<name>/]<file>``.
A day folder is committed when it holds a ``_SUCCESS`` marker. All of the
work here is on listing rows, never on file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import dates

# A date inside an object key: year 20YY, month, day, each pair optionally
# separated by '-', '/' or '_', with no digit directly before or after.
KEY_DATE = r"(?<![0-9])(20[0-9]{2})[-/_]?([01][0-9])[-/_]?([0-3][0-9])(?![0-9])"

EXPORT_KEY = r"^v1/account_id=([^/]*)/type=([^/]*)/date=([^/]*)/(.*)$"


def key_dates(key: Column) -> Column:
    """All valid calendar dates written in a key, left to right, without overlap."""
    years = F.regexp_extract_all(key, F.lit(KEY_DATE), 1)
    months = F.regexp_extract_all(key, F.lit(KEY_DATE), 2)
    days = F.regexp_extract_all(key, F.lit(KEY_DATE), 3)
    parts = F.arrays_zip(years.alias("y"), months.alias("m"), days.alias("d"))
    found = F.transform(parts, lambda p: F.try_to_date(
        F.concat_ws("-", p["y"], p["m"], p["d"]), "yyyy-MM-dd"))
    return F.filter(found, lambda d: d.isNotNull())


def has_date_between(key: Column, start, end) -> Column:
    """Whether a key holds any valid date within ``[start, end]``."""
    start, end = dates.check_range(start, end)
    return F.exists(key_dates(key), lambda d: d.between(F.lit(start), F.lit(end)))


def filter_keys_by_date(manifest: DataFrame, start, end) -> DataFrame:
    """Keys holding any valid date within ``[start, end]``."""
    return manifest.filter(has_date_between(F.col("key"), start, end))


def _segment_value(segments: Column, prefix: str) -> Column:
    """Text after ``prefix`` in the first segment starting with it, up to a further '='."""
    first = F.get(F.filter(segments, lambda s: s.startswith(prefix)), F.lit(0))
    value = F.split(F.substring(first, len(prefix) + 1, 1 << 30), "=", 2).getItem(0)
    return F.when(first.isNotNull(), value)


def path_lineage(manifest: DataFrame, key_col: str = "key") -> DataFrame:
    """Export day, event name and flat file name of each Parquet key."""
    segments = F.split(F.col(key_col), "/")
    date = F.coalesce(_segment_value(segments, "date="), F.lit("unknown"))
    event = _segment_value(segments, "event=")
    event = F.coalesce(F.replace(F.substring(event, 1, 50), F.lit(" "), F.lit("_")), F.lit("unknown"))
    return manifest.filter(F.col(key_col).endswith(".parquet")).select(
        F.col(key_col).alias("key"),
        date.alias("path_date"),
        event.alias("path_event"),
        F.concat_ws("_", date, event, F.element_at(segments, -1)).alias("flat_name"),
    )


def parse_export_keys(listing: DataFrame) -> DataFrame:
    """Listing rows of the Hive-style layout, with account, type, day and rest."""
    key = F.col("key")
    return listing.filter(key.rlike(EXPORT_KEY)).select(
        "key", "size",
        F.expr(f"try_cast(regexp_extract(key, '{EXPORT_KEY}', 1) AS BIGINT)").alias("account_id"),
        F.regexp_extract(key, EXPORT_KEY, 2).alias("export_type"),
        F.regexp_extract(key, EXPORT_KEY, 3).alias("folder_date"),
        F.regexp_extract(key, EXPORT_KEY, 4).alias("rest"),
    ).withColumn("day", F.try_to_date(F.col("folder_date"), "yyyy-MM-dd"))


def committed_folders(parsed: DataFrame) -> DataFrame:
    """Day folders holding a ``_SUCCESS`` marker directly."""
    return (parsed.filter(F.col("rest") == "_SUCCESS")
            .select("account_id", "export_type", "folder_date").distinct())


def manifest_summary(listing: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per account, type and day of the range: readiness, Parquet files and bytes."""
    start, end = dates.check_range(start, end)
    parsed = parse_export_keys(listing)
    is_parquet = F.col("rest").endswith(".parquet")
    per_day = parsed.filter(F.col("day").isNotNull()).groupBy("account_id", "export_type", "day").agg(
        F.max(F.col("rest") == "_SUCCESS").alias("has_success"),
        F.count_if(is_parquet).alias("files"),
        F.sum(F.when(is_parquet, F.col("size")).otherwise(0)).alias("bytes"),
    )
    # Keys without a day folder still name an account and a type.
    pair = r"^v1/account_id=([^/]*)/type=([^/]*)/"
    calendar = (listing.filter(F.col("key").rlike(pair)).select(
                    F.expr(f"try_cast(regexp_extract(key, '{pair}', 1) AS BIGINT)").alias("account_id"),
                    F.regexp_extract("key", pair, 2).alias("export_type")).distinct()
                .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end)))))
    joined = calendar.join(per_day, ["account_id", "export_type", "day"], "left")
    ready = F.coalesce(F.col("has_success"), F.lit(False))
    has_files = F.coalesce(F.col("files"), F.lit(0)) > 0
    status = F.when(~ready, "no_success").when(~has_files, "no_parquet").otherwise("ready")
    return joined.select(
        "account_id", "export_type", "day", status.alias("status"),
        F.when(status == "ready", F.col("files")).otherwise(0).cast("bigint").alias("parquet_files"),
        F.when(status == "ready", F.col("bytes")).otherwise(0).cast("bigint").alias("parquet_bytes"),
    )


def known_sizes(ledger: DataFrame) -> DataFrame:
    """Per key, the size of its latest successful load (ties: largest size)."""
    ok = ledger.filter(F.col("status") == "ok")
    return ok.groupBy("key").agg(
        F.max_by("size", F.struct("loaded_at", "size")).alias("known_size"))


def plan_ingest(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each listed Parquet file marked ``load`` or ``skip`` against the ledger."""
    files = listing.filter(F.col("key").endswith(".parquet")).select("key", "size")
    joined = files.join(known_sizes(ledger), "key", "left")
    same = F.coalesce(F.col("known_size") == F.col("size"), F.lit(False))
    return joined.select("key", "size", F.when(same, "skip").otherwise("load").alias("action"))


def sync_candidates(listing: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Parquet files under committed day folders whose day lies in the range.

    A day folder is committed when it holds a ``_SUCCESS`` marker itself; one in a subfolder doesn't count.
    """
    start, end = dates.check_range(start, end)
    parsed = parse_export_keys(listing).withColumn(
        "folder", F.regexp_extract(F.col("key"), r"^(v1/[^/]*/[^/]*/[^/]*/)", 1))
    files = parsed.filter(F.col("key").endswith(".parquet") & F.col("day").between(F.lit(start), F.lit(end)))
    markers = parsed.filter(F.col("rest") == "_SUCCESS").select("folder").distinct()
    return files.join(markers, "folder", "left_semi").select("key", "size")


def export_backlog(listing: DataFrame, ledger: DataFrame, start=dates.WINDOW_START, end=dates.WINDOW_END) -> DataFrame:
    """Per account and export type: days by readiness, and files and bytes of ready days, all and still to load."""
    day = ["account_id", "export_type", "day"]
    waiting = parse_export_keys(plan_ingest(listing, ledger).filter("action = 'load'")).groupBy(*day).agg(
        F.count("*").alias("left_files"), F.sum("size").alias("left_bytes"))
    days = manifest_summary(listing, start, end).join(waiting, day, "left")
    ready = F.col("status") == "ready"
    total = lambda column, name: F.coalesce(F.sum(F.when(ready, F.col(column))), F.lit(0)).alias(name)
    return days.groupBy("account_id", "export_type").agg(
        *(F.count_if(F.col("status") == s).alias(f"{s}_days") for s in ("ready", "no_success", "no_parquet")),
        total("parquet_files", "files"), total("parquet_bytes", "bytes"),
        total("left_files", "left_files"), total("left_bytes", "left_bytes"))
