"""The stored family report against the full report over the rows that have arrived."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.jobs import traffic
from botsift.plans import family_store, report_sql, reports
from conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_monthly_loads_give_the_full_report(spark, tmp_path, root_name):
    root, store = data_dir(root_name), f"{tmp_path}/store"
    wanted = duck(root).execute(report_sql.FAMILY_REPORT_FULL_SQL).df()
    assert_same_rows(traffic.refresh_family_report(spark, root, store), wanted)
    loads = family_store.applied_loads(spark, store).count()
    assert_same_rows(traffic.refresh_family_report(spark, root, store), wanted)
    assert family_store.applied_loads(spark, store).count() == loads


def test_every_load_brings_the_report_up_to_date_even_after_a_stop(spark, tmp_path, monkeypatch):
    """Loads dealt by a checksum, so that each one brings late rows of all months and visitors known before."""
    store = f"{tmp_path}/store"
    sources = [spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("decisions", "tracked_events")]
    part = lambda df, numbers: df.where((F.crc32(F.coalesce("event_uuid", F.lit("none"))) % 3).isin(numbers))
    build = family_store._report

    def stop(additions):
        raise KeyboardInterrupt

    for number in range(3):
        load = [part(df, [number]) for df in sources]
        monkeypatch.setattr(family_store, "_report", stop)  # everything but the report has been written by then
        with pytest.raises(KeyboardInterrupt):
            family_store.apply_load(spark, store, f"load {number}", *load)
        monkeypatch.setattr(family_store, "_report", build)
        assert family_store.apply_load(spark, store, f"load {number}", *load)
        assert not family_store.apply_load(spark, store, f"load {number}", *load)
        arrived = reports.bot_family_report(*(part(df, list(range(number + 1))) for df in sources))
        assert_same_rows(family_store.read_report(spark, store), arrived.toPandas(), ordered=True)
