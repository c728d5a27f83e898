"""Shape of the physical plans: pushed filters, pruned columns, no Python nodes."""

import io
import re
import contextlib
import datetime as dt

import pytest
from pyspark.sql import functions as F

from upperair.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_window_range_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.launches_by_cycle_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text
    assert "ReadSchema: struct<station:string,time:timestamp>" in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_delivered_range_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.prepare_levels_job(spark, sf001))
    assert "GreaterThanOrEqual(date," in text
    assert "level_type" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", [
    "launches_by_cycle", "missingness_by_band", "band_stats_daily", "station_uptime",
    "dedup_levels", "read_sounding_archive", "station_outage_runs", "late_soundings",
])
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_only_the_per_label_denominator_is_broadcast(spark, sf001):
    text = plan_text(jobs.missingness_by_band_job(spark, sf001))
    nodes = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    assert nodes.count("BroadcastExchange") == 1
    assert "partial_count(distinct" in text or "partial_count" in text


@pytest.mark.parametrize("name", ["station_reporting_rate", "profile_reach"])
def test_station_figures_scan_the_levels_once(spark, sf001, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


@pytest.mark.parametrize("name", ["launches_by_cycle", "missingness_by_band"])
def test_network_shares_scan_the_levels_once(spark, sf001, name):
    shares = getattr(jobs, f"{name}_job")(spark, sf001)
    shares.collect()
    run = plan_text(shares).split("Initial Plan")[0]
    assert "ReusedExchange" in run and run.count("Scan parquet") == 1


def test_upsert_reads_only_touched_days(spark, tmp_path):
    import datetime as dt

    from upperair.sources.store import write_soundings
    from upperair.sources.tables import read_store

    utc = dt.timezone.utc
    rows = [("A", dt.datetime(2025, m, 1, tzinfo=utc), 500.0, None, None, None, None, None)
            for m in (1, 2, 3)]
    schema = ("station string, time timestamp, pressure double, gph double, t double, "
              "td double, wspd double, wdir double")
    root = str(tmp_path / "store")
    write_soundings(spark.createDataFrame(rows, schema), root)
    text = plan_text(read_store(spark, root, days=["2025-02-01"]))
    assert "PartitionFilters: [isnotnull(day" in text and "2025-02-01" in text
    assert read_store(spark, root, days=["2025-02-01"]).count() == 1
    ranged = read_store(spark, root, start=dt.datetime(2025, 1, 15, tzinfo=utc),
                        end=dt.datetime(2025, 3, 1, tzinfo=utc))
    assert "PartitionFilters: [isnotnull(day" in plan_text(ranged)
    assert ranged.count() == 2


def test_changed_folders_are_pruned_when_the_query_runs(spark, tmp_path):
    from upperair.sources.store import write_soundings
    from upperair.sources.tables import folders_of, read_folders, read_store

    rows = [(f"S{i}", dt.datetime(2025, 1, 1 + i, tzinfo=dt.timezone.utc)) for i in range(4)]
    levels = spark.createDataFrame(rows, "station string, time timestamp")
    levels = levels.select("*", *[F.lit(1.0).alias(c) for c in ("pressure", "gph", "t", "td", "wspd", "wdir")])
    write_soundings(levels, str(tmp_path / "store"))
    wanted = folders_of(read_folders(spark, str(tmp_path / "store")).filter("station = 'S2'"))
    found = read_store(spark, str(tmp_path / "store"), folders=wanted)
    assert "dynamicpruning" in plan_text(found) and "2025-01-03" not in plan_text(found)
    assert [r["station"] for r in found.collect()] == ["S2"]
