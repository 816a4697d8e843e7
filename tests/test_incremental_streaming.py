"""Resume, rerun and late-load behaviour of the incremental merges and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyspark.sql.functions as F
import pytest
from marginflow.plans import reports
from marginflow.plans.pipeline import load_feeds
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def small_root() -> str:
    return f"{data_dir()}/sf0.001"


def split_by_load(spark, root: str, name: str, out: str, parts: int) -> list[str]:
    """Write a feed as ``parts`` load files ordered by load time (a test-only reshaping)."""
    df = load_feeds(spark, root)[name]
    cut = df.select(F.percentile_approx(F.unix_micros("_airbyte_extracted_at"), [i / parts for i in range(1, parts)], 1000)).first()[0]
    bounds = [None, *cut, None]
    paths = []
    for i in range(parts):
        t = F.unix_micros("_airbyte_extracted_at")
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (t > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (t <= bounds[i + 1])
        path = f"{out}/part{i}"
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_pnl_build_rerun_replaces_tables(spark, scratch):
    from marginflow.plans import jobs

    first = rows_of_spark(jobs.pnl_build(spark, small_root(), out_dir=scratch))
    again = rows_of_spark(jobs.pnl_build(spark, small_root(), out_dir=scratch))
    assert first == again
    daily = spark.read.parquet(f"{scratch}/daily_pnl")
    assert rows_of_spark(daily) == rows_of_spark(reports.daily_pnl(spark, small_root()))


def test_cli_exits_nonzero_when_a_data_test_fails(spark, scratch):
    from marginflow.plans import cli, jobs

    results = jobs.report_tests(spark, small_root(), out_dir=f"{scratch}/check")
    failing = results.filter("status = 'fail'").count() > 0
    assert cli.main(["tests", "--root", small_root(), "--out", f"{scratch}/cli"]) == (1 if failing else 0)


def within_one_load_date(spark, raw: dict) -> list[dict]:
    """The feeds as seen by three runs within one UTC load date (a test-only restamping of load times)."""
    stamped = {}
    for name, df in raw.items():
        if "_airbyte_extracted_at" in df.columns:
            third = F.pmod(F.unix_micros("_airbyte_extracted_at"), F.lit(3))
            df = df.withColumn("_airbyte_extracted_at", F.timestamp_micros(F.lit(1_735_700_000_000_000) + third * 3_600_000_000))
        stamped[name] = df
    runs = []
    for upto in range(3):
        limit = F.timestamp_micros(F.lit(1_735_700_000_000_000 + upto * 3_600_000_000))
        runs.append({k: v.filter(F.col("_airbyte_extracted_at") <= limit) if "_airbyte_extracted_at" in v.columns else v for k, v in stamped.items()})
    return runs


def small_orders(spark, *rows: tuple):
    return spark.createDataFrame([(i, v, s) for i, v, s in rows], "id bigint, updated_at int, state string")
