"""The streaming jobs give the batch answer, and a rerun after new files
arrive resumes from its checkpoint without lost or doubled rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from panelprep.session import job_dir, path_token
from panelprep.sources.tables import PANEL, RESENT
from panelprep.streaming import jobs
from tests.conftest import as_rows


def split_table(src: str, dest_dir: str, parts: int) -> list[str]:
    """The table cut into ``parts`` slices, to be written as part files of
    ``dest_dir`` one at a time."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest_dir, exist_ok=True)
    return [table.slice(i * step, step) for i in range(parts)]


def test_month_quality_resumes(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, f"{PANEL}.parquet")
    pieces = split_table(os.path.join(small_dir, f"{PANEL}.parquet"), folder, 3)
    for i, p in enumerate(pieces[:2]):
        pq.write_table(p, os.path.join(folder, f"part-{i}.parquet"))
    first = jobs.stream_month_quality(spark, work)
    partial = spark.read.parquet(folder)
    assert as_rows(first.collect()) == as_rows(jobs.month_quality(partial).collect())
    pq.write_table(pieces[2], os.path.join(folder, "part-2.parquet"))
    second = jobs.stream_month_quality(spark, work)
    whole = jobs.month_quality(spark.read.parquet(os.path.join(small_dir, f"{PANEL}.parquet")))
    assert as_rows(second.collect()) == as_rows(whole.select(*second.columns).collect())


def test_resent_latest_matches_batch(spark, small_dir):
    got = jobs.stream_resent_latest(spark, small_dir)
    resent = spark.read.parquet(os.path.join(small_dir, f"{RESENT}.parquet"))
    expected = jobs.latest_per_id(resent, jobs.RESENT_COLUMNS).select(*got.columns)
    assert as_rows(got.collect()) == as_rows(expected.collect())
    assert got.count() == resent.select("ID").distinct().count()


def test_small_files_share_a_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, f"{RESENT}.parquet")
    for i, piece in enumerate(split_table(os.path.join(small_dir, f"{RESENT}.parquet"), folder, 4)):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    jobs.stream_resent_latest(spark, work)
    table = f"{job_dir(spark, 'stream_resent_latest')}/{path_token(work)}/table"
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 1


def test_month_quality_reads_small_files_together(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, f"{PANEL}.parquet")
    for i, piece in enumerate(split_table(os.path.join(small_dir, f"{PANEL}.parquet"), folder, 4)):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    jobs.stream_month_quality(spark, work)
    table = f"{job_dir(spark, 'stream_month_quality')}/{path_token(work)}/table"
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 1
