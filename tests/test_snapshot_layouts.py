"""The snapshot read again after other processes add files, and streamed from either layout."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from custlens.plans import jobs, streams


def folder_with_parts(sf0001: str) -> str:
    """A copy of the snapshot as a folder of two part files."""
    folder = tempfile.mkdtemp(prefix="custlens-parts-")
    table = pq.read_table(os.path.join(sf0001, "shopper_profiles.parquet"))
    os.makedirs(os.path.join(folder, "shopper_profiles.parquet"))
    half = len(table) // 2
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(folder, "shopper_profiles.parquet", f"part-{i}.parquet"))
    return folder


def test_jobs_see_files_added_by_other_processes(spark, sf0001):
    folder = folder_with_parts(sf0001)
    before = jobs.table_shape(spark, folder).first()[0]
    table = os.path.join(folder, "shopper_profiles.parquet")
    shutil.copy(os.path.join(table, "part-0.parquet"), os.path.join(table, "part-2.parquet"))
    assert jobs.table_shape(spark, folder).first()[0] == before + pq.read_metadata(os.path.join(table, "part-2.parquet")).num_rows


def test_stream_reads_one_file_and_a_folder_of_parts(spark, sf0001):
    rows = jobs.raw_snapshot(spark, sf0001).count()
    assert streams.profile_ingest_stream(spark, sf0001).count() == rows
    assert streams.profile_ingest_stream(spark, folder_with_parts(sf0001)).count() == rows


def test_every_campaign_has_a_list(spark, sf0001):
    out = tempfile.mkdtemp(prefix="custlens-lists-")
    jobs.campaign_audiences(spark, sf0001, out_dir=out)
    lists = [x for x in os.listdir(os.path.join(out, "campaign_audiences")) if x.startswith("campaign_id=")]
    assert len(lists) == pq.read_metadata(os.path.join(sf0001, "campaign_rules.parquet")).num_rows
