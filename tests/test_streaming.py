"""Stream jobs end with the batch results, also when stopped and restarted midway."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from custlens.plans import jobs
from custlens.streaming import jobs as sj
from custlens.streaming.change_log import BASE, EPOCH, ChangeLog, latest_per_key

from .frames import assert_same_rows


@pytest.fixture(scope="module")
def split_source(sf0001):
    """The smallest snapshot cut into four files, in two folders: first half, then all."""
    table = pq.read_table(os.path.join(sf0001, "shopper_profiles.parquet"))
    root = tempfile.mkdtemp(prefix="custlens-stream-src-")
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    src = os.path.join(root, "landing")
    os.makedirs(src)
    paths = []
    for i in range(4):
        path = os.path.join(root, f"part-{i}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return src, paths


def land(src, paths):
    for p in paths:
        target = os.path.join(src, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_ingest_restart_loses_and_duplicates_nothing(spark, split_source, sf0001):
    src, paths = split_source
    land(src, paths[:2])
    out = tempfile.mkdtemp(prefix="custlens-ingest-")
    sj.ingest_stream(spark, src, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    land(src, paths[2:])
    sj.ingest_stream(spark, src, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    sj.ingest_stream(spark, src, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/t").toPandas()
    want = jobs.typed_snapshot(spark, sf0001).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_customer_state_restart_matches_batch_metrics(spark, split_source, sf0001):
    src, paths = split_source
    land(src, paths)
    out = tempfile.mkdtemp(prefix="custlens-state-")
    fresh = os.path.join(out, "src")
    os.makedirs(fresh)
    land(fresh, paths[:1])
    sj.customer_state_stream(spark, fresh, f"{out}/changes", f"{out}/c", max_files_per_trigger=1)
    land(fresh, paths[1:])
    sj.customer_state_stream(spark, fresh, f"{out}/changes", f"{out}/c", max_files_per_trigger=2)
    got = sj.current_metrics(spark, f"{out}/changes").toPandas()
    want = jobs.rfm_metrics(spark, sf0001).toPandas()
    assert_same_rows(got, want, abs_tol=1e-6)


def test_channel_summary_stream_matches_batch(spark, split_source, sf0001):
    src, paths = split_source
    out = tempfile.mkdtemp(prefix="custlens-summary-")
    fresh = os.path.join(out, "src")
    os.makedirs(fresh)
    land(fresh, paths[:3])
    sj.summary_stream(spark, fresh, f"{out}/changes", f"{out}/c", max_files_per_trigger=1)
    land(fresh, paths[3:])
    sj.summary_stream(spark, fresh, f"{out}/changes", f"{out}/c", max_files_per_trigger=1)
    got = sj.current_summary(spark, f"{out}/changes").toPandas()
    want = jobs.channel_summary(spark, sf0001, export=False).toPandas()
    assert_same_rows(got, want, abs_tol=1e-6)


def test_rfm_segments_stream_rescores_to_batch(spark, split_source, sf0001):
    src, paths = split_source
    out = tempfile.mkdtemp(prefix="custlens-seg-")
    fresh = os.path.join(out, "src")
    os.makedirs(fresh)
    land(fresh, paths[:2])
    sj.rfm_segments_stream(spark, fresh, f"{out}/changes", f"{out}/scores", f"{out}/c",
                           max_files_per_trigger=1)
    land(fresh, paths[2:])
    sj.rfm_segments_stream(spark, fresh, f"{out}/changes", f"{out}/scores", f"{out}/c",
                           max_files_per_trigger=1)
    got = sj.current_segments(spark, f"{out}/changes", f"{out}/scores").toPandas()
    scores = jobs.rfm_scores(spark, sf0001)
    from custlens.operators import rfm
    want = rfm.rfm_segments(scores).toPandas()
    assert_same_rows(got[list(want.columns)], want, abs_tol=1e-6)


def test_cltv_scores_stream_matches_batch(spark, split_source, sf0001):
    src, paths = split_source
    out = tempfile.mkdtemp(prefix="custlens-cltv-")
    fresh = os.path.join(out, "src")
    os.makedirs(fresh)
    land(fresh, paths[:1])
    sj.cltv_scores_stream(spark, fresh, f"{out}/rows", f"{out}/scores", f"{out}/c",
                          jobs.DECLARED_BGNBD, jobs.DECLARED_GAMMA_GAMMA, max_files_per_trigger=1)
    land(fresh, paths[1:])
    sj.cltv_scores_stream(spark, fresh, f"{out}/rows", f"{out}/scores", f"{out}/c",
                          jobs.DECLARED_BGNBD, jobs.DECLARED_GAMMA_GAMMA, max_files_per_trigger=1)
    got = sj.current_lifetime_scores(spark, f"{out}/scores").toPandas()
    want = jobs.cltv_scores(spark, sf0001).toPandas()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9)


def test_change_log_reads_a_base_and_the_epochs_after_it(spark, out_dir):
    log = ChangeLog(spark, f"{out_dir}/log")
    assert log.read() is None
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    for epoch in range(7):
        log.write(frame([("hot", epoch), (f"only {epoch}", epoch)]), epoch)
        log.fold(["k"], epoch, every=3)
    want = {"hot": 6} | {f"only {i}": i for i in range(7)}
    assert log.epochs(BASE) == [2, 5] and {r[EPOCH] for r in log.read().select(EPOCH).distinct().collect()} == {5, 6}
    assert dict(map(tuple, latest_per_key(log.read(), ["k"]).collect())) == want
    # A replayed batch replaces what its first try wrote, also where that try had made a base.
    log.write(frame([("hot", 50)]), 5)
    log.fold(["k"], 5, every=3)
    found = dict(map(tuple, latest_per_key(log.read(before=6), ["k"]).collect()))
    assert found == {"hot": 50} | {f"only {i}": i for i in range(5)}


def test_a_batch_that_moves_no_fence_or_date_adds_only_its_own_scores(spark, sf0001, out_dir):
    # Each row twenty times, so that one more row leaves the percentiles on the same values.
    table = pa.concat_tables([pq.read_table(os.path.join(sf0001, "shopper_profiles.parquet"))] * 20)
    src = f"{out_dir}/src"
    os.makedirs(src)
    run = lambda: sj.cltv_scores_stream(spark, src, f"{out_dir}/rows", f"{out_dir}/scores", f"{out_dir}/c", jobs.DECLARED_BGNBD, jobs.DECLARED_GAMMA_GAMMA)
    pq.write_table(table, f"{src}/shopper_profiles.parquet")
    run()
    typical = table.take([i for i, n in enumerate(table["order_num_total_ever_online"].to_pylist()) if n == 3.0][:1])
    pq.write_table(typical, f"{src}/one_more.parquet")
    run()
    scores = ChangeLog(spark, f"{out_dir}/scores/rows")
    assert scores.epochs(BASE) == [0] and scores.epochs() == [1] and scores.read_epoch(1).count() <= 1
    both = f"{out_dir}/both"
    os.makedirs(both)
    pq.write_table(pa.concat_tables([table, typical]), f"{both}/shopper_profiles.parquet")
    assert_same_rows(sj.current_lifetime_scores(spark, f"{out_dir}/scores").toPandas(), jobs.cltv_scores(spark, both).toPandas())


def test_a_repeated_file_of_unscored_customers_rewrites_no_other_scores(spark, sf0001, out_dir):
    table = pq.read_table(os.path.join(sf0001, "shopper_profiles.parquet"))
    src = f"{out_dir}/src"
    os.makedirs(src)
    run = lambda: sj.rfm_segments_stream(spark, src, f"{out_dir}/changes", f"{out_dir}/scores", f"{out_dir}/c")
    pq.write_table(table, f"{src}/shopper_profiles.parquet")
    run()
    spend = [(a or 0) + (b or 0) for a, b in zip(*(table[f"customer_value_total_ever_{c}"].to_pylist() for c in ("online", "offline")))]
    unscored = table.take([spend.index(0)])
    pq.write_table(unscored.set_column(0, "master_id", pa.array(["made up for the test"])), f"{src}/no_spend.parquet")
    run()
    scores = ChangeLog(spark, f"{out_dir}/scores/rows")
    assert scores.epochs(BASE) == [0] and scores.read_epoch(1).count() == 1
    got = sj.current_segments(spark, f"{out_dir}/changes", f"{out_dir}/scores").toPandas()
    want = jobs.rfm_segments(spark, sf0001).toPandas()
    assert set(got["master_id"]) == set(want["master_id"]) and len(got) == len(want)
