"""Structured Streaming jobs over snapshot files as they land in a folder.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and started again without losing or double-counting rows:

* ``ingest_stream`` types rows exactly as the batch ingest does and appends
  them to a Parquet table through the file sink, whose commit log makes every
  micro-batch land exactly once. No watermark is set, so late rows are kept.
* ``summary_stream`` and ``customer_state_stream`` keep running aggregates in
  the state store (update mode). Each micro-batch writes the keys it changed to
  a change log (``change_log``), whose base and latest epochs give the current table.
* ``rfm_segments_stream`` and ``cltv_scores_stream`` keep their scores in such a
  log too, with the quintile edges, fences and analysis date they were taken
  with. A batch that moves none of these adds the scores of its own customers
  or rows; one that does rescores everything into a new base.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MONEY_DECIMAL, literal_frame
from ..operators import lifetime as lt
from ..operators import models as md
from ..operators import outliers as ol
from ..operators import prepare as pr
from ..operators import rfm
from ..operators.quantiles import EqualEdgesError, NoValuesError
from ..sources import snapshot as s
from .change_log import EPOCH, ChangeLog, latest_per_key

LOG = logging.getLogger(__name__)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_snapshot_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot rows from Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(s.RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large per-customer state in RocksDB unless a provider is already chosen."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                  file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Stream raw snapshot files into a typed Parquet table, exactly once per row."""
    typed = s.type_snapshot(read_snapshot_stream(spark, source, file_glob, max_files_per_trigger))
    writer = (typed.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


# ---------------------------------------------------------------- channel summary

def summary_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Running per-channel rows, orders and spend; every batch logs the channels it changed."""
    prepared = pr.add_totals(s.type_snapshot(
        read_snapshot_stream(spark, source, file_glob, max_files_per_trigger)))
    agg = (prepared.where(F.col(s.CHANNEL).isNotNull()).groupBy(s.CHANNEL)
           .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_customers"),
                F.sum(pr.TOTAL_ORDERS).alias("total_orders"),
                F.sum(F.col(pr.TOTAL_VALUE).cast(MONEY_DECIMAL)).alias("total_value")))

    def sink(batch, epoch):
        log = ChangeLog(batch.sparkSession, changes)
        log.write(batch, epoch)
        log.fold([s.CHANNEL], epoch)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now)


def current_summary(spark: SparkSession, changes: str) -> DataFrame:
    latest = latest_per_key(ChangeLog(spark, changes).read(), [s.CHANNEL])
    return latest.select(
        s.CHANNEL, F.col("n_customers").cast(T.LongType()),
        F.coalesce(F.col("total_orders"), F.lit(0.0)).cast(T.DoubleType()).alias("total_orders"),
        F.coalesce(F.col("total_value").cast(T.DoubleType()), F.lit(0.0)).alias("total_value"))


# ---------------------------------------------------------------- per-customer state

def customer_state_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                          available_now: bool = True, after_batch=None):
    """Running per-customer latest order date, orders, spend and row count.

    ``after_batch(spark, epoch)`` runs after each batch's changes are written, for jobs
    that keep scores of the current state.
    """
    use_rocksdb_state(spark)
    prepared = pr.add_totals(s.type_snapshot(
        read_snapshot_stream(spark, source, file_glob, max_files_per_trigger)))
    agg = (prepared.groupBy(s.ID)
           .agg(F.max(s.LAST_DATE).alias("last_order"),
                F.sum(pr.TOTAL_ORDERS).alias(rfm.FREQUENCY),
                F.sum(F.col(pr.TOTAL_VALUE).cast(MONEY_DECIMAL)).alias(rfm.MONETARY),
                F.count(F.lit(1)).cast(T.LongType()).alias(rfm.ROW_COUNT)))

    def sink(batch, epoch):
        log = ChangeLog(batch.sparkSession, changes)
        log.write(batch, epoch)
        log.fold([s.ID], epoch)
        if after_batch is not None:
            after_batch(batch.sparkSession, epoch)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return _run(writer, available_now)


def _metrics(state: DataFrame, as_of: dt.date) -> DataFrame:
    """RFM metrics of customer states with positive spend."""
    out = (state.select(s.ID, "last_order",
                        F.coalesce(F.col(rfm.FREQUENCY), F.lit(0.0)).cast(T.DoubleType()).alias(rfm.FREQUENCY),
                        F.coalesce(F.col(rfm.MONETARY).cast(T.DoubleType()), F.lit(0.0)).alias(rfm.MONETARY))
           .where(F.col(rfm.MONETARY) > 0)
           .withColumn(rfm.RECENCY, F.datediff(F.lit(as_of), F.col("last_order")).cast(T.LongType())))
    return out.select(*rfm.METRIC_COLUMNS)


def current_metrics(spark: SparkSession, changes: str) -> DataFrame:
    """RFM metrics from the latest customer state: the analysis date is taken over
    all customers, then customers without positive spend drop out."""
    state = latest_per_key(ChangeLog(spark, changes).read(), [s.ID])
    return _metrics(state, pr.analysis_date_value(state, "last_order"))


# ---------------------------------------------------------------- scores and what they depend on

SETTINGS = "settings"


def _stored_settings(spark: SparkSession, scores: str, before: int) -> str | None:
    """The cut points and date behind the scores as text; None if there are no usable scores."""
    rows = ChangeLog(spark, f"{scores}/{SETTINGS}").read(before)
    return None if rows is None else rows.agg(F.max_by(SETTINGS, EPOCH)).first()[0]


def _store_settings(spark: SparkSession, scores: str, epoch: int, settings: str | None) -> None:
    """One row as a new base, so that a reader never opens more than one small file."""
    ChangeLog(spark, f"{scores}/{SETTINGS}").write_base(literal_frame(spark, [(settings,)], f"{SETTINGS} string"), epoch)


SEGMENT_OUTPUT = rfm.SCORE_OUTPUT + [rfm.SEGMENT]


def rescore_segments(spark: SparkSession, changes: str, scores: str, epoch: int) -> None:
    """Bring the scores up to date with the customers that ``epoch`` changed.

    If the analysis date and all edges are as before, only these customers are scored; one who no
    longer has positive spend gets a row without scores. Otherwise all customers are scored. A state that
    cannot be scored yet, such as equal quintile edges among the first few customers, keeps the
    previous scores, and the next batch scores everyone.
    """
    log = ChangeLog(spark, f"{scores}/rows")
    state = latest_per_key(ChangeLog(spark, changes).read(), [s.ID])
    as_of = pr.analysis_date_value(state, "last_order")
    metrics = _metrics(state, as_of)
    try:
        edges = rfm.rfm_edges(metrics)
    except (EqualEdgesError, NoValuesError) as reason:
        LOG.warning("kept the previous scores: %s", reason)
        _store_settings(spark, scores, epoch, None)
        return
    settings = repr((as_of.isoformat(), sorted(edges.items())))
    scored = lambda part: rfm.rfm_segments(rfm.score_by_edges(part, edges)).select(*SEGMENT_OUTPUT)
    if settings == _stored_settings(spark, scores, epoch):
        changed = ChangeLog(spark, changes).read_epoch(epoch)
        log.write(changed.select(s.ID).join(scored(_metrics(changed, as_of)), s.ID, "left"), epoch)
        log.fold([s.ID], epoch)
    else:
        log.write_base(scored(metrics), epoch)
    _store_settings(spark, scores, epoch, settings)


def current_segments(spark: SparkSession, changes: str, scores: str) -> DataFrame:
    """Scores and segment of every current customer.

    Fails with the reason if the latest state cannot be scored.
    """
    latest = ChangeLog(spark, changes).epochs()[-1]
    if _stored_settings(spark, scores, latest + 1) is None:
        rfm.rfm_edges(current_metrics(spark, changes))
    return latest_per_key(ChangeLog(spark, f"{scores}/rows").read(), [s.ID]).where(F.col(rfm.RF_SCORE).isNotNull())


def rfm_segments_stream(spark: SparkSession, source: str, changes: str, scores: str,
                        checkpoint: str, **kwargs):
    """Customer state stream that keeps every customer's scores and segment current."""
    return customer_state_stream(spark, source, changes, checkpoint,
                                 after_batch=lambda sp, epoch: rescore_segments(sp, changes, scores, epoch),
                                 **kwargs)


# ---------------------------------------------------------------- lifetime-value scoring

SCORE_COLUMNS = lt.FEATURE_COLUMNS + ["exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv"]


def rescore_lifetime(spark: SparkSession, rows: str, scores: str, epoch: int,
                     bg: md.BetaGeoParams, gg: md.GammaGammaParams, months: int = 6) -> None:
    """Score the rows of ``epoch``, or all rows so far if they move a fence or the analysis date."""
    ingested = ChangeLog(spark, rows)
    typed = ingested.read().drop(EPOCH)
    fences, as_of = ol.outlier_fences(typed), pr.analysis_date_value(typed)
    limits = sorted((column, fence[2:]) for column, fence in fences.items())
    settings = repr((as_of.isoformat(), limits, bg, gg, months))
    scored = lambda part: md.score_lifetime(lt.lifetime_features(ol.cap_outliers(part, fences), as_of), bg, gg, months).select(*SCORE_COLUMNS)
    log = ChangeLog(spark, f"{scores}/rows")
    if settings == _stored_settings(spark, scores, epoch):
        log.write(scored(ingested.read_epoch(epoch)), epoch)
    else:
        log.write_base(scored(typed), epoch)
    _store_settings(spark, scores, epoch, settings)


def current_lifetime_scores(spark: SparkSession, scores: str) -> DataFrame:
    return ChangeLog(spark, f"{scores}/rows").read().select(*SCORE_COLUMNS)


def cltv_scores_stream(spark: SparkSession, source: str, rows: str, scores: str, checkpoint: str,
                       bg: md.BetaGeoParams, gg: md.GammaGammaParams, months: int = 6,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Log typed rows per epoch (replay-safe) and keep the score of every row current."""
    typed = s.type_snapshot(read_snapshot_stream(spark, source, file_glob, max_files_per_trigger))

    def sink(batch, epoch):
        ChangeLog(batch.sparkSession, rows).write(batch, epoch)
        rescore_lifetime(batch.sparkSession, rows, scores, epoch, bg, gg, months)

    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now)
