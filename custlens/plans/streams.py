"""Streaming jobs run to completion over the snapshot table of a folder.

Each job streams ``shopper_profiles.parquet`` from the folder, processes
everything available (``availableNow``), and returns the resulting table.
The checkpoint and output folders are new folders under the session's
checkpoint folder unless ``out_dir`` is given; running a job again with the
same ``out_dir`` resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models as md
from ..session import run_folder
from ..streaming import jobs as sj
from .jobs import DECLARED_BGNBD, DECLARED_GAMMA_GAMMA, SNAPSHOT

SNAPSHOT_FILE = f"{SNAPSHOT}.parquet"


def _folder(spark, out_dir, name):
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def _source(folder: str, file_glob: str | None) -> str:
    """The snapshot table, one file or a folder of part files; with ``file_glob`` the files of ``folder`` it matches.

    The table is named by a pattern that only its own name matches: a stream takes a plain
    path for a folder.
    """
    return folder if file_glob else f"{folder.rstrip('/')}/[{SNAPSHOT_FILE[0]}]{SNAPSHOT_FILE[1:]}"


def profile_ingest_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                          file_glob: str | None = None) -> DataFrame:
    out = _folder(spark, out_dir, "profile_ingest_stream")
    sj.ingest_stream(spark, _source(folder, file_glob), f"{out}/table", f"{out}/checkpoint", file_glob=file_glob or "*.parquet")
    return spark.read.parquet(f"{out}/table")


def channel_summary_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                           file_glob: str | None = None) -> DataFrame:
    out = _folder(spark, out_dir, "channel_summary_stream")
    sj.summary_stream(spark, _source(folder, file_glob), f"{out}/changes", f"{out}/checkpoint", file_glob=file_glob or "*.parquet")
    return sj.current_summary(spark, f"{out}/changes")


def rfm_metrics_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       file_glob: str | None = None) -> DataFrame:
    out = _folder(spark, out_dir, "rfm_metrics_stream")
    sj.customer_state_stream(spark, _source(folder, file_glob), f"{out}/changes", f"{out}/checkpoint", file_glob=file_glob or "*.parquet")
    return sj.current_metrics(spark, f"{out}/changes")


def rfm_segments_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                        file_glob: str | None = None) -> DataFrame:
    out = _folder(spark, out_dir, "rfm_segments_stream")
    sj.rfm_segments_stream(spark, _source(folder, file_glob), f"{out}/changes", f"{out}/scores", f"{out}/checkpoint",
                           file_glob=file_glob or "*.parquet")
    return sj.current_segments(spark, f"{out}/changes", f"{out}/scores")


def cltv_scores_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       file_glob: str | None = None, bg: md.BetaGeoParams = DECLARED_BGNBD,
                       gg: md.GammaGammaParams = DECLARED_GAMMA_GAMMA) -> DataFrame:
    out = _folder(spark, out_dir, "cltv_scores_stream")
    sj.cltv_scores_stream(spark, _source(folder, file_glob), f"{out}/rows", f"{out}/scores", f"{out}/checkpoint",
                          bg, gg, file_glob=file_glob or "*.parquet")
    return sj.current_lifetime_scores(spark, f"{out}/scores")
