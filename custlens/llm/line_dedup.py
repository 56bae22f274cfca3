"""Dropping lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import send_few_texts
from .common import SPACES, free_names


def line_hash(line: str, min_chars: int) -> bytes | None:
    """16-byte hash of a line without outer white space and ASCII case; None for short lines."""
    key = line.strip(SPACES)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def long_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """(doc, high, low): the hash of every long line, once for each document row."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = [], []
            for value in batch.column(1).to_pylist():
                own = {line_hash(x, min_chars) for x in value.split("\n")}
                own.discard(None)
                hashes.extend(own)
                counts.append(len(own))
            pairs = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.record_batch([batch.column(0).take(rows), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc", "high", "low"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    return rows.mapInArrow(lines, f"doc {docs.schema[key].dataType.simpleString()}, high long, low long")


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that ``min_documents`` documents hold.

    Lines are equal if they match without outer white space and ASCII case. The
    document with the largest key keeps its copies. The other lines stay in their
    order. Hashes are counted once for each document before they are shuffled by hash;
    only the hashes that a document loses meet its text.

    Returns the rows of ``docs`` with the new text and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of the same names. A null or empty text is one
    empty line and comes back empty. Rows with a null key keep their lines and count for
    no other document; rows that share a key are one document.
    """
    send_few_texts(docs.sparkSession)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")])
    owner, lost, done = free_names(docs, "line_owner", "line_lost", "line_result")
    lines = long_lines(docs, key, text, min_chars)
    shared = (lines.groupBy("high", "low").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
              .where(F.col("n") >= min_documents).drop("n"))
    losses = (lines.join(shared, ["high", "low"]).where("doc < keeper")
              .groupBy(F.col("doc").alias(owner)).agg(F.collect_set(F.struct("high", "low")).alias("pairs"))
              .select(owner, F.concat(F.col("pairs.high"), F.col("pairs.low")).alias(lost)))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        out = []
        for value, numbers in zip(texts, hashes):
            found = (value or "").split("\n")
            kept = found
            if numbers is not None and len(numbers):
                pairs = np.ascontiguousarray(np.asarray(numbers, "<i8").reshape(2, -1).T).tobytes()
                gone = {pairs[i:i + 16] for i in range(0, len(pairs), 16)}
                kept = [x for x in found if line_hash(x, min_chars) not in gone]
            out.append(("\n".join(kept), len(found), len(found) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(losses, docs[key] == losses[owner], "left").withColumn(done, without(F.col(text), F.col(lost)))
    return joined.select(*[F.col(f"{done}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
                         f"{done}.n_lines", f"{done}.n_dropped")
