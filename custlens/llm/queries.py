"""Document queries: each reads whole tables of a folder and returns its operator's result."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshot import read_table
from .byte_tokens import BYTE_TOKENIZER, fit_lexicon, token_ids, token_text
from .common import stored
from .language import fit_language_network, language_of
from .lexical_search import rank_documents
from .line_dedup import drop_repeated_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack
from .personal_data import find_personal_data
from .quality import clean_by_lines
from .repeated_passages import remove_repeats
from .tokens import WORD_TOKENIZER, token_pieces
from .toxicity import fit_toxicity, toxicity_of
from .vector_codes import encode_vectors

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def held_out(parts: int, part: int):
    """Whether a document is kept for testing: by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with a checksum of its ids."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        data, cuts = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B"), ids.value_lengths().to_numpy().cumsum() * 4
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())], pa.int64())

    pieces = token_pieces(documents(spark, folder), tokenizer_path(tokenizer), SEQUENCE_LENGTH, END_OF_DOCUMENT)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")), "pieces")
    return pack(pieces, SEQUENCE_LENGTH, ["doc_id", "piece", "ids_crc32"])


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of each document, with a digest of the text that stays."""
    cleaned = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of weighted sources takes from each document."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest document id of each document's class of near-duplicates."""
    return near_duplicates(documents(spark, folder)).select(F.col("doc").alias("doc_id"), "class_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is never learned from."""
    docs = documents(spark, folder)
    network = fit_language_network(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), language_of(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document and whether the quality rules keep it."""
    found = clean_by_lines(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is never learned from."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    model = fit_toxicity(docs.where(~held_out(5, 0)), labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    found = nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select("doc_id", *[count(kind) for kind in ("email", "ip", "card", "phone")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs removed from each document because earlier documents hold them."""
    found = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that hold the terms of each benchmark item best."""
    found = rank_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and squared error of each vector, with the error of all vectors of its label."""
    found, books = encode_vectors(read_table(spark, folder, "embeddings"))
    codes = stored(found.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's byte-level tokens and of the text that they give back."""
    path, docs = tokenizer_path(tokenizer, BYTE_TOKENIZER), documents(spark, folder)
    encoded = docs.select("doc_id", token_ids(path, fit_lexicon(docs, path), F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(token_text(path, F.col("ids")), 256).alias("decoded_sha256"))
