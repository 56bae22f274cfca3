"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of ``documents``, further ones included. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import stored
from custlens.llm.language import in_known_language
from custlens.llm.line_dedup import drop_repeated_lines
from custlens.llm.mixing import mix_sources
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.packing import pack
from custlens.llm.queries import END_OF_DOCUMENT, SEQUENCE_LENGTH, documents, tokenizer_path
from custlens.llm.tokens import token_pieces


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out text without letters or unlike every labelled language; without labels, all documents stay."""
    return in_known_language(docs)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in one column, so that none is replaced by a result of its name."""
    return docs.select(*used, F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"))


def as_before(docs: DataFrame, changed: DataFrame, *used: str) -> DataFrame:
    """The rows of ``changed`` with the columns of ``docs``, some of which were set aside."""
    return changed.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that three or more documents share, all but one copy, and count the characters anew.

    Rows with a null id keep their lines; rows that share an id are one document.
    """
    cleaned = as_before(docs, drop_repeated_lines(set_aside(docs, "doc_id", "text")), "doc_id", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates, with all its rows, and rows without an id."""
    first = near_duplicates(docs).where("doc = class_id").select("doc")
    return docs.join(first, docs["doc_id"] == first["doc"], "left_semi").union(docs.where("doc_id is null"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target sizes; repeated rows count one by one."""
    used = ("doc_id", "text", "source")
    mixed = mix_sources(set_aside(docs, *used)).where("copies > 0")
    return as_before(docs, mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))), *used)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of 4,096 tokens."""
    pieces = token_pieces(docs, tokenizer_path(), SEQUENCE_LENGTH, END_OF_DOCUMENT)
    pieces = stored(pieces.withColumn("copy", F.monotonically_increasing_id()), "pieces")
    return pack(pieces, SEQUENCE_LENGTH, ["copy"]).drop("copy")


STAGES = [
    ("language", known_language),
    ("shared lines", unshared_lines),
    ("near duplicates", one_of_each_class),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is a stored table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
