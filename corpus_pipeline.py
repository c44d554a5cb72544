"""From raw documents to token ids: the stages of a training corpus, each over all that is left.

Low-quality documents go, then all but one of each group of exact and near copies; the
sources are mixed to their target weights and the result is encoded. ``run`` writes each
stage as Parquet and reads it back as the input of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import bpe, exact, jaccard, labelled, mixing, rules
from triplake.llm.tables import Workspace


def _numbered(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a written row number, which tells repeated rows and ids apart."""
    return Workspace(spark, name).keep(docs.withColumn("_row", F.monotonically_increasing_id()))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a learned rule; null texts go as well."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    learned = rules.learn(labelled.training_shares(docs, labels))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    judged = rules.judge(docs.select(F.struct(*others).alias("_others"), "text"), learned)
    kept = judged.where("kept").select("_others.*", "text")
    return kept.select([F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    found = Workspace(spark, "exact-found").keep(exact.find_copies(docs))
    keys = found.groupBy("doc_id", F.col("text_sha256").alias("_sha")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    gone = keys.where("not kept").alias("g")
    rows = docs.withColumn("_sha", F.sha2(F.encode(exact.lower_ascii(F.col("text")), "UTF-8"), 256)).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d._sha") == F.col("g._sha"))
    kept = rows.join(gone, same, "left_anti")
    if not keys.where("kept and n > 1").isEmpty():  # rows that repeat both id and text
        kept = kept.dropDuplicates(["doc_id", "_sha"])
    return kept.drop("_sha")


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % equal sets of five-word shingles."""
    rows = _numbered(spark, docs, "near-input")
    dropped = jaccard.near_copies(rows, row="_row").where("not kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks."""
    rows = _numbered(spark, docs, "mixing-input")
    copies = mixing.plan_mix(rows, row="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    taken = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.drop("_row", "_copies", "_copy")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the text by its token ids (little-endian unsigned 32-bit integers) and their number."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bpe.encode(docs, ranks).drop("text")
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", mix),
    ("token ids", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir))
    return docs
