"""Each operator applied to its whole table, with a digest of the result for every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import bpe, exact, gam, jaccard, labelled, languages, mixing, repeats, rules, search, tokenfiles, warc
from triplake.llm.tables import Workspace
from triplake.sources.storage import run_folder


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; read on the driver and sent to tasks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again, with digests of both."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = bpe.encode(_documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(coded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by base limits and a decision list learned from labelled ones."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    learned = rules.learn(labelled.training_shares(docs, _labels(spark, tables_dir)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judge(docs, learned).select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents equal up to the case of A-Z, and the one of each group that stays."""
    return exact.find_copies(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources at their target weights takes each document."""
    return mixing.plan_mix(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document by a model that never saw a third of the labels."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = gam.fit(labelled.training_shares(docs, _labels(spark, tables_dir).where(~held_out)))
    scored = gam.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by 85 % equal sets of four-word shingles."""
    return jaccard.near_copies(_documents(spark, tables_dir), width=4, percent=85)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read back where each document lies."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = f"{run_folder(spark, 'token-files')}/ids"
    tokenfiles.write(_documents(spark, tables_dir), path, definition, end_id=2)
    return tokenfiles.read(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back with the size and digest of each payload."""
    path = f"{run_folder(spark, 'archives')}/warc"
    warc.write(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    found = warc.read(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    found = Workspace(spark, "archived").keep(found)
    # A revisit has no payload of its own; its size is that of the response with the same digest.
    sizes = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        found.where("record_type = 'response'")
        .select(columns)
        .unionByName(revisits.withColumnRenamed("size", "payload_bytes").select(columns))
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the bytes of passages that occur earlier in the corpus."""
    found = repeats.remove_repeats(_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find what a corpus gives away."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return search.search(_documents(spark, tables_dir), items, k=10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that never saw a quarter of them."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = languages.identify(docs.drop("lang"), languages.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
