"""Each operator of this package applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import fresh_folder
from crashlens.sources.tables import read_table

from . import (
    cover_tree,
    decontamination,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    resampling,
    secrets,
    token_counts,
    token_shards,
    unigram,
    url_filter,
    vector_codes,
)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of ten words or more of the test items."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    pairs = F.transform("runs", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    n_hit = F.aggregate(pairs, F.lit(0).cast("long"), lambda a, x: a + x)
    items = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as searchable shard files and read each document's place back."""
    path = fresh_folder(spark, "token-shards")
    token_shards.write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    return token_shards.read_documents(spark, path)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, decoded again to check that nothing is lost."""
    return unigram.encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where each span lies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    n = [F.size(personal_data.of_kind("_base", k)).cast("long") for k in personal_data.KINDS[:4]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.when(F.size("_base") > 0, listed("_base")).otherwise("")
    return found.select("doc_id", *(F.greatest(c, F.lit(0)).alias(f"n_{k}") for c, k in zip(n, personal_data.KINDS, strict=False)), F.sha2(base, 256).alias("base_sha256"), listed("_spans").alias("spans"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, and whether its URL lets it into the corpus."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality; a quarter of the ids is held out from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train(docs, labels, allowed=~held_out)
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    found = near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all vectors."""
    return cover_tree.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the longer documents, preferring those that read like the test items."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and where each span lies."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(personal_data.of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as eight bytes, with the error of its code and that of all vectors with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.train_codebooks(vectors)
    coded = vector_codes.with_label_error(vector_codes.encode(vectors, books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256"))
