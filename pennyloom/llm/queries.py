"""Predefined queries over a snapshot directory with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each query applies one operator to a whole table and replaces large outputs with digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from pennyloom.llm import bpe, warc
from pennyloom.llm.embeddings import embedding_classes
from pennyloom.llm.licences import scan_licences
from pennyloom.llm.packing import pack_by_retrieval
from pennyloom.llm.simhash import simhash_classes
from pennyloom.llm.substrings import deduplicate_substrings
from pennyloom.llm.suffix_tree import SuffixTree
from pennyloom.llm.toxicity import THRESHOLD, ToxicityModel
from pennyloom.session import configure
from pennyloom.sources.dataset import SNAPSHOT_TIME
from pennyloom.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# Minimum fraction of a notice that a passage must cover to be assigned the notice's label.
MIN_NOTICE_COVERAGE = 0.75


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read one table from a snapshot."""
    return configure(spark).read.parquet(f"{snapshot_dir}/{table_name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, the one of ``n_folds`` that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def training_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the 80% split of the labels used to train classifiers."""
    return read_table(spark, snapshot_dir, "labels").filter(~is_held_out(5))


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")


def licence_scan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the licences each document names (``base_labels``), names or quotes (``labels``), and name positions.

    ``score`` is 1 if the document names a licence, and otherwise its highest notice coverage.
    """
    name_starts = col("names.first_word")
    name_labels = col("names.label")
    notice_labels = F.filter(
        "notices", lambda notice: notice["coverage"] >= MIN_NOTICE_COVERAGE
    )["label"]
    return scan_licences(read_table(spark, snapshot_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min(name_starts).alias("first_word"),
        array_max(name_starts).alias("last_word"),
        _format_labels(name_labels).alias("base_labels"),
        _format_labels(concat(name_labels, notice_labels)).alias("labels"),
        greatest(
            (size("names") > 0).cast("double"), array_max("notices.coverage")
        ).alias("score"),
    )


def packed_sequences(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences of related documents, returning one row per piece."""
    pieces = pack_by_retrieval(
        read_table(spark, snapshot_dir, "documents"),
        bpe.Tokenizer.from_file(TOKENIZER_FILE),
    )
    return pieces.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def archived_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, snapshot_dir, "pages"), path, SNAPSHOT_TIME)
    headers = col("headers")
    is_response = col("record_type") == "response"
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    return warc.read_archives(spark, path).select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the ``held_out`` labels."""
    documents = read_table(spark, snapshot_dir, "documents")
    model = ToxicityModel.fit(documents, training_labels(spark, snapshot_dir))
    scores = documents.select(
        "doc_id", is_held_out(5).alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def near_duplicate_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster, linking at a Hamming distance of 4 or less."""
    clusters = simhash_classes(read_table(spark, snapshot_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(TOKENIZER_FILE)
    documents = read_table(spark, snapshot_dir, "documents")
    return bpe.round_trip(documents, tokenizer).select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    clusters = embedding_classes(read_table(spark, snapshot_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def repeated_passages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each document's words in 13-grams that occur in an earlier document, and hash the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = deduplicate_substrings(read_table(spark, snapshot_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained without the ``held_out`` documents."""
    documents = read_table(spark, snapshot_dir, "documents")
    held_out = is_held_out(10)
    model = SuffixTree.fit(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
