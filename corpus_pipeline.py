"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, substring deduplication and packing.

Each stage takes a Spark session, the previous stage's output and the snapshot directory. All stages except the last
preserve their input columns, including any extra ones. Every stage returns an empty result for empty input.

Run with ``spark-submit corpus_pipeline.py SNAPSHOT OUTPUT``. Rerun the same command to resume an interrupted run.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pennyloom.llm.bpe import Tokenizer
from pennyloom.llm.packing import pack_by_retrieval
from pennyloom.llm.queries import TOKENIZER_FILE, read_table, training_labels
from pennyloom.llm.simhash import drop_near_duplicates
from pennyloom.llm.substrings import with_deduplicated_text
from pennyloom.llm.toxicity import ToxicityModel, drop_toxic
from pennyloom.session import build_session
from pennyloom.sources.files import Folder
from pennyloom.sources.scratch import new_scratch_path, temporary_results


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the snapshot's labelled data. Null and empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest ``doc_id`` per SimHash cluster.

    Texts with no words form a single cluster. Rows with a null ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    deduped = with_deduplicated_text(docs, window=13)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into segments of 1024-token sequences. Null or empty text yields only an end token."""
    segments = pack_by_retrieval(
        docs, Tokenizer.from_file(TOKENIZER_FILE), sequence_length=1024
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run the stages not yet completed in ``output`` and return every stage's Parquet path, keyed by stage name.

    Each stage writes to a new directory and then commits it with a ``<stage>.done`` marker, so partial output is never
    read. Temporary files are deleted when the stage ends. An output directory is tied to one snapshot; reusing it for
    another raises ``ValueError``.
    """
    output_folder = Folder(spark, output)
    snapshot_uri = Folder(spark, sf_dir).uri()
    if not output_folder.has("snapshot"):
        output_folder.publish_text("snapshot", snapshot_uri)
    if (recorded_uri := output_folder.read_text("snapshot")) != snapshot_uri:
        raise ValueError(f"{output} holds the results for {recorded_uri}")

    docs = read_table(spark, sf_dir, "documents")
    stage_paths = {}
    for name, stage in STAGES:
        if not output_folder.has(marker := f"{name}.done"):
            attempt_dir = f"{name}-{uuid4().hex}"
            with temporary_results(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            output_folder.publish_text(marker, attempt_dir)
        stage_paths[name] = f"{output}/{output_folder.read_text(marker)}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the snapshot's documents, materializing each stage in the shared scratch directory."""
    *_, sequences_path = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(sequences_path)


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "snapshot", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a folder that all executors share, for the result of each stage"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    for name, path in run_stages(spark, args.snapshot, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
