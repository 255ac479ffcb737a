"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.llm.corpus import Corpus, tokenizer_file
from releasewake.llm.language_id import fit_language_model, filter_identified_languages
from releasewake.llm.near_duplicates import drop_near_duplicates
from releasewake.llm.packing import (
    TOKENIZER,
    bucket_pieces,
    tokenize_and_split,
    write_buckets,
)
from releasewake.llm.quality_rules import filter_by_quality
from releasewake.llm.secrets import redact_secrets
from releasewake.session import build_session
from releasewake.sources.scratch import checkpoint_and_clean_up


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or not in one of the corpus's declared languages.

    Rows with a null or incorrect ``lang`` are kept unchanged if the text is in a known language.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short or repetitive, or fail the weighted quality rules."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and set ``n_chars`` to the redacted text length. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences with their token ``ids``, treating null text as empty."""
    pieces = tokenize_and_split(docs, tokenizer_file(TOKENIZER))
    return bucket_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = Corpus(spark, sf_dir).documents
    prev_checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        if prev_checkpoint:
            prev_checkpoint.discard()
        docs = checkpoint.rows
        prev_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, by length"
    )
    arguments = parser.parse_args()
    write_buckets(
        run(build_session("corpus-pipeline"), arguments.data), arguments.output
    )


if __name__ == "__main__":
    main()
