"""Preprocessing pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves its input columns, including any extra ones.
Texts are never truncated, each row is evaluated on its own text even if ids are null or duplicated, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from moodtide.llm import bpe
from moodtide.llm.decontamination import drop_contaminated
from moodtide.llm.frames import materialize
from moodtide.llm.jaccard import drop_near_duplicates
from moodtide.llm.language import filter_by_language, train_language_model
from moodtide.llm.queries import BPE_RANKS_FILE, read_corpus_table, tokenizer_file
from moodtide.llm.secrets import redact_secrets


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a language in the labelled documents.

    Null and empty texts are dropped. ``source`` and ``lang`` may be null. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(
        docs, train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 80% on five-word shingles).

    Duplicate rows are reduced to one. Null, empty and blank texts are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values, and recompute ``n_chars``.

    No rows are dropped. A null text stays null and keeps its original ``n_chars``.
    """
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE token ``ids`` and ``n_tokens`` for each row. A null text yields no ids."""
    encoded_df = bpe.encode(docs, bpe.read_ranks(tokenizer_file(BPE_RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("secret_scan", without_secrets),
    ("bpe_encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
