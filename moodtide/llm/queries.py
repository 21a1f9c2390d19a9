"""Reports that run each corpus operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, expr, get, lit, sha2, size

from moodtide.llm import bpe
from moodtide.llm.decontamination import find_leaks
from moodtide.llm.embedding_dedup import embedding_components
from moodtide.llm.html_extraction import (
    extract_main_text,
    build_training_pages,
    main_text,
    train_extractor,
)
from moodtide.llm.jaccard import JaccardSettings, jaccard_components
from moodtide.llm.language import (
    declared_language,
    identify_languages,
    train_language_model,
)
from moodtide.llm.repeats import remove_repeats
from moodtide.llm.token_counts import count_tokens
from moodtide.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from moodtide.session import resolve_output_dir
from moodtide.sources.inputs import Inputs

TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
PASSAGE_WORDS = 51

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    settings = JaccardSettings(shingle_words=3, min_percent=90)
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"), settings)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents over the context length. Set ``cache`` to reuse counts across runs."""
    tokenizer_path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path,
        resolve_output_dir(spark, cache),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep the first in each cluster."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, ads, comments and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics for repeats of at least 400 bytes, with a digest of the remaining text.

    Repeated passages of over 50 words are also counted, whether or not they meet the byte threshold for removal.
    """
    n_words = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        n_words.alias("n_passage_words"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    Documents use their source as the host. Pages use their URL and the language declared in their markup.
    The documents' ``lang`` labels are only used to train the text model.
    """
    documents_df, pages_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    page_texts_df = pages_df.select(
        "page_id",
        main_text("html", train_extractor(build_training_pages(pages_df))).alias(
            "text"
        ),
        col("url").alias("address"),
        declared_language("html").alias("declared"),
    )
    doc_texts_df = documents_df.select("doc_id", "text", col("source").alias("address"))
    combined_df = doc_texts_df.unionByName(page_texts_df, allowMissingColumns=True)
    return identify_languages(
        combined_df,
        train_language_model(documents_df),
        ("doc_id", "page_id"),
        "address",
        "declared",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_file(BPE_RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to URL keywords when no rule matches."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the item with the highest coverage in each."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    top_leak = get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(top_leak["share"], lit(0.0)).alias("share"),
    )
