"""Readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodtide.sources import files, schemas
from moodtide.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """A data directory with one ``<table>.parquet`` file or directory per input. Tables are read on demand."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes when any of the given tables changes."""
        return " ".join(
            files.fingerprint(self.spark, self.path(table)) for table in tables
        )

    def crawl_fingerprint(self) -> str:
        return self.fingerprint("news_articles", "news_comments")

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    def news_articles(self) -> DataFrame:
        """Read the raw crawled articles, with string fields and row IDs in file order."""
        return self._read("news_articles", schemas.NEWS_ARTICLES)

    def news_comments(self) -> DataFrame:
        """Read the raw crawled comments, with string fields and row IDs in arrival order."""
        return self._read("news_comments", schemas.NEWS_COMMENTS)

    def comment_files(self) -> DataFrame:
        """Read the unparsed incoming comment CSV files, one row per file."""
        return self._read("comment_files", schemas.COMMENT_FILES)

    def labelled_texts(self) -> DataFrame:
        """Read the train, validation and test texts with their annotators' fine-grained labels."""
        return self._read("labelled_texts", schemas.LABELLED_TEXTS)

    def text_requests(self) -> DataFrame:
        """Read the texts submitted by users for classification."""
        return self._read("text_requests", schemas.TEXT_REQUESTS)

    def source_labels(self) -> DataFrame:
        """Read the lookup table of fine-grained label names."""
        return self._read("source_labels", schemas.SOURCE_LABELS)

    def emotion_model(self) -> DataFrame:
        """Read the token weights of the current classifier."""
        return self._read("emotion_model", schemas.EMOTION_MODEL)

    def model_checkpoints(self) -> DataFrame:
        """Read the token weights saved after each epoch of a training run."""
        return self._read("model_checkpoints", schemas.MODEL_CHECKPOINTS)

    def latest_checkpoint(self) -> DataFrame:
        return filter_latest_epoch(self.model_checkpoints())


def filter_latest_epoch(checkpoints: DataFrame) -> DataFrame:
    """Return the rows with the highest ``epoch``."""
    return checkpoints.filter(col("epoch") == checkpoints.agg(F.max("epoch")).scalar())
