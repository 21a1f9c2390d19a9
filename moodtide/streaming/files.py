"""Score comment files as they arrive."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions.times import STANDARD_FORMATS
from moodtide.models.scoring import Classifier, with_predictions
from moodtide.operators.crawl import Crawl
from moodtide.session import materialize
from moodtide.sources import comment_files
from moodtide.sources.tables import BatchId, Table
from moodtide.streaming.connect import build_foreach_batch_writer

OUTPUT_COLUMNS = (
    "file_name",
    "record_no",
    "article_id",
    "section_code",
    "comment_week",
    "pred_labels",
    "pred_probs",
)


def build_file_scoring_writer(
    files: DataFrame,
    articles: DataFrame,
    classifier: Classifier,
    output: str,
    threshold: float = COMMENT_THRESHOLD,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataStreamWriter:
    """Build a writer that scores valid files into ``scored_file_comments`` and sends the rest to ``rejected_files``.

    ``articles`` is the typed article table. The state store tracks the file names seen so
    far, so a redelivered file is processed only once.
    """
    scored = Table(files.sparkSession, f"{output}/scored_file_comments")
    quarantine = Table(files.sparkSession, f"{output}/rejected_files")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        validated = materialize(comment_files.validate_files(batch_df))
        quarantine.append(comment_files.rejected_files(validated), batch_id)
        crawl = Crawl.of(
            articles, comment_files.get_accepted_records(validated, time_formats)
        )
        joined = crawl.joined(
            "section_code", spread_by=struct("file_name", "record_no")
        )
        scored.append(
            with_predictions(joined, classifier, threshold).select(*OUTPUT_COLUMNS),
            batch_id,
        )

    new_files = files.mapInArrow(_drop_local_duplicates, files.schema).dropDuplicates(
        ["file_name"]
    )
    return build_foreach_batch_writer(
        new_files, f"{output}/progress/file_scoring", process_batch
    )


def _drop_local_duplicates(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, as streaming ``dropDuplicates`` would shuffle every copy of a file to one task."""
    for batch in stream:
        yield batch.take(pc.index_in(batch["file_name"].unique(), batch["file_name"]))
