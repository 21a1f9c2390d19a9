"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF)."""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from moodtide.llm import arrays, crf
from moodtide.llm.frames import map_texts
from moodtide.llm.html_blocks import (
    MAIN_REGION,
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from moodtide.llm.page_layouts import generate_synthetic_pages
from moodtide.session import create_small_dataframe

BLOCK_SEPARATOR = "\n\n"
LAYOUT_PAGES = 800
LANDMARK_PAGES = 200
MAX_CHAINS = 4000
CHAIN_BLOCKS = 64

_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "tied": pa.list_(pa.bool_()),
        "labels": pa.list_(pa.bool_()),
    }
)


def build_training_pages(
    pages: DataFrame, max_pages: int = LANDMARK_PAGES
) -> DataFrame:
    """Build a training set of ``html`` and main ``text`` for an unlabelled crawl.

    Combines the built-in synthetic pages with a hash-based sample of up to ``max_pages`` rows of ``pages``.
    Sampled pages are kept only if their main text can be inferred from an ``article`` element.
    """

    def label_pages(chunk: pa.Array) -> tuple[pa.Array, list[str]]:
        def extract_article_text(html: str | None) -> str:
            blocks = [
                b for b in extract_leaf_blocks(html) if "article" in b.context.ancestors
            ]
            # A header inside the article may contain its headline, so the page cannot be labelled automatically.
            if any(
                block.context.regions == (MAIN_REGION, "header") for block in blocks
            ):
                return ""
            return BLOCK_SEPARATOR.join(
                block.text
                for block in blocks
                if block.context.regions == (MAIN_REGION,)
            )

        return chunk, list(map(extract_article_text, chunk.to_pylist()))

    hash_bucket = pmod(xxhash64("html"), lit(max(pages.count(), 1)))
    sampled_pages = (
        pages.select("html")
        .filter(hash_bucket < 2 * max_pages)
        .distinct()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    labelled_pages = map_texts(
        sampled_pages.toDF("text"), label_pages, "html string, text string"
    ).filter("text != ''")
    return create_small_dataframe(
        pages.sparkSession,
        generate_synthetic_pages(LAYOUT_PAGES),
        "html string, text string",
    ).union(labelled_pages)


def train_extractor(labelled_pages: DataFrame, max_chains: int = MAX_CHAINS) -> crf.Crf:
    """Train the CRF on pages with ``html`` and their main ``text``, where blank lines separate blocks.

    Executors split the pages into chains of up to 64 labelled blocks. A hash-based sample of at most ``max_chains``
    is collected to the driver for training. An extractor trained on empty input selects no blocks.
    """
    schema = "features array<array<string>>, tied array<boolean>, labels array<boolean>"
    chains = labelled_pages.select("html", "text").mapInArrow(_build_chains, schema)
    sampled_chains = (
        chains.orderBy(xxhash64(*chains.columns)).limit(max_chains).toArrow()
    )
    return crf.fit([crf.Chain(**row) for row in sampled_chains.to_pylist()])


def main_text(html: Column | str, extractor: crf.Crf) -> Column:
    """Return a column of the blocks classified as main text, joined by blank lines in page order."""

    def extract_page(page: str | None) -> str:
        blocks = extract_leaf_blocks(page)
        labels = extractor.decode(
            extract_block_features(blocks), _same_container_flags(blocks)
        )
        return BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract_page(page.as_py()) for page in pages], pa.string())

    return arrow_udf(extract_batch, "string")(make_valid_utf8(html))


def extract_main_text(pages: DataFrame, extractor: crf.Crf | None = None) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is empty if the page is null, empty or has no article. Malformed markup is parsed roughly as in a
    browser. If ``extractor`` is omitted, one is trained on the output of :func:`build_training_pages`.
    """
    text = main_text("html", extractor or train_extractor(build_training_pages(pages)))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _same_container_flags(blocks: list[Block]) -> list[bool]:
    """Flag blocks that share a container with the previous block and are therefore likely to share its label."""
    containers = [block.context.containers[0] for block in blocks]
    return [previous == current for previous, current in pairwise([None, *containers])]


def _build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        chains = []
        for page in chunk.to_pylist():
            blocks = extract_leaf_blocks(page["html"])
            target_texts = {
                " ".join(block.split())
                for block in (page["text"] or "").split(BLOCK_SEPARATOR)
            }
            page_chain = crf.Chain(
                extract_block_features(blocks),
                _same_container_flags(blocks),
                [block.text in target_texts for block in blocks],
            )
            for start in range(0, len(blocks), CHAIN_BLOCKS):
                chains.append(
                    {
                        name: values[start : start + CHAIN_BLOCKS]
                        for name, values in page_chain._asdict().items()
                    }
                )
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)
