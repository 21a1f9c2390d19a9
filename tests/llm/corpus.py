"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from moodtide.session import create_small_dataframe
from tests.support import rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "two  WORDS\n",
    "\u00a0",
    "é" * 300,
    "😀 한국어 \x00 текст",
    "a" * 40_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "digest",
    "node",
    "count",
    "hub",
    "group",
    "start",
    "end",
    "ids",
    "host",
    "path",
    "rule",
    "verdict",
    "n_links",
    "component_id",
    "n_tokens",
    "n_bytes",
    "secrets",
    "content",
    "tail",
    "gaps",
    "language",
    "kept",
    "leaks",
)


def generate_text(
    seed,
    n_words,
    syllables=(
        "ba",
        "ke",
        "mi",
        "no",
        "pu",
        "ra",
        "se",
        "ti",
        "vo",
        "lu",
        "dor",
        "gan",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_records_with_duplicates(texts):
    """Return rows with sequential ids plus three copies of the last: exact, with the first text, and with a null id."""
    records = list(enumerate(texts, start=1))
    return (
        [*records, records[-1], (records[-1][0], texts[0]), (None, texts[-1])]
        if records
        else []
    )


def table(spark, records, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = create_small_dataframe(spark, records, schema).coalesce(3)
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def to_multiset(result):
    """Return a ``Counter`` of the result's rows, with rows and nested collections converted to tuples."""

    def to_hashable(value):
        values = value.values() if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, values))
            if isinstance(value, (dict, list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, result if isinstance(result, list) else rows(result))
    )


def connected_components(ids, edges):
    """Return ``(smallest id in the component, degree)`` for each node. ``edges`` are pairs of indices into ``ids``."""
    neighbours = [set() for _ in ids]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited = frontier = {start}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited = visited | frontier
            component_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]
