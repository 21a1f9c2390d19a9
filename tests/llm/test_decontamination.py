"""Test decontamination on injected benchmark items, and its latent space against a full SVD. Texts are synthetic."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import latent_space, pretokens, queries
from moodtide.llm.decontamination import (
    DecontaminationSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from moodtide.llm.latent_space import Passages, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import index_by_key, rows

SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [generate_text(1000 + n, 12 + n % 60) for n in range(400)] + [
    generate_text(7, 600)
]


def make_contaminated_text(seed, passage):
    return (
        f"{generate_text(seed, seed % 47)} {passage} {generate_text(-seed - 5000, 150)}"
    )


def collect_leaked_items(result):
    return to_multiset(
        [
            (row["doc_id"], sorted(leak["item_id"] for leak in row["leaks"]))
            for row in rows(result)
        ]
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 50_000], ids=["one_block", "several_blocks"]
)
def test_detects_copied_and_paraphrased_items_without_false_positives(
    spark, no_broadcasts, block_bytes
):
    cases = [
        (make_contaminated_text(n, BENCHMARK_ITEMS[n]), [n]) for n in range(0, 120)
    ]
    cases += [
        (
            make_contaminated_text(
                n,
                replace_random_words(
                    BENCHMARK_ITEMS[n], len(BENCHMARK_ITEMS[n].split()) // 4, n
                ),
            ),
            [n],
        )
        for n in range(120, 240)
    ]
    cases += [
        (
            make_contaminated_text(n, BENCHMARK_ITEMS[n].upper().replace(" ", " —\n“")),
            [n],
        )
        for n in range(240, 260)
    ]
    cases += [
        (make_contaminated_text(n, " ".join(BENCHMARK_ITEMS[n].split()[::-1])), [])
        for n in range(260, 300)
    ]
    cases += [
        (make_contaminated_text(n, " ".join(BENCHMARK_ITEMS[n].split()[:5])), [])
        for n in range(300, 360)
    ]
    cases += [
        (
            make_contaminated_text(
                n, " ".join(BENCHMARK_ITEMS[400].split()[n : n + 16])
            ),
            [400],
        )
        for n in range(0, 580, 29)
    ]
    cases += [
        (
            f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[3]} so {BENCHMARK_ITEMS[400]}",
            [3, 400],
        ),
        (BENCHMARK_ITEMS[0], [0]),
    ]
    cases += [(text, []) for text in EDGE_CASE_TEXTS]
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    benchmark = table(
        spark,
        [*enumerate(BENCHMARK_ITEMS), (500, None), (501, ""), (502, "ba ke")],
        SCHEMA,
    )
    result = find_leaks(
        docs, benchmark, DecontaminationSettings(block_bytes=block_bytes)
    )
    assert collect_leaked_items(result) == to_multiset(
        [(n, item_ids) for n, (_, item_ids) in enumerate(cases)]
    )


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = generate_text(1, 40)
    answer = "forty two"
    paraphrase = replace_random_words(question, 16, 1)
    docs = table(
        spark,
        enumerate(
            make_contaminated_text(9, text)
            for text in (f"{paraphrase}? Forty-two.", paraphrase, answer)
        ),
    )
    benchmark = table(spark, [(7, question, answer)], f"{SCHEMA}, solution string")
    result = find_leaks(docs, benchmark, DecontaminationSettings(answer="solution"))
    assert collect_leaked_items(result) == to_multiset([(0, [7]), (1, []), (2, [])])


def test_detects_frequent_word_leaks_among_rare_words(spark):
    frequent = [f"often{n}" for n in range(20)]
    half_rare = [
        word for n in range(16) for word in (frequent[n], f"half{n}")
    ] + frequent[16:]
    quote = frequent[::2] + frequent[1:6:2]
    long_item = [
        *(f"head{n}" for n in range(26)),
        *quote,
        *(f"tail{n}" for n in range(25)),
    ]
    cases = [
        (
            " ".join(
                f"{word} pad{n} gap{n} fill{n}" for n, word in enumerate(frequent[:14])
            ),
            [0],
        ),
        (" ".join(half_rare).replace("half", "other"), [0, 1]),
        (" ".join(quote), [2]),
        (" ".join(quote[:12]), []),
    ]
    cases = [
        (make_contaminated_text(n, text), item_ids)
        for text, item_ids in cases
        for n in range(20, 36)
    ]
    cases += [(" ".join(frequent[::-1]), [])] * 500
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    benchmark = table(
        spark, enumerate(map(" ".join, (frequent, half_rare, long_item))), SCHEMA
    )
    assert collect_leaked_items(find_leaks(docs, benchmark)) == to_multiset(
        [(n, item_ids) for n, (_, item_ids) in enumerate(cases)]
    )


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(3)

    def sample_words(n_words):
        return [f"w{int(300 ** rng.random())}" for _ in range(n_words)]

    def make_paraphrased_text(item, answer):
        keep_prob = rng.uniform(0.4, 1)
        gaps = rng.choice([[0], [0, 0, 1], [0, 2, 5]])
        words = [
            token
            for word in item
            if rng.random() < keep_prob
            for token in (word, *sample_words(rng.choice(gaps)))
        ]
        return (
            sample_words(rng.randrange(60))
            + words
            + rng.choice([answer, []])
            + sample_words(rng.randrange(60))
        )

    def contains_phrase(words, phrase):
        return f" {' '.join(phrase)} " in f" {' '.join(words)} "

    def find_matches(text, item, answer):
        margin = 32 + len(item) // 2
        last_passage_start = max(len(text) - 32, 0)
        last_query_start = max(len(item) - 32, 0)
        for start in {
            p - q
            for p in (*range(0, last_passage_start, 16), last_passage_start)
            for q in (*range(0, last_query_start, 32), last_query_start)
        }:
            window = text[
                max(start - margin, 0) : start + len(item) + len(answer) + margin
            ]
            n_common = lcs_length(item, window)
            has_answer = contains_phrase(window, answer)
            is_quoted = n_common >= 13 and any(
                contains_phrase(window, item[n : n + 13]) for n in range(len(item) - 12)
            )
            if is_quoted or (
                n_common >= 6 and n_common / len(item) >= (0.5 if has_answer else 0.7)
            ):
                yield n_common / len(item), has_answer

    items = [(sample_words(rng.randint(6, 90)), sample_words(n % 3)) for n in range(30)]
    texts = [make_paraphrased_text(*item) for item in items * 10]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, (item, answer) in enumerate(items)
        if (
            best_match := max(
                find_matches(text, item, answer or item[-4:]), default=None
            )
        )
    ]
    benchmark = table(
        spark,
        [(n, *map(" ".join, item)) for n, item in enumerate(items)],
        f"{SCHEMA}, solution string",
    )
    result = rows(
        find_leaks(
            table(spark, enumerate(map(" ".join, texts))),
            benchmark,
            DecontaminationSettings(answer="solution"),
        )
    )
    leaks = [
        (row["doc_id"], leak["item_id"], leak["share"], leak["has_answer"])
        for row in result
        for leak in row["leaks"]
    ]
    assert len(expected) > 100 and to_multiset(leaks) == to_multiset(expected)


def test_detects_short_items_and_items_without_spaces(spark):
    # The questions and surrounding texts are synthetic.
    items = [
        "一列火车每小时行驶八十公里，三小时后它离出发的车站有多远？",
        "太郎は毎朝何時に家を出なければならないのでしょうか、表を見て答えなさい。",
        "Who painted the northern lighthouse?",
        "Why not?",
    ]
    cases = [
        *((item, [n]) for n, item in enumerate(items)),
        (f"请看例题{items[0][:-1]}答案见下页", [0]),
        (items[0].replace("火车", "汽车").replace("它", ""), [0]),
        (f"例えば{items[1]}", [1]),
        ("なぜ税金を払わなければならないのでしょうか", []),
        (make_contaminated_text(30, items[2].upper()), [2]),
        (make_contaminated_text(30, "Who painted the old northern lighthouse?"), []),
        (make_contaminated_text(30, items[3]), []),
    ]
    long_item = "".join(map(chr, range(0x7000, 0x7064)))
    cases += [(long_item[30:56], [4]), (long_item[30:55], [])]
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result = find_leaks(docs, table(spark, enumerate([*items, long_item]), SCHEMA))
    assert collect_leaked_items(result) == to_multiset(
        [(n, item_ids) for n, (_, item_ids) in enumerate(cases)]
    )


def test_drop_contaminated_filters_rows_with_same_id_independently(spark):
    clean = [(1, generate_text(1, 80)), (1, generate_text(1, 80)), (None, None)]
    docs = table(
        spark,
        [
            *clean,
            (1, make_contaminated_text(1, BENCHMARK_ITEMS[9])),
            (None, BENCHMARK_ITEMS[9]),
            (None, BENCHMARK_ITEMS[9]),
        ],
    )
    benchmark = table(
        spark,
        [(9, BENCHMARK_ITEMS[9]), (9, BENCHMARK_ITEMS[9]), (None, BENCHMARK_ITEMS[9])],
        SCHEMA,
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        table(spark, clean)
    )


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            table(spark, []), table(spark, [(1, BENCHMARK_ITEMS[1])], SCHEMA)
        ).collect()
        == []
    )
    assert to_multiset(
        find_leaks(table(spark, [(1, BENCHMARK_ITEMS[1])]), table(spark, [], SCHEMA))
    ) == to_multiset([(1, [])])


def test_report_matches_trigram_overlap_reference(spark, data_dir, records_of):
    report = index_by_key(queries.benchmark_leaks(spark, data_dir), "doc_id")
    items = records_of("benchmark", "item_id", "text")
    classes = pretokens.character_classes()

    def extract_trigrams(text):
        words = Words.of(pa.array([text]), classes).hashes.tolist()
        return set(zip(words, words[1:], words[2:]))

    benchmark_trigrams = [extract_trigrams(text) for _, text in items]
    for doc_id, text in records_of("documents", "doc_id", "text"):
        doc_trigrams = extract_trigrams(text)
        assert report.pop(doc_id)["n_items"] == sum(
            len(item & doc_trigrams) > len(item) / 2 for item in benchmark_trigrams
        )
    assert not report


def test_randomised_svd_approximates_full_svd(spark):
    texts = [generate_text(n, 200) for n in range(60)]
    classes = pretokens.character_classes()
    corpus_passages, query_passages = (
        Passages.of(Words.of(pa.array(batch), classes))
        for batch in (texts, BENCHMARK_ITEMS[:30])
    )
    docs = table(spark, enumerate(texts))
    idf, n_passages = latent_space.compute_passage_idf(docs, classes)
    space = latent_space.fit_latent_space(
        docs, n_passages, query_passages, idf, classes, rank=16, n_passes=4
    )

    def to_dense_matrix(passages):
        matrix = np.zeros((len(passages.terms), len(space.basis)))
        np.add.at(
            matrix,
            (np.arange(len(matrix))[:, None], space.columns[passages.terms]),
            passages.weights(idf),
        )
        return matrix[:, 1:]

    stacked = np.vstack(
        [
            to_dense_matrix(query_passages),
            to_dense_matrix(corpus_passages)
            * (len(query_passages.terms) / n_passages) ** 0.5,
        ]
    )
    optimal_energy = (np.linalg.svd(stacked, compute_uv=False)[:16] ** 2).sum()
    assert n_passages == len(corpus_passages.terms)
    assert (
        0.97 * optimal_energy
        < ((stacked @ space.basis[1:]) ** 2).sum()
        <= optimal_energy * 1.0001
    )


@settings(max_examples=300)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_recursive_reference(left, right):
    @functools.cache
    def reference_lcs(i, j):
        if not i or not j:
            return 0
        return (
            reference_lcs(i - 1, j - 1) + 1
            if left[i - 1] == right[j - 1]
            else max(reference_lcs(i - 1, j), reference_lcs(i, j - 1))
        )

    assert lcs_length(left, right) == reference_lcs(len(left), len(right))
