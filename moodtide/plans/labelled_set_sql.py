"""DuckDB SQL queries that profile the labelled dataset."""

from moodtide import emotions

EMOTION_NAMES = str(list(emotions.NAMES))


def label_to_emotion_sql(label: str) -> str:
    cases = (
        f"WHEN {label} IN {emotions.FINE_LABELS[name]} THEN {i}"
        for i, name in enumerate(emotions.NAMES)
    )
    return f"CASE {' '.join(cases)} END"


def tokens(column: str) -> str:
    return f"regexp_extract_all(coalesce({column}, ''), '[가-힣A-Za-z0-9]+')"


def histogram_sql(values_sql: str, n_bins: int) -> str:
    """Build an equal-width histogram query over the integer column ``n``, grouped by ``label_set``.

    Values and bounds are doubled so that half-integer bounds stay exact in integer arithmetic.
    """
    return f"""
    WITH ranges AS (
        SELECT label_set, avg(n) AS mean, 2 * min(n) - (min(n) = max(n))::INT AS lo,
               2 * max(n) + (min(n) = max(n))::INT AS hi, unnest(range(1, {n_bins} + 1))::INT AS bin_no
        FROM ({values_sql}) GROUP BY label_set
    )
    SELECT label_set, bin_no, (lo + (bin_no - 1) * (hi - lo) / {n_bins}) / 2 AS bin_start,
           (lo + bin_no * (hi - lo) / {n_bins}) / 2 AS bin_end,
           (SELECT count(*) FROM ({values_sql}) v
            WHERE v.label_set = ranges.label_set AND (2 * n - lo) * {n_bins} >= (bin_no - 1) * (hi - lo)
              AND ((2 * n - lo) * {n_bins} < bin_no * (hi - lo) OR bin_no = {n_bins})) AS n_texts,
           mean
    FROM ranges
    """


TEXTS_WITH_STATS = f"""
SELECT *, length(coalesce(text, '')) AS n_chars,
       coalesce(list_filter(labels, lambda l: l IS NOT NULL), []) AS ticks,
       coalesce(list_sort(list_distinct(list_transform(labels, lambda l: {label_to_emotion_sql("l")}))), []) AS emotion_ids
FROM labelled_texts
"""

LABELLED_SET_REMAP = f"""
SELECT text_id, split, text, labels AS original_labels, emotion_ids
FROM ({TEXTS_WITH_STATS}) WHERE len(emotion_ids) > 0
"""

LABELLED_SET_PROFILE = f"""
SELECT coalesce(split, 'all') AS split, count(*) AS n_texts,
       avg(n_chars) AS mean_length, median(n_chars) AS median_length,
       min(n_chars)::INT AS min_length, max(n_chars)::INT AS max_length,
       avg(len(ticks)) AS mean_labels, median(len(ticks)) AS median_labels,
       min(len(ticks))::INT AS min_labels, max(len(ticks))::INT AS max_labels,
       coalesce(sum(len(ticks)), 0)::BIGINT AS label_instances,
       coalesce(len(list_distinct(flatten(list(ticks)))), 0) AS distinct_labels,
       min(list_min(ticks)) AS lowest_label, max(list_max(ticks)) AS highest_label
FROM ({TEXTS_WITH_STATS}) t GROUP BY ROLLUP (t.split)
"""

TRAINING_EXAMPLE_ENCODING = f"""
SELECT text_id, split, {tokens("text")}[1:64] AS tokens, len({tokens("text")}) > 64 AS is_truncated,
       list_transform(range(8), lambda i: list_contains(emotion_ids, i)::DOUBLE) AS target
FROM ({LABELLED_SET_REMAP})
"""

LABEL_INSTANCES = f"""
SELECT label_id, count(*) AS n_instances
FROM (SELECT unnest(ticks) AS label_id FROM ({TEXTS_WITH_STATS})) GROUP BY label_id
"""

LABEL_FREQUENCY = f"""
SELECT label_id::INT AS label_id, label_name, n_instances,
       100.0 * n_instances / sum(n_instances) OVER () AS share_pct,
       (row_number() OVER (ORDER BY n_instances DESC, label_id))::INT AS label_rank
FROM ({LABEL_INSTANCES}) LEFT JOIN source_labels USING (label_id)
"""

LABEL_MAP_COVERAGE = f"""
WITH known AS (
    SELECT label_id::INT AS id, n_instances,
           coalesce({EMOTION_NAMES}[1 + {label_to_emotion_sql("label_id")}], if(label_id = 24, 'excluded', 'unmapped'))
               AS target
    FROM ({LABEL_INSTANCES}) FULL JOIN source_labels USING (label_id)
)
SELECT target, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS label_ids,
       count(id)::INT AS n_labels, coalesce(sum(n_instances), 0)::BIGINT AS n_instances
FROM (SELECT unnest({EMOTION_NAMES} || ['excluded', 'unmapped']) AS target) LEFT JOIN known USING (target)
GROUP BY target
"""

LABEL_NAMES_DECODING = f"""
WITH named AS (
    SELECT text_id, list(label_name ORDER BY place) AS names
    FROM (SELECT text_id, unnest(labels) AS label_id, generate_subscripts(labels, 1) AS place FROM labelled_texts)
    JOIN source_labels USING (label_id) GROUP BY text_id
)
SELECT text_id, split, substring(text, 1, 50) AS text_start, coalesce(names, []) AS label_names,
       list_transform(emotion_ids, lambda i: {EMOTION_NAMES}[i + 1]) AS emotion_names
FROM ({TEXTS_WITH_STATS}) LEFT JOIN named USING (text_id)
"""

TEXT_LENGTHS = f"SELECT 'all' AS label_set, n_chars AS n FROM ({TEXTS_WITH_STATS})"

TEXT_LENGTH_HISTOGRAM = f"""
SELECT bin_no, bin_start, bin_end, n_texts, mean AS mean_length FROM ({histogram_sql(TEXT_LENGTHS, 50)})
"""

LABELS_PER_TEXT = f"""
SELECT 'original' AS label_set, len(ticks) AS n FROM ({TEXTS_WITH_STATS})
UNION ALL
SELECT 'remapped', len(emotion_ids) FROM ({LABELLED_SET_REMAP})
"""

LABELS_PER_TEXT_DISTRIBUTION = f"""
WITH texts AS ({LABELS_PER_TEXT})
SELECT label_set, n::INT AS n_labels, count(texts.n) AS n_texts
FROM (SELECT label_set, unnest(range(least(min(n), 1), max(n) + 1)) AS n FROM texts GROUP BY label_set)
LEFT JOIN texts USING (label_set, n) GROUP BY label_set, n
"""

LABEL_COUNT_HISTOGRAMS = (
    f"SELECT * EXCLUDE (mean) FROM ({histogram_sql(LABELS_PER_TEXT, 20)})"
)

REMAP_REDUCTION = f"""
SELECT coalesce(split, 'all') AS split, count(*) AS n_original, count(n) AS n_remapped,
       coalesce(100.0 * (count(*) - count(n)) / nullif(count(*), 0), 0) AS reduction_pct,
       coalesce(sum(n), 0)::BIGINT AS emotion_instances, avg(n) AS mean_emotions,
       min(n)::INT AS min_emotions, max(n)::INT AS max_emotions
FROM (SELECT split, nullif(len(emotion_ids), 0) AS n FROM ({TEXTS_WITH_STATS})) t GROUP BY ROLLUP (t.split)
"""

EMOTION_DISTRIBUTION = f"""
WITH instances AS (SELECT unnest(emotion_ids) AS emotion_id FROM ({LABELLED_SET_REMAP})),
counted AS (
    SELECT emotion_id, {EMOTION_NAMES}[emotion_id + 1] AS emotion, count(instances.emotion_id) AS n_texts
    FROM (SELECT unnest(range(8))::INT AS emotion_id) LEFT JOIN instances USING (emotion_id)
    GROUP BY emotion_id
)
SELECT *, coalesce(100.0 * n_texts / nullif(sum(n_texts) OVER (), 0), 0) AS share_pct FROM counted
"""

TOP_EMOTION_COMBINATIONS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, emotion_ids))::INT AS combination_rank, emotion_ids,
       array_to_string(list_transform(emotion_ids, lambda i: {EMOTION_NAMES}[i + 1]), ', ') AS emotions,
       count(*) AS n_texts, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({LABELLED_SET_REMAP}) GROUP BY emotion_ids QUALIFY combination_rank <= 10
"""
