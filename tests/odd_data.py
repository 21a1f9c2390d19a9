"""Small input tables covering edge cases. All articles, comments and malformed files are synthetic.

The data is skewed: one article has a third of the comments. Disgust spikes in one week of section 100,
and one week has low comment volume.
"""

import csv
import datetime
import io
import random

from moodtide import emotions

FIRST_WEEK = datetime.date(2023, 11, 27)
N_WEEKS = 12
DISGUST_SPIKE_WEEK = FIRST_WEEK + datetime.timedelta(weeks=5)
LOW_VOLUME_WEEK = FIRST_WEEK + datetime.timedelta(weeks=8)
VIRAL_ARTICLE = "001/0"

# One indicator token per emotion, plus neutral filler tokens.
EMOTION_TOKENS = (
    "화난다",
    "기대돼",
    "기쁘다",
    "믿는다",
    "무섭다",
    "WOW",
    "슬프다",
    "역겹다",
)
FILLER_TOKENS = (
    "정말",
    "오늘",
    "오늘은",
    "그",
    "정부가",
    "정부는",
    "정부",
    "wow",
    "2024년",
    "ㅋㅋ",
    "😀",
    "漢字",
)
TOPICS = [first + second for first in "정경사국선예" for second in "치제회방거산"]

LONG_TEXT = "그 " * 63 + "화난다 역겹다 " + "정말 " * 2000
EDGE_CASE_TEXTS = (
    " ",
    " NA",
    "none",
    "0",
    '"역겹다", 정말\\',
    "첫줄\n둘째줄\r\n역겹다\r끝",
    "\t역겹다\u3000화난다\u00a0\u200b",
    "\u1112\u1161\u11ab\u1100\u1173\u11af",
    "<bias>",
    "가힣\ud7a4역겹다\uabff",
    "\ufeff역겹다",
    "#역겹다",
    LONG_TEXT,
)
INVALID_TIMESTAMPS = (
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-1-1 10:00:00",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00",
    "2024-01-01",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00.5",
    "2024.01.01. 10:00",
    "0000-01-01 00:00:00",
    "어제",
)
VALID_TIMESTAMP = "2024-01-02 03:04:05"

_random = random.Random(7)


def url(article_id):
    return f"https://news.example/article/{article_id}?sid=1"


def _make_text(emotion_ids):
    tokens = [EMOTION_TOKENS[i] for i in emotion_ids] + _random.choices(
        FILLER_TOKENS, k=_random.randint(1, 4)
    )
    return _random.choice((" ", ", ", "! ")).join(_random.sample(tokens, len(tokens)))


def _add_row_ids(records):
    return [(3 * index + 1, *record) for index, record in enumerate(records)]


def _make_articles():
    regular_rows = [
        (
            url(f"001/{n}"),
            "[속보] " + " ".join(_random.choices(TOPICS, k=5)),
            VALID_TIMESTAMP,
            "101" if n % 2 else "100",
        )
        for n in range(20)
    ]
    edge_case_rows = [
        (url("001/1"), "다시 수집한 제목", VALID_TIMESTAMP, "100"),
        (url("001/1"), "다시 수집한 제목", INVALID_TIMESTAMPS[0], "102"),
        (url("bad-time"), "시간 오류", INVALID_TIMESTAMPS[1], "100"),
        (url("bad-time"), "시간 정상", VALID_TIMESTAMP, "100"),
        (url("late"), "NA", VALID_TIMESTAMP, "101"),
        (url("late"), ' 정치, "정치"\n정치 ', VALID_TIMESTAMP, "100"),
        (url("wordless"), "ABC 3개 뉴스", VALID_TIMESTAMP, " 100"),
        (url(""), "빈 번호", VALID_TIMESTAMP, "100"),
        (url(""), "빈 번호 다시", VALID_TIMESTAMP, "100"),
        ("https://news.example/article/7/article/8", "두 번호", VALID_TIMESTAMP, "105"),
        ("https://news.example/Article/9", "번호 없음", VALID_TIMESTAMP, "100"),
        ("https://news.example/news/5", "번호 없음 다시", VALID_TIMESTAMP, "100"),
        (None, None, None, None),
        (url("blank"), "", VALID_TIMESTAMP, "null"),
    ]
    return _add_row_ids(regular_rows + edge_case_rows)


def _make_comments():
    regular_rows = []
    for week in (FIRST_WEEK + datetime.timedelta(weeks=n) for n in range(N_WEEKS)):
        for _ in range(12 if week == LOW_VOLUME_WEEK else 220):
            article_id = (
                VIRAL_ARTICLE
                if _random.random() < 0.3
                else f"001/{_random.randrange(20)}"
            )
            emotion_ids = _random.sample(
                emotions.IDS, _random.choice((0, 1, 1, 1, 2, 3, 7))
            )
            if week == DISGUST_SPIKE_WEEK and article_id == VIRAL_ARTICLE:
                emotion_ids = [7]
            day = week + datetime.timedelta(days=_random.randrange(7))
            timestamp = f"{day} {_random.choice(('00:00:00', '12:30:00', '23:59:59'))}"
            regular_rows.append(
                (
                    article_id,
                    _make_text(emotion_ids),
                    timestamp,
                    str(_random.randrange(99)),
                    "0",
                    "103",
                )
            )
    valid_row = (VIRAL_ARTICLE, "역겹다", VALID_TIMESTAMP, "1", "2", "100")

    def make_variants(field_index, values):
        return [
            (*valid_row[:field_index], value, *valid_row[field_index + 1 :])
            for value in values
        ]

    edge_case_rows = [
        *[valid_row] * 3,
        *(
            record
            for field_index in range(len(valid_row))
            for record in make_variants(field_index, (None, "", "N/A"))
        ),
        *make_variants(
            0, ("bad-time", "late", "blank", "7", "unknown", VIRAL_ARTICLE + " ")
        ),
        *make_variants(1, EDGE_CASE_TEXTS),
        *make_variants(
            2,
            (
                *INVALID_TIMESTAMPS,
                "2024-02-29 00:00:00",
                "1969-12-31 23:59:59",
                "1500-03-01 00:00:00",
            ),
        ),
        *make_variants(
            3,
            (
                "1,204",
                "12.0",
                "1e3",
                "-",
                "１２",
                "1\n",
                "\t1",
                "9" * 19,
                " +007 ",
                "-5",
                "9" * 18,
            ),
        ),
        *make_variants(4, ("x", "4294967296")),
        ("wordless", "ㅋㅋ", "2024-06-30 23:59:59", "0", "0", "100"),
        ("unknown", None, "어제", "x", "0", None),
        (None,) * len(valid_row),
    ]
    return _add_row_ids(
        _random.sample(
            regular_rows + edge_case_rows, len(regular_rows + edge_case_rows)
        )
    )


def _make_labelled_texts():
    regular_rows = []
    for split in ["train"] * 240 + ["validation", "test"] * 40:
        emotion_ids = _random.sample(emotions.IDS, _random.randint(1, 3))
        text_emotion_ids = [i for i in emotion_ids if _random.random() < 0.9]
        fine_labels = [
            _random.choice(emotions.FINE_LABELS[emotions.NAMES[i]])
            for i in emotion_ids * 2
        ]
        regular_rows.append(
            (
                split,
                _make_text(text_emotion_ids),
                fine_labels[: _random.randint(len(emotion_ids), len(fine_labels))],
            )
        )
    edge_case_rows = [
        *(("train", text, [9, 0]) for text in (None, "", *EDGE_CASE_TEXTS)),
        *(
            ("train", "정말", fine_labels)
            for fine_labels in (None, [], [None], [24], [31, 38], [-1, 44, 2**31 - 1])
        ),
        ("validation", None, [43, None, 5, 5, 24]),
        ("validation", "역겹다 " * 64, [8]),
        ("test", LONG_TEXT, list(range(44))),
        ("test", None, [21]),
    ]
    return [
        (f"t{n}", *record) for n, record in enumerate(regular_rows + edge_case_rows)
    ]


def _make_model(emotion_weight, filler_tokens):
    signal_rows = [
        (token, *(emotion_weight * (i == emotion_id) for i in emotions.IDS))
        for emotion_id, token in enumerate(EMOTION_TOKENS)
    ]
    noise_rows = [
        (token, *(_random.uniform(-0.6, 0.6) for _ in emotions.IDS))
        for token in filler_tokens
    ]
    return [("<bias>", *[-2.0] * emotions.COUNT), *signal_rows, *noise_rows]


def csv_text(header, records, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def _make_comment_files(comments):
    header = (
        "article_id",
        "content",
        "comment_date",
        "recommend_count",
        "unrecommend_count",
        "section_code",
    )
    header_line = ",".join(header) + "\n"
    records = [comment[1:] for comment in comments]
    loadable_records = [
        record
        for record in records
        if record[3] in ("1", " +007 ", None, "N/A") and record[4] != "x"
    ]
    bodies = {
        "plain.csv": csv_text(header, loadable_records),
        "quoted.csv": csv_text(header, loadable_records, quoting=csv.QUOTE_ALL),
        "reordered.csv": "\ufeff"
        + csv_text(header[::-1], [record[::-1] for record in loadable_records], "\r\n"),
        "sectionless.csv": csv_text(
            header[:5], [record[:5] for record in loadable_records]
        ),
        "extra.csv": csv_text(
            (*header, "user"),
            [(*loadable_records[0], "kim"), (*loadable_records[0], "NULL")],
        ),
        "gaps.csv": f'\n{header_line}\n001/2,"역겹다\n\n정말",{VALID_TIMESTAMP},1,1,100\r\n\r\n001/2,잘림\n""\n \n001/3,끝,{VALID_TIMESTAMP},1,1,100',
        "forgiven.csv": f"{header_line}001/2,,{VALID_TIMESTAMP},many,1,100\n",
        "header.csv": header_line,
        "counts.csv": csv_text(header, records),
        "spaced.csv": csv_text([" " + name for name in header], loadable_records),
        "error.csv": "<html><body>503 Service Unavailable</body></html>",
        "mark.csv": "\ufeff",
        "empty.csv": "",
        "null.csv": None,
    }
    return [
        *bodies.items(),
        *((name, bodies[name]) for name in ("plain.csv", "counts.csv", "null.csv")),
    ]


ARTICLES = _make_articles()
COMMENTS = _make_comments()
COMMENT_FILES = _make_comment_files(COMMENTS)
LABELLED_TEXTS = _make_labelled_texts()
MODEL = _make_model(4.1, ("정말", "오늘", "wow", "2024년"))
REQUESTS = list(
    enumerate(
        (
            None,
            "",
            "\u3000\u0085\n",
            "\x1c역겹다\x1f",
            " 화난다  역겹다\n",
            *EDGE_CASE_TEXTS,
        )
    )
)

TABLES = {
    "news_articles": ARTICLES,
    "news_comments": COMMENTS,
    "comment_files": COMMENT_FILES,
    "labelled_texts": LABELLED_TEXTS,
    "text_requests": REQUESTS + REQUESTS[:6],
    "source_labels": [(label, f"label {label}") for label in range(44)],
    "emotion_model": MODEL,
    "model_checkpoints": [
        (epoch, *row)
        for epoch, emotion_weight, filler_tokens in (
            (1, 1.9, ["정말"]),
            (2, 5.0, []),
            (4, 3.5, ["그", "정부"]),
        )
        for row in _make_model(emotion_weight, filler_tokens)
    ],
}

# Empty data tables; only the models and label names are populated.
EMPTY_TABLES = TABLES | dict.fromkeys(
    (
        "news_articles",
        "news_comments",
        "comment_files",
        "labelled_texts",
        "text_requests",
    ),
    (),
)

# One article and one week of comments, all with non-standard timestamp formats.
LOCAL_TIME_ARTICLES = [(1, url("a"), "선거", "2024.01.02. 오후 3:04", "100")]
LOCAL_TIME_COMMENTS = [
    (n, "a", "역겹다", "2024-01-07T23:30:00+0900", "0", "0", "100") for n in range(50)
]
