"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import datetime
import io
import math
import random
import re
from collections import Counter

import numpy as np

from moodtide.emotions import KOREAN_NAMES
from moodtide.functions.cleaning import MISSING_TEXTS
from moodtide.sources.schemas import REQUIRED_COMMENT_FIELDS, VOTE_FIELDS


def tokens(text, limit=64):
    return re.findall("[가-힣A-Za-z0-9]+", text or "")[:limit]


def logits(model, text, limit=64):
    counts = Counter([*tokens(text, limit), "<bias>"])
    return sum(
        (counts[row[0]] * np.array(row[1:]) for row in model if row[0] in counts),
        np.zeros(8),
    )


def probabilities(model, text, limit=64):
    return (1 / (1 + np.exp(-logits(model, text, limit)))).tolist()


def parse_time(text):
    try:
        timestamp = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None


def parse_file(name, body):
    """Return a comment file's validation report row and its accepted records."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO((body or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    header = lines[0] if lines else []
    records = lines[1:]
    report = dict.fromkeys(
        (
            "file_name",
            "status",
            "has_section",
            "n_records",
            "n_incomplete",
            "n_bad_counts",
        )
    )
    report |= {"file_name": name, "status": "bad_header"}
    if not set(REQUIRED_COMMENT_FIELDS) <= set(header):
        return report, []
    complete = {
        record_no: dict(zip(header, record))
        for record_no, record in enumerate(records, start=1)
        if len(record) == len(header) and not set(record) & set(MISSING_TEXTS)
    }
    n_bad = sum(
        not all(
            re.fullmatch(r"[-+]?[0-9]{1,18}", record[field].strip(" "))
            for field in VOTE_FIELDS
        )
        for record in complete.values()
    )
    report |= {
        "status": "bad_count" if n_bad else "ok",
        "has_section": "section_code" in header,
        "n_records": len(records),
        "n_incomplete": len(records) - len(complete),
        "n_bad_counts": n_bad,
    }
    return report, (
        []
        if n_bad
        else [
            _parse_record(name, record_no, record)
            for record_no, record in complete.items()
        ]
    )


def _parse_record(name, record_no, record):
    fields = {
        "file_name": name,
        "record_no": record_no,
        "article_id": record["article_id"],
        "content": record["content"],
    }
    votes = {field: int(record[field]) for field in VOTE_FIELDS}
    return fields | {"comment_date": parse_time(record["comment_date"])} | votes


def score_files(files, articles, model):
    """Yield the scored comments from ``files``. ``articles`` maps article ids to typed article records."""
    for name, body in dict(files).items():
        for record in parse_file(name, body)[1]:
            article = articles.get(record["article_id"])
            timestamp = record["comment_date"]
            if timestamp and article and article["pub_datetime"]:
                probs = probabilities(model, record["content"])
                yield {
                    key: record[key] for key in ("file_name", "record_no", "article_id")
                } | {
                    "section_code": article["section_code"],
                    "comment_week": timestamp.date()
                    - datetime.timedelta(days=timestamp.weekday()),
                    "pred_labels": [
                        label for label, p in zip(KOREAN_NAMES, probs) if p >= 0.8
                    ]
                    or ["other"],
                    "pred_probs": probs,
                }


def isolation_forest_scores(points, n_trees=600, sample_size=256):
    """Compute Isolation Forest anomaly scores from ``n_trees`` recursively built trees."""
    rng = random.Random(1)
    points = np.array(points, dtype=float)
    n_samples = min(sample_size, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(n):
        return (
            max(n - 1, 0)
            if n <= 2
            else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def split_node(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(n_samples) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(list(splittable_features))
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], threshold)],
                indices[op(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            points[rng.sample(range(len(points)), n_samples)], np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(n_samples))


class ReferenceLogisticRegression:
    """L2-regularised logistic regression on dense token counts. The last weight is the unregularised bias."""

    def __init__(self, examples):
        self.tokens = [
            *sorted({token for example in examples for token in example["tokens"]}),
            "<bias>",
        ]
        documents = [[*example["tokens"], "<bias>"] for example in examples]
        self.counts = np.array(
            [[doc.count(token) for token in self.tokens] for doc in documents],
            dtype=float,
        )
        self.targets = np.array([example["target"] for example in examples])

    def objective(self, weights, emotion_id, weight_decay):
        margins = self.counts @ weights
        loss = np.mean(np.logaddexp(0, margins) - self.targets[:, emotion_id] * margins)
        return loss + weight_decay / 2 * weights[:-1] @ weights[:-1]

    def lowest_objective(self, emotion_id, weight_decay):
        return self.objective(
            self.minimum(emotion_id, weight_decay), emotion_id, weight_decay
        )

    def minimum(self, emotion_id, weight_decay):
        """Return the weights that minimise the objective, using Newton's method."""
        weights = np.zeros(len(self.tokens))
        penalty = np.diag([weight_decay] * (len(weights) - 1) + [0])
        for _ in range(40):
            probs = 1 / (1 + np.exp(-self.counts @ weights))
            gradient = (
                self.counts.T @ (probs - self.targets[:, emotion_id]) / len(probs)
                + penalty @ weights
            )
            hessian = (
                self.counts.T * (probs * (1 - probs)) @ self.counts / len(probs)
                + penalty
            )
            weights -= np.linalg.solve(hessian, gradient)
        return weights
