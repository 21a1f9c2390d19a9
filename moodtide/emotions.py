"""The eight basic emotions and their mapping from the annotators' fine-grained labels."""

from collections.abc import Iterable

# English and Korean names, ordered by id. All per-emotion arrays in the package use this order.
NAMES = (
    "Anger",
    "Anticipation",
    "Joy",
    "Trust",
    "Fear",
    "Surprise",
    "Sadness",
    "Disgust",
)
KOREAN_NAMES = ("분노", "기대", "기쁨", "신뢰", "공포", "놀람", "슬픔", "혐오")

COUNT = len(NAMES)
IDS = tuple(range(COUNT))
COLUMNS = tuple(name.lower() for name in NAMES)

# Fallback label for comments where no emotion meets the threshold.
OTHER = "other"

# Fine-grained label ids for each emotion. Ids 31 and 38 are unmapped.
FINE_LABELS = {
    "Anger": (0, 6, 22, 23, 26),
    "Anticipation": (8, 15),
    "Joy": (1, 2, 4, 13, 14, 28, 29, 32, 40, 42),
    "Trust": (7, 16, 43),
    "Fear": (12, 17, 18, 30, 35, 41),
    "Surprise": (33, 34, 39),
    "Sadness": (3, 5, 10, 11, 19, 25, 27, 36, 37),
    "Disgust": (9, 20, 21),
}
NO_EMOTION_LABEL = 24

# Minimum probability to assign an emotion, for evaluation, user requests and archived comments respectively.
EVALUATION_THRESHOLD = 0.5
REQUEST_THRESHOLD = 0.7
COMMENT_THRESHOLD = 0.8
THRESHOLD_PERCENTS = (50, 70, 80)


def resolve_ids(names: Iterable[str]) -> tuple[int, ...]:
    """Resolve English (case-insensitive) or Korean emotion names to distinct ids, preserving input order."""
    name_to_id = dict(zip(COLUMNS + KOREAN_NAMES, IDS + IDS))
    names = list(names)
    unknown_names = [name for name in names if name.lower() not in name_to_id]
    if unknown_names or not names:
        raise ValueError(
            f"choose one or more emotions from {', '.join(NAMES)}; got {names}"
        )
    return tuple(dict.fromkeys(name_to_id[name.lower()] for name in names))
