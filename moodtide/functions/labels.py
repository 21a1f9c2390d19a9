"""Column expressions for arrays of fine-grained labels and emotion ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    exists,
    expr,
    get,
    inline,
    transform,
)

from moodtide import emotions


def for_each_emotion(template: str) -> list[str]:
    """Render a SQL template once per emotion, substituting ``{id}``, ``{column}``, ``{name}`` and ``{korean}``."""
    return [
        template.format(
            id=i,
            column=emotions.COLUMNS[i],
            name=emotions.NAMES[i],
            korean=emotions.KOREAN_NAMES[i],
        )
        for i in emotions.IDS
    ]


def emotion_array(template: str) -> Column:
    """Build an array column from :func:`for_each_emotion`. Unlike a higher-order function, this supports codegen."""
    return expr(f"array({', '.join(for_each_emotion(template))})")


def explode_emotions(**templates: str) -> Column:
    """Explode each row into one row per emotion, with ``emotion_id`` and a column for each template."""
    fields = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    return inline(emotion_array(f"struct({{id}} AS emotion_id, {fields})"))


def drop_null_labels(labels: Column | str) -> Column:
    """Remove nulls from a label array. A null array becomes an empty array."""
    return coalesce(array_compact(labels), array())


def emotion_id_of(label: Column | str) -> Column:
    """Return the emotion id for a fine-grained label, or null if the label is unmapped."""
    label_to_emotion = {
        label: i
        for i, name in enumerate(emotions.NAMES)
        for label in emotions.FINE_LABELS[name]
    }
    lookup_sql = ", ".join(
        str(label_to_emotion.get(label, "NULL"))
        for label in range(max(label_to_emotion) + 1)
    )
    return get(expr(f"array({lookup_sql})"), label)


def labels_to_emotion_ids(labels: Column | str) -> Column:
    """Map fine-grained labels to distinct emotion ids in ascending order. A null array becomes an empty array."""
    return coalesce(
        array_intersect(emotion_array("{id}"), transform(labels, emotion_id_of)),
        array(),
    )


def has_emotion(labels: Column | str) -> Column:
    """Return true if any fine-grained label in the array maps to an emotion."""
    return exists(labels, lambda label: emotion_id_of(label).isNotNull())


def emotion_name(emotion_id: Column | str) -> Column:
    return get(emotion_array("'{name}'"), emotion_id)


def emotion_names(emotion_ids: Column | str) -> Column:
    return transform(emotion_ids, emotion_name)


def multi_hot(emotion_ids: str) -> Column:
    """Multi-hot encode emotion ids as an eight-element array: 1.0 for each id present, otherwise 0.0."""
    return emotion_array(f"double(array_contains({emotion_ids}, {{id}}))")


def count_by_emotion(emotion_ids: str) -> Column:
    """Return an aggregate expression that counts the rows containing each emotion id, as an eight-element array."""
    return emotion_array(f"count_if(array_contains({emotion_ids}, {{id}}))")
