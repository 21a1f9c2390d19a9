"""Joins between a large, skewed fact table and a lookup table with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from moodtide.session import materialize, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_TASK = 4
KEY_FILTER_WORDS = 1 << 18


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``autoBroadcastJoinThreshold``."""
    # PySpark has no accessor for the estimate or for the parsed threshold, so both come from the JVM.
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key``, handling skew in the fact table.

    The lookup table is broadcast if it fits. Otherwise hot keys are salted with the hash of
    ``spread_by``, and only their lookup rows are replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``key_source`` is an optional DataFrame with
    a similar key distribution to ``facts`` that is cheaper to scan; it affects task balance, never the result.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)

    hot_keys = broadcast(
        _find_hot_keys(facts if key_source is None else key_source, key)
    )
    n_buckets = coalesce("_pieces", lit(1))
    salted = facts.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(F.hash(spread_by), n_buckets)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [key, "_salt"], how)
        .drop("_salt")
    )


def build_key_prefilter(keys: DataFrame, key: str) -> Column:
    """Build a single-hash Bloom filter predicate on column ``key`` that matches every value in ``keys``.

    It drops rows that cannot match before an exact join. The bitmap is fixed at 2 MiB, so the false
    positive rate rises with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(KEY_FILTER_WORDS)).cast("int")
    bit_index = pmod(key_hash, lit(64)).cast("int")
    masks = keys.select(word_index.alias("word"), bit_index.alias("bit")).selectExpr(
        "word", "shiftleft(1L, bit) AS bits"
    )
    zero_words = keys.sparkSession.range(KEY_FILTER_WORDS, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = masks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = materialize(
        words.agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return getbit(get(bitmap.scalar(), word_index), bit_index) == 1


def sparse_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide ``facts`` to a ``lookup`` table that matches few rows, shuffling only the candidate matches.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Both sides may be scanned twice.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    might_match = build_key_prefilter(lookup, key)
    joined = facts.filter(might_match).join(lookup, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(facts.filter(~might_match), allowMissingColumns=True)


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return keys estimated to exceed a quarter of a shuffle partition, with their salt bucket count ``_pieces``.

    Fewer than four keys per partition can be that large, so the partition count bounds the result size.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    counts = (
        facts.select(key)
        .dropna()
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .count()
    )
    top_counts = counts.orderBy(desc("count"), asc_nulls_first(key)).limit(
        1 + total_buckets
    )
    # The highest count is the rollup total. Materialize the result so both sides of the join see the same hot keys.
    collected = top_counts.agg(
        F.max("count").alias("_total"),
        collect_list(struct(key, "count")).alias("_keys"),
    )
    n_buckets = (
        ceil(col("count") * total_buckets / col("_total")).cast("int").alias("_pieces")
    )
    return materialize(
        collected.select("_total", inline("_keys"))
        .select(key, n_buckets)
        .dropna()
        .filter("_pieces > 1")
    )
