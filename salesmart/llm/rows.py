"""Helpers for selecting documents on narrow rows and joining the result back to the texts in a single shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.joins import fits_broadcast, lookup_join, with_accurate_size
from salesmart.session import materialize

_COPIES_PER_TASK = 1000


def row_key(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a `key` column shared only by exact duplicate rows. It is never null, even when the id is null."""
    fields = [_quoted_column(name) for name in df.columns]
    content_hash = xxhash64(
        *(part for field in fields for part in (field.isNull(), field.cast("string")))
    )
    return struct(col(id_column).alias("id"), content_hash.alias("content")).alias(
        "key"
    )


def fetch_rows(docs: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row of `docs` for each row of `selections`, joined on `row_key`.

    The other columns of `selections` are added, replacing columns of the same name. Rows of `docs` are deduplicated
    before the shuffle, and hot keys in `selections` are salted across tasks.
    """
    key = _unused_column_prefix(docs)
    selections = materialize(selections.withColumnRenamed("key", key))
    # Materialized fields are nullable. Cast the key up front, since a cast in the join would shuffle the texts again.
    keyed = docs.withColumn(
        key, row_key(docs).cast(selections.schema[key].dataType)
    ).drop(*selections.drop(key).columns)
    hot_keys = materialize(
        selections.groupBy(key)
        .count()
        .filter(col("count") > _COPIES_PER_TASK)
        .select(key)
    )

    fetched = keyed.dropDuplicates([key]).join(
        lookup_join(selections, hot_keys, key, "anti"), key
    )
    if not hot_keys.isEmpty():
        hot_docs = (
            keyed.join(hot_keys, key, "semi")
            .dropDuplicates([key])
            .select(key, struct("*").alias("row"))
        )
        replicated = lookup_join(selections, materialize(hot_docs), key, "inner").drop(
            key
        )
        fetched = fetched.unionByName(
            replicated.select("row.*", *replicated.drop("row").columns)
        )
    return fetched.drop(key)


def repeat_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by the `copies` value for its `row_key`. Unmatched rows are dropped.

    Salting cannot separate exact duplicates, so this uses a plain join and lets adaptive query execution handle skew.
    """
    key = _unused_column_prefix(docs)
    count_col = f"{key}_times"
    joined = docs.withColumn(key, row_key(docs)).join(
        copy_counts.select("key", "copies").toDF(key, count_col), key
    )
    return joined.withColumn(
        count_col, explode(array_repeat(lit(0), col(count_col).cast("int")))
    ).drop(key, count_col)


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` with `exclusions` on `row_key`. No text is shuffled if the keys fit in a broadcast."""
    key = _unused_column_prefix(docs)
    keys = with_accurate_size(exclusions.select(col("key").alias(key)).distinct())
    keyed = docs.withColumn(key, row_key(docs))
    return keyed.join(
        broadcast(keys) if fits_broadcast(keys) else keys, key, "anti"
    ).drop(key)


def one_group_per_task(
    df: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Group by a zero-based id, one group per partition. Hash partitioning would distribute so few keys unevenly."""
    return df.repartitionById(num_groups, group_column).groupBy(group_column)


def bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are at most `value` using binary search. A null value returns 0."""
    bounds_array = long_array(bounds)
    strides = long_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def _quoted_column(name: str) -> Column:
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def _unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_key"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
