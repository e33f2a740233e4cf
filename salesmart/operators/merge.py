"""Merge operations as DataFrame transformations from a table's current state to its next state.

Join keys are unique on both sides, so these joins are balanced regardless of skew in other columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, min_by

from salesmart.functions.dates import isin_dates, scheduled_load_time
from salesmart.operators.conform import to_warehouse_types
from salesmart.operators.joins import lookup_join_stored, estimated_bytes, source_bytes
from salesmart.operators.ranking import max_row_per_group


def upsert(
    target: DataFrame, changes: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with nulls. Existing rows retain their `keep` columns."""
    unchanged = find_new_rows(changes, target, key)
    return (
        preserve_target_values(target, changes, key, keep)
        .selectExpr(*target.columns)
        .unionByName(unchanged)
    )


def preserve_target_values(
    target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `changes` with `columns` taken from the target for keys that already exist there.

    Pruning the target to the changed keys requires materializing and reshuffling the changes. That is not
    worthwhile once they are larger than the few target columns being read.
    """
    if not columns:
        return changes
    target_values = _pack_columns(target, key, columns)
    is_bulk = source_bytes(changes) >= estimated_bytes(target_values)
    joined = (
        changes.join(target_values, key, "left")
        if is_bulk
        else lookup_join_stored(changes, target_values, key)
    )
    return _overwrite_matched(joined, changes.columns, columns)


def update_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching target rows with the columns in `changes`, including nulls. No rows are inserted."""
    columns = [name for name in changes.columns if name != key]
    return _overwrite_matched(
        target.join(_pack_columns(changes, key, columns), key, "left"),
        target.columns,
        columns,
    )


def _pack_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select the key and pack `columns` into the struct `_other`, so outer joins distinguish nulls from no match."""
    return df.selectExpr(key, f"struct({', '.join(columns)}) AS _other")


def _overwrite_matched(
    joined: DataFrame, columns: Sequence[str], to_update: Sequence[str]
) -> DataFrame:
    """Select `columns`, reading those in `to_update` from `_other` for matched rows."""
    return joined.selectExpr(
        *(
            (
                f"if(_other IS NULL, {name}, _other.{name}) AS {name}"
                if name in to_update
                else name
            )
            for name in columns
        )
    )


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target.select(key), key, "anti")


def replace_dates(
    target: DataFrame, source: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Overwrite the target rows for `dates` with the source rows for those dates.

    A date with no source rows ends up empty. Source rows for other dates are ignored to keep this
    idempotent: they would never be deleted, so every rerun would append duplicates.
    """
    is_replaced = isin_dates(date_column, dates)
    return target.filter(~is_replaced | isnull(date_column)).unionByName(
        source.filter(is_replaced)
    )


def net_changes(lines: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Collapse multiple batches into a single upsert equivalent to loading them in chronological order.

    Each line takes its values from its latest batch and `loaded_at` from its earliest.
    """
    first_load_time = min_by(
        scheduled_load_time() if load_time is None else load_time, "dt"
    )
    # Lines are unique within a batch, so map-side aggregation would sort whole input splits to remove few rows.
    repartitioned = to_warehouse_types(lines).repartition("order_item_id")
    return max_row_per_group(
        repartitioned, ["order_item_id"], ["dt"], first_load_time.alias("loaded_at")
    )
