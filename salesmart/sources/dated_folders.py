"""Writing one `dt=YYYY-MM-DD` folder per batch."""

from pyspark.sql import DataFrame, DataFrameWriter


def create_partition_overwrite_writer(
    df: DataFrame, gather: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites only the `dt` partitions present in `df` (dynamic partition overwrite).

    With `gather`, rows are first rebalanced by `dt` to avoid writing a small file per task and date.
    Adaptive query execution splits large partitions across tasks as needed.
    """
    output_df = df.hint("rebalance", "dt") if gather else df
    return (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
    )
