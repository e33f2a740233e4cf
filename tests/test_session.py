from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from salesmart.session import (
    CHECKPOINT_DIR_CONF,
    LoopState,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from salesmart.sources.snapshot import Snapshot
from salesmart.streaming.runner import StreamConfig


def get_materialized_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in materialize(df).inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = get_materialized_files(spark.range(1, numPartitions=1))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.is_relative_to(urlparse(checkpoint_dir).path)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_dir(mock_spark, "trial")


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    df = spark.range(1, numPartitions=1)
    (unscoped_file,) = get_materialized_files(df)
    with pytest.raises(ZeroDivisionError), scratch_scope():
        (outer_file,) = get_materialized_files(df)
        with scratch_scope():
            (inner_file,) = get_materialized_files(df)
        assert outer_file.exists() and not inner_file.exists()
        raise ZeroDivisionError
    assert unscoped_file.exists() and not outer_file.exists()


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.replace_with(spark.range(1, numPartitions=1))
    second_df = state.replace_with(first_df.selectExpr("id + 1 AS id"))
    assert (
        second_df.first().id == 1
        and not Path(urlparse(first_df.inputFiles()[0]).path).exists()
    )


def test_stream_deletes_scratch_files_of_completed_micro_batches(
    spark, tmp_path, awkward
):
    scratch_files = []
    stream_df = Snapshot(spark, awkward).feed_stream
    StreamConfig(str(tmp_path)).start(
        stream_df, lambda df, _: scratch_files.extend(get_materialized_files(df))
    ).awaitTermination()
    assert scratch_files and not any(file.exists() for file in scratch_files)
