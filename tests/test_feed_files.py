"""Tests for feed and staging file I/O. All CSV files, including the malformed ones, are synthetic."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators.cleaning import parse_feed
from salesmart.plans.transform import quarantine
from salesmart.schemas import BATCH_LINE_SCHEMA, FACT_SCHEMA, FACT_COLUMNS, FEED_COLUMNS
from salesmart.sources.csv_files import FeedLayoutError, layout_errors
from salesmart.sources.feed import CsvFeed, write_feed
from salesmart.sources.staging import StagingArea
from tests.helpers import (
    DAY,
    HEADER,
    LAST_MONTH,
    NEXT_DAY,
    write_csv_batch,
    make_fact_row,
    make_df,
    get_physical_plan,
    values,
)
from tests.helpers import settings as spark_settings

FIELDS = ("7", "8", "2026-06-01", "1", "2", "3", "4.50", "web")
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4096"}


@pytest.mark.parametrize(
    ("line_breaks", "split_size"), [(False, "128m"), (False, "16"), (True, "16")]
)
def test_columns_are_resolved_from_each_file_header(
    spark, tmp_path, line_breaks, split_size
):
    record = ",".join(FIELDS)
    reversed_record = ",".join(reversed(FIELDS))
    note = "order_item_id\n" if line_breaks else "order_item_id,"
    files = {
        "a.csv": f"\n  \n{HEADER}\n{record}\n \n{HEADER}\n",
        "b.csv": f"{HEADER}\n{record}",
        "back wards [1].csv": f"{','.join(reversed(FEED_COLUMNS))}\n{reversed_record}\n",
        "extras.csv": f',note,{HEADER},note\n0,"{note}",{record},x\n',
        "windows.csv": f"\ufeff{HEADER.upper()}\r\n{record}\r\n",
        "header-only.csv": f"{HEADER}\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(files["back wards [1].csv"].encode())
    )

    for name, count in {
        "": 6,
        "a.csv": 1,
        "header-only.csv": 0,
        "empty.csv": 0,
    }.items():
        with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            raw_df = CsvFeed(spark, tmp_path / name, line_breaks=line_breaks).rows()
            assert values(raw_df, *FEED_COLUMNS) == [FIELDS] * count


@pytest.mark.parametrize(
    "first_line",
    [",".join(FIELDS), HEADER.replace("quantity", "amount"), f"{HEADER},channel"],
)
def test_invalid_header_error_includes_file_name(spark, tmp_path, first_line):
    write_csv_batch(tmp_path, DAY, {})
    (tmp_path / "broken.csv").write_text(f"{first_line}\n{HEADER}\n")
    with pytest.raises(FeedLayoutError, match="broken.csv"), layout_errors():
        CsvFeed(spark, tmp_path).rows().count()
    assert CsvFeed(spark, tmp_path).rows([DAY]).count() == 1


def test_large_file_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    parsed_by_raw = {
        "web": "web",
        '"a,""b"""': 'a,"b"',
        '5" screen': '5" screen',
        "order_item_id": "order_item_id",
    }
    raw_channels = list(parsed_by_raw) * 125
    write_csv_batch(
        tmp_path,
        DAY,
        *(
            {"order_item_id": str(id_), "channel": text}
            for id_, text in enumerate(raw_channels)
        ),
    )
    with spark_settings(spark, SMALL_SPLITS_CONF):
        parsed_df = parse_feed(CsvFeed(spark, tmp_path).rows())
        assert parsed_df.rdd.getNumPartitions() > 1
        assert values(parsed_df, "order_item_id", "channel") == list(
            enumerate(map(parsed_by_raw.get, raw_channels))
        )


@pytest.mark.parametrize("later_channel", ["web", '"a,b"', '"web'])
def test_unclosed_quote_preserves_rows_by_default_and_raises_in_multiline_mode(
    spark, tmp_path, later_channel
):
    channels = ["web", '"web', *["web"] * 498, later_channel, *["web"] * 499]
    write_csv_batch(tmp_path, DAY, *({"channel": text} for text in channels))

    assert values(CsvFeed(spark, tmp_path).rows(), "channel") == sorted(
        text.strip('"') for text in channels
    )
    with pytest.raises(
        FeedLayoutError, match="orders.csv: a quoted field is malformed$"
    ), layout_errors():
        CsvFeed(spark, tmp_path, line_breaks=True).rows().count()


def test_header_detection_reads_only_start_of_large_file(spark, tmp_path):
    csv_body = "".join(f"{id_},8,2026-06-01,1,2,3,4.50,web\n" for id_ in range(200_000))
    (tmp_path / "cut-off.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_body}".encode(), 1)[:-100]
    )

    with spark_settings(spark, SMALL_SPLITS_CONF):
        raw_df = CsvFeed(spark, tmp_path).rows()

    assert "Exchange hashpartitioning" not in get_physical_plan(raw_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        raw_df.count()


def test_batch_date_filter_prunes_other_partitions(spark, tmp_path):
    for root, dt in [
        (tmp_path, DAY),
        (tmp_path, NEXT_DAY),
        (tmp_path / "late [2]", DAY),
    ]:
        write_csv_batch(root, dt, {})
    raw_df = CsvFeed(spark, tmp_path).rows([DAY])
    assert raw_df.count() == 2 and not any(
        f"dt={NEXT_DAY}" in path for path in raw_df.inputFiles()
    )


def test_batch_dates_and_undated_files_are_inferred_from_paths(spark, tmp_path, caplog):
    for partition in (
        DAY,
        NEXT_DAY,
        f"{NEXT_DAY}/resent/dt={LAST_MONTH}",
        "2026-06-31",
    ):
        write_csv_batch(tmp_path, partition)
    feed = CsvFeed(spark, tmp_path)

    assert feed.batch_dates() == [DAY, NEXT_DAY]
    assert "Skipping 1 file(s)" in caplog.text and "dt=2026-06-31" in caplog.text
    assert feed.batch_dates(first=NEXT_DAY) == [NEXT_DAY]
    assert feed.batch_dates(last=DAY) == [DAY]
    assert [
        path.split("/")[-2] for path in values(feed.undated_files(), "source_path")
    ] == ["dt=2026-06-31"]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(",\"\\\r\n\t #'aé店 ", min_size=1, max_size=8), min_size=80, max_size=80
    )
)
def test_export_round_trips_special_characters_in_channel(
    spark, tmp_path_factory, channels
):
    export_dir = str(tmp_path_factory.mktemp("export"))
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        [
            make_fact_row(order_item_id=id_, channel=text)
            for id_, text in enumerate(channels)
        ],
    )
    write_feed(fact_df, export_dir)
    raw_df = CsvFeed(spark, export_dir, line_breaks=True).rows()
    assert values(parse_feed(raw_df), *FEED_COLUMNS) == values(fact_df, *FEED_COLUMNS)


def test_reexport_overwrites_only_matching_date_partition(spark, tmp_path):
    write_feed(
        make_df(
            spark,
            FACT_SCHEMA,
            [make_fact_row(), make_fact_row(order_item_id=2, order_date=NEXT_DAY)],
        ),
        str(tmp_path),
    )
    write_feed(
        make_df(spark, FACT_SCHEMA, [make_fact_row(order_item_id=3)]), str(tmp_path)
    )

    assert values(CsvFeed(spark, tmp_path).rows(), "order_item_id") == ["2", "3"]
    (output_file,) = (tmp_path / f"dt={DAY}").glob("*.csv")
    assert output_file.read_text() == f"{HEADER}\n3,10,2026-06-01,1,1,2,30.0000,web\n"


def test_repaired_batch_is_removed_from_quarantine(spark, tmp_path):
    feed_dir = tmp_path / "inbox"
    quarantine_dir = str(tmp_path / "quarantine")
    write_csv_batch(feed_dir, DAY, {}, {"quantity": "none"})
    write_csv_batch(feed_dir, NEXT_DAY, {"unit_price": "0"})
    assert values(
        quarantine(CsvFeed(spark, feed_dir), quarantine_dir), "failed_field"
    ) == ["quantity", "unit_price"]

    repaired_path = write_csv_batch(feed_dir, DAY, {}, {"quantity": "1"})
    assert values(
        quarantine(CsvFeed(spark, repaired_path), quarantine_dir), "failed_field"
    ) == ["unit_price"]


def test_restaging_overwrites_partition_even_when_batch_is_empty(spark, tmp_path):
    staged_fact = StagingArea(spark, tmp_path).fact
    dates = [LAST_MONTH, DAY, NEXT_DAY]
    staged_fact.write(
        make_df(spark, BATCH_LINE_SCHEMA, [make_fact_row(dt=day) for day in dates]),
        dates,
    )
    staged_fact.write(
        make_df(spark, BATCH_LINE_SCHEMA, [make_fact_row(order_item_id=2)]),
        [DAY, NEXT_DAY],
    )

    assert staged_fact.dates() == dates
    assert values(staged_fact.read(), "dt", "order_item_id") == [
        (LAST_MONTH, 1),
        (DAY, 2),
    ]
    assert staged_fact.read([NEXT_DAY]).isEmpty()
    assert tuple(spark.read.parquet(staged_fact.folder(DAY)).columns) == FACT_COLUMNS


def test_reading_unstaged_batch_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"dt={DAY}"):
        StagingArea(spark, tmp_path).fact.read([DAY])
