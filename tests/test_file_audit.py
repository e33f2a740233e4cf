"""Tests for the order file audit. All files, including the malformed ones, are synthetic."""

import csv
import re

from salesmart.queries.feed import audit_order_files
from tests.helpers import DAY, HEADER, read_snapshot_rows, values, write_snapshot

VALID_RECORD = "1,8,2026-06-01,1,2,3,4.50"


def test_audit_reports_each_type_of_malformed_input(spark, tmp_path):
    expected_by_content = {
        f'{HEADER}\n{VALID_RECORD},"web\n{VALID_RECORD},5" screen\r{VALID_RECORD},"a,""b"""\r\n': (
            None,
            3,
            1,
            3,
        ),
        f"\ufeff{HEADER.upper()}\r\n\r\n  \r\n{VALID_RECORD}\r\n{VALID_RECORD},web,surplus\r\n1,8": (
            None,
            3,
            3,
            2,
        ),
        f'{HEADER}\n1,8,"2026-06-01,1,2,3,4.50,web\n{HEADER}\n\t': (None, 3, 2, 0),
        f"{HEADER.replace('quantity', 'qty')},channel\n{VALID_RECORD},web,web\n": (
            "quantity,channel",
            1,
            0,
            0,
        ),
        HEADER.replace("channel", '"channel'): (None, 0, 0, 0),
        " \n": (HEADER, 0, 0, 0),
        "": (HEADER, 0, 0, 0),
    }
    rows = [
        {"file_id": -i, "dt": DAY, "content": content}
        for i, content in enumerate(expected_by_content)
    ]

    audit_df = audit_order_files(spark, write_snapshot(tmp_path, order_files=rows))

    assert values(audit_df) == sorted(
        (row["file_id"], DAY, *expected_by_content[row["content"]]) for row in rows
    )


def test_audit_counts_match_line_by_line_csv_parsing(spark, typical):
    def count_records(content):
        lines = [
            line
            for line in re.split("[\r\n]", content.removeprefix("\ufeff"))
            if line.strip(" ")
        ]
        # An unclosed quote leaves the trailing newline in the last field.
        header, *records = [next(csv.reader([f"{line}\n"])) for line in lines] or [[]]
        return len(records), sum(
            len(fields) != len(header) or fields[-1].endswith("\n")
            for fields in records
        )

    expected = [
        (row["file_id"], *count_records(row["content"]))
        for row in read_snapshot_rows(typical, "order_files")
    ]
    assert values(
        audit_order_files(spark, typical), "file_id", "record_count", "damaged_records"
    ) == sorted(expected)
