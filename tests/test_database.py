"""JDBC tests that run against the Derby database embedded in the Spark process."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from salesmart.schemas import CUSTOMER_SCHEMA, FACT_SCHEMA, SUMMARY_SCHEMA
from salesmart.sources.database import Database, DatabaseTable
from salesmart.sources.warehouse import Warehouse
from tests.helpers import DAY, make_fact_row, make_df, values


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def count_tables(database):
    return database.numbers("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'")[
        0
    ]


def summary_rows(spark, *order_counts):
    return make_df(
        spark,
        SUMMARY_SCHEMA,
        [{"summary_date": DAY, "order_count": count} for count in order_counts],
    )


def test_failed_insert_rolls_back_delete_and_drops_staging_table(spark, database):
    summary = Warehouse.in_database(database, summary="sales").summary
    assert summary.replace_dates(summary_rows(spark, 1, 2), [DAY]) == (0, 2)
    database.transact('ALTER TABLE sales ADD CHECK ("order_count" > 0)')

    with pytest.raises(Py4JJavaError):
        summary.replace_dates(summary_rows(spark, 3, -1), [DAY])

    assert values(summary.read(), "order_count") == [1, 2]
    assert count_tables(database) == 1
    assert summary.replace_dates(summary_rows(spark, 3), [DAY]) == (2, 1)


def test_failed_upsert_leaves_table_unchanged(spark, database):
    fact = Warehouse.in_database(database, fact="lines").fact
    fact.overwrite(make_df(spark, FACT_SCHEMA, [make_fact_row()]))
    database.transact('ALTER TABLE lines ADD CHECK ("quantity" < 100)')

    with pytest.raises(Py4JJavaError):
        fact.upsert(
            make_df(
                spark,
                FACT_SCHEMA,
                [
                    make_fact_row(quantity=5),
                    make_fact_row(order_item_id=2, quantity=500),
                ],
            )
        )

    assert values(fact.read(), "quantity") == [2]
    assert count_tables(database) == 1


def test_table_creation_is_atomic(spark, database):
    fact = Warehouse.in_database(database, fact="sales.lines").fact

    with pytest.raises(Py4JJavaError):
        fact.overwrite(make_df(spark, FACT_SCHEMA, [make_fact_row(), make_fact_row()]))
    assert count_tables(database) == 0

    fact.overwrite(make_df(spark, FACT_SCHEMA, [make_fact_row()]))
    assert values(fact.read(), "order_item_id") == [1]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    summary = Warehouse.in_database(database).summary
    summary.overwrite(summary_rows(spark))
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    summary.append(summary_rows(spark, 1, 1, 2))
    assert values(summary.read(), "order_count") == [1, 1, 2]


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(database, "sales; DROP TABLE lines", SUMMARY_SCHEMA)


def test_repr_hides_credentials(spark):
    # The URL and password are dummy values.
    database = Database(
        spark, "jdbc:postgresql://db.example/x?password=secret", {"password": "secret"}
    )
    assert "secret" not in repr(database)


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    assert (
        count_tables(
            Database(
                spark,
                database.url,
                {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
            )
        )
        == 0
    )
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException"):
        count_tables(Database(spark, database.url, {"driver": "no.such.Class"}))


def test_read_is_partitioned_by_date_without_numeric_key(spark, database):
    dates = [None, *(DAY + timedelta(i % 6) for i in range(60))]
    summary = Warehouse.in_database(
        Database(spark, database.url, connections=3, rows_per_round_trip=5)
    ).summary
    summary.append(
        make_df(spark, SUMMARY_SCHEMA, [{"summary_date": day} for day in dates])
    )
    assert values(summary.read().groupBy(spark_partition_id()).count(), "count") == [
        20,
        20,
        21,
    ]
