"""The trip table and marts in a relational database over JDBC.

Writing is two steps: Spark's JDBC writer loads the conformed rows into a
work table in batches (``batchsize``, default 1,000 rows) from all tasks in
parallel, then one set-based statement upserts the work table into the
target by primary key.  Reading splits the table on ``trip_date`` ranges so
that each task reads one range.

These functions need a reachable database and its JDBC driver on the
classpath; none is available where the library is tested, so they are not
exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow import settings
from fleetflow.schemas import TRIP_COLUMNS

# Upsert statements by dialect: {target}, {work}, {columns}, {updates} are filled in.
UPSERT_SQL = {
    "mysql": (
        "INSERT INTO {target} ({columns}) SELECT {columns} FROM {work} "
        "ON DUPLICATE KEY UPDATE {updates}"
    ),
    "merge": (
        "MERGE INTO {target} t USING {work} s ON (t.business_key = s.business_key) "
        "WHEN MATCHED THEN UPDATE SET {merge_updates} "
        "WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({source_columns})"
    ),
}


def upsert_statement(target: str, work: str, dialect: str = "mysql", columns=TRIP_COLUMNS, key: str = "business_key") -> str:
    """The statement that upserts ``work`` into ``target``; every non-key column is overwritten."""
    cols = ", ".join(columns)
    non_key = [c for c in columns if c != key]
    return UPSERT_SQL[dialect].format(
        target=target,
        work=work,
        columns=cols,
        updates=", ".join(f"{c} = VALUES({c})" for c in non_key),
        merge_updates=", ".join(f"t.{c} = s.{c}" for c in non_key),
        source_columns=", ".join(f"s.{c}" for c in columns),
    )


def _execute(spark: SparkSession, url: str, properties: dict, sql: str) -> int:
    """Run one statement on the database from the driver; returns the affected row count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_trips(
    trips: DataFrame,
    url: str,
    target: str,
    properties: dict,
    work_table: str | None = None,
    dialect: str = "mysql",
    batch_size: int = settings.JDBC_BATCH_SIZE,
) -> int:
    """Load conformed trips into ``target`` by key: parallel batched insert, then one upsert."""
    work = work_table or f"{target}_load"
    options = dict(properties, batchsize=str(batch_size), truncate="true")
    trips.select(*TRIP_COLUMNS).write.jdbc(url, work, mode="overwrite", properties=options)
    return _execute(trips.sparkSession, url, properties, upsert_statement(target, work, dialect))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    lower_date: str | None = None,
    upper_date: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a table; with date bounds, ``partitions`` tasks each read one ``trip_date`` range."""
    if lower_date and upper_date and partitions > 1:
        return spark.read.jdbc(
            url, table, column="trip_date", lowerBound=lower_date, upperBound=upper_date,
            numPartitions=partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
