"""Reading and writing readings over JDBC.

The caller supplies the connection URL, driver class and login; nothing is
built in. A read names either a table or a query. For a parallel read, give a
numeric partition column with lower and upper bounds and a partition count:
Spark splits the read into that many range queries. The bounds only decide
the split points; rows below the lower or above the upper bound still come
back, in the first and last partitions, so every row is read exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators import observations
from anemo.schema import DEFAULT_FEATURES


@dataclass(frozen=True)
class Connection:
    """Where and how to connect; all fields come from the caller."""

    url: str
    driver: str
    user: str | None = None
    password: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "driver": self.driver}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts


@dataclass(frozen=True)
class Partitioning:
    """A split of the read on a numeric column into `num_partitions` ranges."""

    column: str
    lower: int
    upper: int
    num_partitions: int

    def options(self) -> dict[str, str]:
        if self.num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        if self.upper < self.lower:
            raise ValueError("upper bound below lower bound")
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower),
            "upperBound": str(self.upper),
            "numPartitions": str(self.num_partitions),
        }


def read_options(
    conn: Connection,
    *,
    table: str | None = None,
    query: str | None = None,
    partitioning: Partitioning | None = None,
    fetch_size: int | None = 10_000,
    **extra: str,
) -> dict[str, str]:
    """The reader options for a table or query read, optionally split."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if query is not None and partitioning is not None:
        # Spark cannot split a `query` read; wrap it as a derived table instead.
        table, query = f"({query}) q", None
    opts = conn.options()
    if table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    if partitioning is not None:
        opts.update(partitioning.options())
    if fetch_size:
        opts["fetchsize"] = str(fetch_size)
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(
    spark: SparkSession,
    conn: Connection,
    *,
    table: str | None = None,
    query: str | None = None,
    partitioning: Partitioning | None = None,
    **extra: str,
) -> DataFrame:
    """A table or query from the database, with the schema the database reports.

    Filters and projections applied to the result are pushed into the
    database's SQL by Spark.
    """
    opts = read_options(conn, table=table, query=query, partitioning=partitioning, **extra)
    return spark.read.format("jdbc").options(**opts).load()


def write_jdbc(df: DataFrame, conn: Connection, table: str, *, mode: str = "errorifexists", batch_size: int = 10_000) -> None:
    """Write `df` to `table`; every task writes its partition in batches."""
    opts = conn.options()
    opts.update({"dbtable": table, "batchsize": str(batch_size)})
    df.write.format("jdbc").options(**opts).mode(mode).save()


def obs_id_partitioning(spark_df: DataFrame, num_partitions: int) -> Partitioning:
    """A split on obs_id with bounds from the data's smallest and largest id."""
    row = spark_df.agg(F.min("obs_id"), F.max("obs_id")).first()
    lower = int(row[0]) if row[0] is not None else 0
    upper = int(row[1]) if row[1] is not None else lower
    return Partitioning("obs_id", lower, max(upper, lower), num_partitions)


def station_readings_jdbc(
    spark: SparkSession,
    conn: Connection,
    table: str,
    station: int,
    *,
    partitioning: Partitioning | None = None,
    with_row_number: bool = True,
) -> DataFrame:
    """One station's seven measures read over JDBC, numbered by time when asked.

    The station filter is pushed into the database's query; numbering runs
    in Spark so that it scales with the station, not with one database cursor.
    """
    df = read_jdbc(spark, conn, table=table, partitioning=partitioning)
    result = observations.station_query(df, station, DEFAULT_FEATURES, with_row_number=with_row_number, key_col=None)
    return result
