"""JDBC read options: caller-supplied connection, split reads."""

from __future__ import annotations

import pytest

from anemo.sources.jdbc import Connection, Partitioning, read_options

# A made-up connection for the test; nothing connects to it.
CONN = Connection("jdbc:postgresql://db.example/weather", "org.postgresql.Driver", "reader", "not-a-secret")


def test_table_read_with_partitioning():
    opts = read_options(CONN, table="readings", partitioning=Partitioning("obs_id", 10, 20, 4))
    assert opts["dbtable"] == "readings" and opts["driver"] == "org.postgresql.Driver"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "obs_id",
        "10",
        "20",
        "4",
    )


def test_query_read_is_wrapped_when_split():
    opts = read_options(CONN, query="select * from readings", partitioning=Partitioning("obs_id", 0, 9, 2))
    assert opts["dbtable"] == "(select * from readings) q" and "query" not in opts


def test_bad_arguments():
    with pytest.raises(ValueError):
        read_options(CONN)
    with pytest.raises(ValueError):
        read_options(CONN, table="a", query="b")
    with pytest.raises(ValueError):
        Partitioning("obs_id", 5, 1, 2).options()
