"""Shared Spark session and table fixtures."""

import pytest

from tallymill.runtime import BLOCK_ROWS_CONF, BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from tests import samples
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so small inputs exercise the skew-handling and non-broadcast code paths."""
    spark.conf.set(BLOCK_ROWS_CONF, 6)
    spark.conf.set(BROADCAST_BYTES_CONF, 600)
    yield
    spark.conf.unset(BLOCK_ROWS_CONF)
    spark.conf.unset(BROADCAST_BYTES_CONF)


@pytest.fixture
def task_rows(spark):
    """Set and yield a rows-per-task target so low that small inputs need more partitions than the session default."""
    spark.conf.set(TASK_ROWS_CONF, 64)
    yield 64
    spark.conf.unset(TASK_ROWS_CONF)


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Return a directory of small standard tables populated with edge cases."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    samples.write_tables(tables_dir, samples.make_edge_case_tables())
    return str(tables_dir)


@pytest.fixture(scope="session")
def steady_tables(spark, tmp_path_factory):
    """Return a directory with trade ticks for one high-volume pair, with few ties or duplicates."""
    tables_dir = tmp_path_factory.mktemp("steady")
    samples.write_tables(tables_dir, {"trade_ticks": samples.make_steady_ticks()})
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Return a directory of empty standard tables."""
    tables_dir = tmp_path_factory.mktemp("empty")
    samples.write_tables(tables_dir, {})
    return str(tables_dir)
