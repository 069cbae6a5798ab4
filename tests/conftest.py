"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from signet.session import build_session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="signet-tests",
        master="local[4]",
        shuffle_partitions=4,
        checkpoint_dir=scratch,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"


@pytest.fixture
def edges_of(spark):
    """Build an edge DataFrame from ``(src, dst[, weight])`` tuples."""

    def make(rows):
        full = []
        for r in rows:
            weight = r[2] if len(r) > 2 else 1.0
            full.append((r[0], r[1], None if weight is None else float(weight)))
        return spark.createDataFrame(full, EDGE_SCHEMA)

    return make


def labels_of(df, id_col="id", label_col="cluster_id"):
    return {r[id_col]: r[label_col] for r in df.collect()}
