"""Tests that runtime settings depend on the storage type and respect user overrides."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from chartmill.session import apply_runtime_settings

VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.mark.parametrize(
    ("own", "expected"),
    [
        ({"spark.checkpoint.dir": "file:///mnt/shared"}, "false"),
        (
            {"spark.checkpoint.dir": "file:///mnt/shared", VECTORED_IO_KEY: "true"},
            "true",
        ),
        ({"spark.checkpoint.dir": "hdfs:///shared"}, None),
        ({}, None),
    ],
)
def test_vectored_io_is_disabled_only_on_mounted_storage(own, expected):
    # Use a stub because a running session cannot change its checkpoint directory.
    settings = dict(own)
    session = SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
        sparkContext=SimpleNamespace(master="yarn", defaultParallelism=8),
    )
    apply_runtime_settings(session)
    assert settings.get(VECTORED_IO_KEY) == expected
