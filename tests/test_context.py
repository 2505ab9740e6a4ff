"""Stored intermediate tables."""

from __future__ import annotations

import os

from stemma.context import materialize, release


def test_released_tables_are_deleted_and_others_stay(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    read = spark.read.parquet(given)
    first, second = materialize(read, "first"), materialize(read, "second")
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(folder)
    release(first, read)
    release(first)
    assert not os.path.exists(folder)
    assert second.count() == read.count() == 3
