from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayhouse.sources import scratch
from assayhouse.sources.scratch import materialize, materialize_steps
from tests.compare import assert_rows_equal


def doubled(rows):
    return materialize(rows).withColumn("id", 2 * F.col("id"))


@pytest.mark.parametrize("has_target", [False, True])
def test_materialize_steps_retains_only_latest_result(
    spark, monkeypatch, tmp_path, has_target
):
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(tmp_path / "shared"))
    target_path = str(tmp_path / "target") if has_target else None
    for step_df in materialize_steps(
        spark.range(1, 3, numPartitions=1), [doubled] * 3, target_path
    ):
        assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1
    assert_rows_equal(step_df, [(8,), (16,)])
    assert (tmp_path / "target").exists() == has_target
