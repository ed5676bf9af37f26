"""A saved detector is reused only for the input it was fitted on."""

from __future__ import annotations

from flowscope.models.detector import model_folder


def test_a_changed_input_has_another_model_folder(spark, scratch_dir):
    path = f"{scratch_dir}/flows"
    spark.range(5).write.parquet(path)
    first = model_folder(spark, path)
    assert model_folder(spark, path) == first
    assert model_folder(spark, path, seed=1) != first
    spark.range(5).write.mode("append").parquet(path)
    assert model_folder(spark, path) != first
