"""Tests for overwriting a stored result in each file format."""

import pytest
from pyspark.sql import functions as F

from plumeline.sources.stores import Store
from tests.compare import assert_same_rows


@pytest.mark.parametrize("prefix", ["", "json:"])
def test_replace_overwrites_only_after_successful_write(spark, tmp_path, prefix):
    store = Store.at(f"{prefix}{tmp_path}/result")
    original_df = store.replace(spark.range(2))

    failing_df = spark.range(1).select(F.raise_error("broken").cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.replace(failing_df)
    assert_same_rows(store.read(spark, original_df.schema), [(0,), (1,)])

    assert_same_rows(store.replace(spark.range(5, 6)), [(5,)])
    assert store.replace(spark.range(0)).collect() == []
    assert [entry.name for entry in tmp_path.iterdir()] == ["result"]
