"""Checks that stop a job instead of passing on incomplete data."""

import pytest
from tessera.sources.tables import SCHEMAS, read_table


def test_every_table_has_its_declared_schema(spark, data_root):
    for name in SCHEMAS:
        assert read_table(spark, f"{data_root}/sf0.001", name).columns == SCHEMAS[name].names


def test_renamed_column_raises(spark, data_root, tmp_path):
    ratings = read_table(spark, f"{data_root}/sf0.001", "ratings")
    ratings.withColumnRenamed("rating", "stars").write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(ValueError, match="rating: double declared, nothing stored"):
        read_table(spark, str(tmp_path), "ratings")
