"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose column types drift
from the declaration fails at the scan instead of producing silently different results.
Projection and filters applied afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", _TS),
        T.StructField("received_at", _TS),
    ]),
    "movies": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("video_release_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("updated_at", _TS),
    ]),
    "user_factors": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
    "movie_factors": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
    "mail_corpus": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "inbox": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("sent_at", _TS),
        T.StructField("received_at", _TS),
        T.StructField("text", T.StringType()),
    ]),
    "digit_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", _TS),
    ]),
    "developer_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "candidates": T.StructType([
        T.StructField("cand_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("submitted_at", _TS),
    ]),
    "applicants": T.StructType([
        T.StructField("app_id", T.LongType()),
        T.StructField("house", T.IntegerType()),
        T.StructField("married", T.IntegerType()),
        T.StructField("civil_servant", T.IntegerType()),
        T.StructField("car", T.IntegerType()),
        T.StructField("education", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("city_tier", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]),
    "grade_names": T.StructType([
        T.StructField("code", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema.

    Raises when a declared column is missing or has another type, instead of reading nulls.
    """
    path = table_path(tables_dir, name)
    kind = lambda field: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
    stored = {field.name: kind(field) for field in spark.read.parquet(path).schema}
    wrong = [f"{f.name}: {kind(f)} declared, {stored.get(f.name, 'nothing')} stored"
             for f in SCHEMAS[name] if stored.get(f.name) != kind(f)]
    if wrong:
        raise ValueError(f"{path} does not have its declared schema: {'; '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
