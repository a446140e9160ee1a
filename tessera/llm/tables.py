"""Tables that jobs of this package read, and written tables that cut lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir

#: Whether Spark removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Whether a join deals its rows anew when they are already dealt by some of its keys only.
DEAL_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

_written_inside: list[list[str]] = []


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, keep_dealt: bool = False) -> DataFrame:
    """``df`` stored as Parquet in the shared work folder and read back.

    Later steps read the stored columns they need instead of repeating the work, and a lost
    executor costs only a new read. Shuffle files of the step are removed once it is stored;
    otherwise they fill the disk until the session's next clean-up. With ``keep_dealt``, joins
    leave rows where ``repartition`` put them by one of the join's keys.
    """
    path = work_dir(df.sparkSession, name)
    if _written_inside:
        _written_inside[-1].append(path)
    conf = df.sparkSession.conf
    settings = {FREE_SHUFFLES: "true"} | ({DEAL_BY_ALL_KEYS: "false"} if keep_dealt else {})
    before = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``build``, stored; the tables that ``build`` itself stored on the way are removed."""
    _written_inside.append([])
    try:
        result = build()
    finally:
        steps = _written_inside.pop()
    stored = written(result, name)
    hadoop = stored.sparkSession._jvm.org.apache.hadoop.fs.Path
    settings = stored.sparkSession._jsc.hadoopConfiguration()
    for step in steps:
        path = hadoop(step)
        path.getFileSystem(settings).delete(path, True)
    return stored
