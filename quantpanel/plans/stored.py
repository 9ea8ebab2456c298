"""Per-session reuse of expensive fitted results.

Model fits and backtests are materialised once per application and input
table with ``checkpoint()`` (written to the shared checkpoint folder), so
reports built on the same fit read the stored rows instead of refitting, and
a lost executor does not lose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantpanel.session import ensure_checkpoint_dir

_STORED: dict = {}


def table_state(spark: SparkSession, path: str) -> tuple:
    """The table's files with their sizes and times, which change whenever the table does."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def stored(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """The result of ``build()``, computed once per name and state of the folder's prices."""
    key = (spark.sparkContext.applicationId, table_state(spark, f"{base_dir}/prices.parquet"), name)
    if key not in _STORED:
        ensure_checkpoint_dir(spark)
        _STORED[key] = build().checkpoint(eager=True)
    return _STORED[key]
