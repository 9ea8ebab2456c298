"""Table writers: append, keyed merge into a partitioned Parquet table, CSV export.

Merges rewrite only the partitions that the new rows touch.  The merged rows
are first materialised with ``checkpoint()`` under the shared checkpoint
folder, so the job never overwrites files that its own plan still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantpanel.session import ensure_checkpoint_dir
from quantpanel.sources.tables import CSV_FORMAT


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows with no key check."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose key the table doesn't hold yet, so a rerun adds none."""
    spark = df.sparkSession
    if table_exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti")
    append_table(df, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Replace a table; rows are clustered by ``cluster_by`` and sorted within files."""
    if cluster_by:
        df = df.repartition(*cluster_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_into(spark: SparkSession, new_rows: DataFrame, path: str, schema: T.StructType, keys: list[str],
               partition_by: list[str], order_by: list | None = None, prefer: str = "new") -> None:
    """Keyed upsert into a Parquet table partitioned by ``partition_by``.

    Rows of the touched partitions and the new rows are reduced to one row per
    key: with ``order_by`` the greatest ordering wins; otherwise the new row
    wins (``prefer='new'``) or the stored one stays (``prefer='existing'``, an
    append that never duplicates a key).  Only touched partitions are
    rewritten, so a rerun with the same input leaves the table unchanged.
    Every partition column must be a function of the key.
    """
    ensure_checkpoint_dir(spark)
    cols = [f.name for f in schema.fields]
    fresh = new_rows.select(*cols).withColumn("_new", F.lit(1))
    if table_exists(spark, path):
        fresh = fresh.checkpoint(eager=True)  # read twice below
        touched = fresh.select(*partition_by).distinct()
        stored = (spark.read.schema(schema).parquet(path)
                  .join(touched, partition_by, "left_semi")
                  .select(*cols).withColumn("_new", F.lit(0)))
        candidates = stored.unionByName(fresh)
    else:
        candidates = fresh
    if order_by is None:
        rank_order = [F.col("_new").desc() if prefer == "new" else F.col("_new").asc()]
    else:
        rank_order = [c if not isinstance(c, str) else F.col(c).desc() for c in order_by] + [F.col("_new").desc()]
    w = Window.partitionBy(*keys).orderBy(*rank_order)
    merged = (candidates.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank", "_new"))
    merged = merged.checkpoint(eager=True)
    # Rebalancing gathers each partition's rows, but splits a large one over several tasks.
    (merged.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def with_bucket(df: DataFrame, keys: list[str], buckets: int = 64, name: str = "bucket") -> DataFrame:
    """Adds a hash bucket of the key, a partition column for keyed merges."""
    return df.withColumn(name, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.repartition(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_csv_by_ticker(df: DataFrame, path: str, key: str = "code") -> None:
    """One CSV folder per ticker with a header; each run replaces only its tickers.

    ``read_csv_dir`` reads all folders back as one table without loss.
    """
    (df.repartition(key).write.mode("overwrite").options(**CSV_FORMAT, quoteAll=True)
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).csv(path))
