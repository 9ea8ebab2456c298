"""Table readers with declared schemas.

Nothing is inferred: a six-character code such as '005930' must never become
the integer 5930, in a file column or in a partition folder name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quantpanel.schemas import TABLES


#: CSV that keeps quotes, line breaks, outer white space and empty texts; a null is written as \\N.
CSV_FORMAT = {"header": True, "nullValue": "\\N", "emptyValue": "", "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(base_dir, name))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Load a database table or a parenthesised query, split into parallel reads.

    Give ``partition_column`` with bounds, or explicit ``predicates``, so the
    read is spread over tasks instead of one connection.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table_or_query, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions or 8, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def read_csv_dir(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every ``*.csv`` file of a folder as one table, each with a header row.

    Columns named by subfolders such as ``code=005930`` keep their declared type.
    """
    return spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, pathGlobFilter="*.csv").csv(path).select(*schema.fieldNames())


def read_indicators(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An indicator CSV (date, name, code, close and numeric columns) with a header."""
    return spark.read.schema(schema).option("header", True).csv(path)
