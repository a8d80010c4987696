"""Reading and writing tables: Parquet and headed CSV, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one of the known input tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing the table and its schema."""
    df.write.mode("overwrite").parquet(path)


#: What stands for NULL in CSV files. A string that looks like it gets one more backslash.
CSV_NULL = "\\N"
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _each_string(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema))


def _unescaped(df: DataFrame) -> DataFrame:
    return _each_string(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 1 << 30)).otherwise(c))


def write_csv(df: DataFrame, path: str) -> None:
    """Writes headed CSV files, overwriting, without an index column. :func:`read_csv` gives
    the same values back: NULL and the empty string stay apart, strings keep surrounding
    spaces, and timestamps keep their microseconds.
    """
    escaped = _each_string(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    (escaped.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("emptyValue", '""')
       .option("nullValue", CSV_NULL)
       .option("timestampFormat", CSV_TIMESTAMP)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headed CSV files written by :func:`write_csv` with a declared schema. A header
    that differs from the schema is an error."""
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("enforceSchema", False)
          .option("escape", '"')
          .option("mode", "FAILFAST")
          .option("nullValue", CSV_NULL)
          .option("emptyValue", "")
          .option("timestampFormat", CSV_TIMESTAMP)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True)
          .option("encoding", "UTF-8")
          .csv(path))
    return _unescaped(df)


def read_csv_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads the columns of ``schema`` from headed CSV files by their names, in whatever order
    they stand; other columns are ignored. A value that its type can't hold becomes NULL."""
    df = (spark.read
          .option("header", True)
          .option("escape", '"')
          .option("nullValue", CSV_NULL)
          .option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True)
          .option("encoding", "UTF-8")
          .csv(path))
    missing = [c for c in schema.fieldNames() if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} missing in {path}")
    df = _unescaped(df.select(*schema.fieldNames()))
    return df.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def read_results_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Reads delivered result files as Parquet or headed CSV with the given schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unknown format {fmt!r}")


def scan_table(spark: SparkSession, path: str, view: str, schema: T.StructType | None = None) -> DataFrame:
    """Registers the Parquet table at ``path`` as the temporary view ``view`` and returns
    ``SELECT *`` over it, for jobs written in SQL."""
    read_parquet(spark, path, schema).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")
