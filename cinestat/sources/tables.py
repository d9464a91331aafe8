"""Table readers and the Parquet writer.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files) or as headerless CSV. Readers always declare the fixed schema from
``cinestat.schemas``: no inference pass, stable types, and Parquet scans that
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cinestat import schemas

TABLE_NAMES = ("movies", "movie_genres", "ratings")


def _project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema.

    ``fmt`` is ``"parquet"`` (``<name>.parquet``) or ``"csv"`` (headerless,
    quoted ``<name>.csv``).
    """
    schema = schemas.BY_NAME[name]
    base = data_dir.rstrip("/")
    if fmt == "parquet":
        return _project(spark.read.parquet(f"{base}/{name}.parquet"), schema)
    if fmt == "csv":
        return read_csv_typed(spark, f"{base}/{name}.csv", schema)
    raise ValueError(f"unknown table format {fmt!r}")


def read_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: read_table(spark, data_dir, name, fmt) for name in names}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   header: bool = False, multi_line: bool = False) -> DataFrame:
    """Read quoted CSV into typed rows.

    Fields holding commas or quotes are enclosed in double quotes with inner
    quotes doubled. Fields that do not fit their type become NULL instead of
    failing the job. ``multi_line`` allows line breaks inside quoted fields
    but makes each file a single task, so it is off unless needed.
    """
    return spark.read.csv(
        path, schema=schema, header=header, escape='"', mode="PERMISSIVE",
        multiLine=multi_line, ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV with types inferred from the data.

    Columns get positional names ``_c0``, ``_c1``, ... Inference costs an
    extra pass over the files; prefer ``read_csv_typed`` for known tables.
    """
    return spark.read.csv(path, header=False, inferSchema=True, escape='"')


def read_lines_split(lines: DataFrame, column: str, sep: str, fields: int,
                     prefix: str = "field") -> DataFrame:
    """Cut each text line at every ``sep`` by position, ignoring quotes.

    Adds ``<prefix>1`` .. ``<prefix><fields>``: the first pieces exactly as
    written, the empty string where the line has fewer pieces. Nothing is
    trimmed or converted.
    """
    parts = F.split(F.col(column), _regex_literal(sep), -1)
    cols = [F.coalesce(F.get(parts, i), F.lit("")).alias(f"{prefix}{i + 1}")
            for i in range(fields)]
    return lines.select("*", *cols)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write a Parquet table, failing if anything exists at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def write_flagged(df: DataFrame, path: str, reason_col: str = "reason") -> DataFrame:
    """Write rows flagged by a validation in one pass, split by status.

    Rows with a NULL ``reason_col`` land under ``status=valid`` and the
    others under ``status=quarantined``, so the validated table and the
    quarantine table come from a single evaluation of the checks. Readers
    select one side with a filter on ``status``, which prunes the other
    folder. Returns the written table, which may be empty.
    """
    status = F.when(F.col(reason_col).isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    flagged = df.withColumn("status", status)
    flagged.write.mode("errorifexists").partitionBy("status").parquet(path)
    return df.sparkSession.read.schema(flagged.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write completed.

    A versioned table is a folder of ``v=<n>`` snapshots; a snapshot counts
    once Spark has written its ``_SUCCESS`` marker, so a write that died
    half-way is ignored.
    """
    fs, root = _hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as headerless, quoted CSV part files (the feed format).

    NULL is an empty field and the empty string ``""``; text keeps its
    leading and trailing blanks.
    """
    (df.write.mode(mode).option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").csv(path))


def csv_to_parquet(spark: SparkSession, src_dir: str, dst_dir: str,
                   names: tuple[str, ...] = TABLE_NAMES, mode: str = "errorifexists",
                   multi_line: bool = False) -> None:
    """Convert headerless CSV tables ``<src_dir>/<name>.csv`` into Parquet
    tables ``<dst_dir>/<name>.parquet`` with the fixed schemas.

    The default mode fails if a target exists. Each conversion is one scan
    and one write, with no shuffle.
    """
    for name in names:
        df = read_csv_typed(spark, f"{src_dir.rstrip('/')}/{name}.csv", schemas.BY_NAME[name],
                            multi_line=multi_line)
        df.write.mode(mode).parquet(f"{dst_dir.rstrip('/')}/{name}.parquet")
