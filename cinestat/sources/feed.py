"""Parser for the raw text lines of the catalogue feed's CSV files.

The feed arrives as headerless CSV files named ``movies_*``,
``movie_genres_*`` and ``ratings_*``, one record per line. Each line is
classed as

* ``skipped``  - empty once one trailing carriage return is removed, or a
  header (first field ``movie_id`` / ``user_id``);
* ``record``   - well-formed: valid CSV, the right number of fields and
  every field of its type;
* ``rejected`` - anything else, with the first reason found.

CSV rules: fields are separated by commas; a field is either text without
double quotes, or enclosed in double quotes, inside which commas are literal
and a doubled quote stands for one quote. Any other use of quotes makes the
line malformed. An empty field is NULL.

Everything runs as Spark SQL expressions (regular expressions with
possessive quantifiers, so long descriptions cannot exhaust the stack); no
line passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from cinestat import schemas

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = r"\A(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+\z"
_EACH_FIELD = r",(" + _FIELD + r")"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str          # "int", "dec" or "text"
    required: bool = False


@dataclass(frozen=True)
class FeedSpec:
    target: str
    prefix: str
    header: str
    fields: tuple[FieldSpec, ...]


FEEDS = {
    "movies": FeedSpec("movies", "movies_", "movie_id", (
        FieldSpec("movie_id", "int", True), FieldSpec("title", "text"),
        FieldSpec("description", "text"), FieldSpec("publish_date", "text"),
        FieldSpec("duration", "dec"), FieldSpec("cost", "int"),
        FieldSpec("income", "int"), FieldSpec("popularity", "dec"))),
    "movie_genres": FeedSpec("movie_genres", "movie_genres_", "movie_id", (
        FieldSpec("movie_id", "int", True), FieldSpec("genre", "text", True))),
    "ratings": FeedSpec("ratings", "ratings_", "user_id", (
        FieldSpec("user_id", "int", True), FieldSpec("movie_id", "int", True),
        FieldSpec("rating", "dec"), FieldSpec("rated_at", "int"))),
}

_TYPES = {"int": T.LongType(), "dec": T.DoubleType(), "text": T.StringType()}


def feed_target(file_name: Column) -> Column:
    """The table a feed file belongs to, from its name; NULL if none."""
    out = None
    for spec in FEEDS.values():
        cond = file_name.startswith(spec.prefix)
        out = F.when(cond, F.lit(spec.target)) if out is None else out.when(cond, F.lit(spec.target))
    return out


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_csv_fields(text: Column) -> Column:
    """The unquoted fields of a well-formed CSV line, as an array."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_EACH_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def _field_value(raw: Column, spec: FieldSpec) -> tuple[Column, Column]:
    """(typed value, ok flag) of one field's text."""
    empty = raw == F.lit("")
    if spec.kind == "int":
        value = F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    elif spec.kind == "dec":
        value = F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))
    else:
        value = raw
    value = F.when(~empty, value)
    ok = F.when(empty, F.lit(not spec.required)).otherwise(value.isNotNull())
    return value, ok


def classify_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Class every feed line of one target.

    ``lines`` has the feed columns (line_id, file_name, line_no, line) and
    only lines of ``spec``'s files. Returns those columns plus ``status``
    ('skipped', 'record', 'rejected'), ``reason`` (NULL unless rejected)
    and one typed column per field (NULL unless the line is a record).
    """
    text = strip_carriage_return(F.col("line"))
    well_quoted = text.rlike(_LINE)
    fields = F.when(well_quoted, split_csv_fields(text))
    df = lines.select("line_id", "file_name", "line_no", "line",
                      text.alias("__text"), fields.alias("__fields"))
    first = F.coalesce(F.get(F.col("__fields"), 0),
                       F.substring_index(F.col("__text"), ",", 1))
    skipped = (F.col("__text") == F.lit("")) | (first == F.lit(spec.header))
    n = len(spec.fields)
    values, checks = [], []
    for i, field in enumerate(spec.fields):
        value, ok = _field_value(F.get(F.col("__fields"), i), field)
        values.append((field, value))
        checks.append((field, ok))
    reason = F.when(F.col("__fields").isNull(), F.lit("bad_quotes")).when(
        F.size("__fields") != F.lit(n), F.lit("field_count"))
    for field, ok in checks:
        reason = reason.when(~ok, F.lit(f"bad_{field.name}"))
    df = df.select("*", skipped.alias("__skipped"), reason.alias("__reason"))
    is_record = ~F.col("__skipped") & F.col("__reason").isNull()
    return df.select(
        "line_id", "file_name", "line_no", "line",
        F.when(F.col("__skipped"), F.lit("skipped"))
         .when(F.col("__reason").isNull(), F.lit("record"))
         .otherwise(F.lit("rejected")).alias("status"),
        F.when(~F.col("__skipped"), F.col("__reason")).alias("reason"),
        *[F.when(is_record, v).cast(_TYPES[f.kind]).alias(f.name) for f, v in values])


def feed_lines_of(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed lines belonging to one target's files."""
    return feed_lines.where(F.col("file_name").startswith(spec.prefix))


def parse_feed(feed_lines: DataFrame, target: str) -> DataFrame:
    """Typed records of one target: ``line_id`` plus the target's columns.

    One row per well-formed line, repeated lines included.
    """
    spec = FEEDS[target]
    classified = classify_lines(feed_lines_of(feed_lines, spec), spec)
    return (classified.where(F.col("status") == "record")
                      .select("line_id", *[f.name for f in spec.fields]))


def read_feed_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Typed records of one target, read from headerless CSV files at
    ``path`` (a file, a folder or a pattern)."""
    spec = FEEDS[target]
    none = F.lit(None)
    lines = spark.read.schema("line string").text(path, lineSep="\n").select(
        none.cast("bigint").alias("line_id"), none.cast("string").alias("file_name"),
        none.cast("int").alias("line_no"), "line")
    return classify_lines(lines, spec).where(F.col("status") == "record").select(*[f.name for f in spec.fields])


def rejected_lines(feed_lines: DataFrame, target: str) -> DataFrame:
    """Malformed lines of one target with file, position and reason."""
    spec = FEEDS[target]
    classified = classify_lines(feed_lines_of(feed_lines, spec), spec)
    return (classified.where(F.col("status") == "rejected")
                      .select("line_id", "file_name", "line_no", "line", "reason"))


def target_schema(target: str) -> T.StructType:
    return schemas.BY_NAME[target]


# ------------------------------------------------------------ conversion ---

def convert_feed(spark, feed_lines: DataFrame, out_dir: str) -> DataFrame:
    """Convert the feed into typed Parquet tables and report per file.

    Writes ``movies``, ``movie_genres`` and ``ratings`` under ``out_dir``
    (the well-formed records, each once), ``quarantine/<target>`` (rejected
    lines with file_name, line_no, line_id and reason) and returns one row
    per feed file: file_name, target, lines, skipped, records, rejected.

    Fails before writing anything when a target table already exists. Each
    target's lines are parsed once into a staging table split by status;
    the tables, the quarantine and the report are read from it, which also
    cuts the lineage so a lost executor never re-parses finished work.
    """
    from cinestat.sources.tables import path_exists

    base = out_dir.rstrip("/")
    existing = [t for t in FEEDS if path_exists(spark, f"{base}/{t}")]
    if existing:
        raise FileExistsError(f"target tables already exist: {existing}")
    reports = []
    for target, spec in FEEDS.items():
        staging = f"{base}/_staging/{target}"
        classified = classify_lines(feed_lines_of(feed_lines, spec), spec)
        classified.write.mode("errorifexists").partitionBy("status").parquet(staging)
        staged = spark.read.schema(classified.schema).parquet(staging)
        (staged.where(F.col("status") == "record")
               .select(*[F.col(f.name).cast(_TYPES[f.kind]) for f in spec.fields])
               .write.mode("errorifexists").parquet(f"{base}/{target}"))
        (staged.where(F.col("status") == "rejected")
               .select("file_name", "line_no", "line_id", "line", "reason")
               .write.mode("errorifexists").parquet(f"{base}/quarantine/{target}"))
        reports.append(staged.groupBy("file_name").agg(
            F.lit(target).alias("target"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "skipped").alias("skipped"),
            F.count_if(F.col("status") == "record").alias("records"),
            F.count_if(F.col("status") == "rejected").alias("rejected")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.orderBy("file_name")


# --------------------------------------------------- DuckDB statements ---

_SQL_FIELD = r'"(?:[^"]|"")*"|[^",]*'


def _feed_sql_parts(target: str) -> tuple[str, list[str], str, str]:
    """(parsed-lines CTE, typed columns, skip condition, record condition)
    of one target, in DuckDB's dialect."""
    spec = FEEDS[target]
    n = len(spec.fields)
    typed, checks = [], []
    for i, f in enumerate(spec.fields, start=1):
        v = f"fs[{i}]"
        if f.kind == "int":
            conv = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
        elif f.kind == "dec":
            conv = (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                    f"THEN TRY_CAST({v} AS DOUBLE) END")
        else:
            conv = v
        typed.append(f"CASE WHEN {v} <> '' THEN {conv} END AS {f.name}")
        ok = f"({v} = '' AND {str(not f.required).lower()}) OR ({v} <> '' AND ({conv}) IS NOT NULL)"
        checks.append(f"({ok})")
    cte = f"""
WITH l AS (
  SELECT line_id, file_name, regexp_replace(line, '\\r$', '') AS t FROM feed_lines
  WHERE starts_with(file_name, '{spec.prefix}')
), p AS (
  SELECT line_id, file_name, t, CASE WHEN regexp_full_match(t, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD}))*')
    THEN list_transform(regexp_extract_all(',' || t, ',({_SQL_FIELD})', 1),
      lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)
    END AS fs FROM l
)"""
    skip = f"(t = '' OR coalesce(fs[1], split_part(t, ',', 1)) = '{spec.header}')"
    record = f"(fs IS NOT NULL AND len(fs) = {n} AND {' AND '.join(checks)})"
    return cte, typed, skip, record


def feed_records_sql(target: str) -> str:
    """DuckDB statement of the records of one target, for tests."""
    cte, typed, skip, record = _feed_sql_parts(target)
    return f"{cte}\nSELECT line_id, {', '.join(typed)} FROM p WHERE NOT {skip} AND {record}\n"


def feed_report_sql() -> str:
    """DuckDB statement of the per-file conversion report, for tests."""
    parts = []
    for target in FEEDS:
        cte, _, skip, record = _feed_sql_parts(target)
        parts.append(f"""SELECT * FROM ({cte}
SELECT file_name, '{target}' AS target, count(*) AS lines,
  count(*) FILTER (WHERE {skip}) AS skipped,
  count(*) FILTER (WHERE NOT {skip} AND coalesce({record}, false)) AS records,
  count(*) FILTER (WHERE NOT {skip} AND NOT coalesce({record}, false)) AS rejected
FROM p GROUP BY file_name)""")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY file_name\n"


INGEST_MOVIE_LINES_SQL = feed_records_sql("movies")
INGEST_GENRE_LINES_SQL = feed_records_sql("movie_genres")
INGEST_RATING_LINES_SQL = feed_records_sql("ratings")
CONVERT_FEED_TO_PARQUET_SQL = feed_report_sql()

SPLIT_RATING_LINES_BY_POSITION_SQL = """
SELECT line_id,
  coalesce(string_split(line, ',')[1], '') AS field1, coalesce(string_split(line, ',')[2], '') AS field2,
  coalesce(string_split(line, ',')[3], '') AS field3, coalesce(string_split(line, ',')[4], '') AS field4
FROM feed_lines WHERE starts_with(file_name, 'ratings_')
"""
