"""The raw layer: gzip JSON lines under ``dt=yyyy-MM-dd`` directories.

A line is a whole trip object as received, followed by its arrival position:
``part_file`` (a name that sorts after every earlier file) and ``line_no``
(from 1 within the file).  Spark's own output file names do not follow arrival
order, so arrival order travels inside the lines and staging orders by it.

The manifest lists every file before its lines are written: a run that stops in
between has used up its names, and the next run goes on behind them.  It also
lists the members that a file's objects have, so staging learns of new fields without
reading the lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.json_text import object_members
from fleetflow.functions.naming import snake_case
from fleetflow.operators.numbering import number_rows
from fleetflow.schemas import RAW_SCHEMA, STAGED_COLUMNS
from fleetflow.sources.dated_table import path_exists

# File names sort by number: past five digits, a letter puts them after all earlier ones.
PART_FILE_FORMAT = "part-%05d.jsonl.gz"
LATER_PART_FILE_FORMAT = "part-n%012d.jsonl.gz"
SHORT_NUMBERS = 100_000
# Manifest of the layer's files, one row per file (a page's objects of one day).  Its
# folder name starts with an underscore, so readers of the layer skip it.
MANIFEST = "_files"
MANIFEST_SCHEMA = "part_file string, dt string, page_offset bigint, members array<string>"
_PART_NUMBER = r"^part-n?([0-9]+)"


def read_raw_layer(spark: SparkSession, root: str, others: Mapping[str, str] | None = None) -> DataFrame:
    """Every line of the raw layer at ``root`` with an all-text schema (empty if absent).

    ``others`` maps further members of the objects to column names (see
    ``other_members``).  A line that is not valid JSON fails the read rather than
    turning into NULLs.
    """
    names = RAW_SCHEMA.fieldNames()
    if not path_exists(spark, root):
        empty = spark.createDataFrame([], RAW_SCHEMA)
        return empty.withColumns({c: F.lit(None).cast("string") for c in (others or {}).values()})
    if not others:
        return spark.read.schema(RAW_SCHEMA).option("mode", "FAILFAST").json(root).select(*names)
    lines = spark.read.schema("value string, dt string").text(root)
    broken = F.raise_error(F.concat(F.lit("no JSON object in the raw line "), F.left("value", F.lit(200))))
    lines = lines.withColumn("members", F.coalesce(object_members(F.col("value")), broken.cast("map<string,string>")))
    known = {f.name: F.col("members")[f.name].cast(f.dataType) for f in RAW_SCHEMA.fields if f.name != "dt"}
    return lines.select("dt", *[c.alias(n) for n, c in known.items()], *[F.col("members")[m].alias(c) for m, c in others.items()])


def other_members(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> dict[str, str]:
    """Members that no column of the pipeline holds yet, with the snake-case column that takes each.

    Learnt from the manifest, for the files of the given days (all when None).  Of
    members whose names lead to the same column, the listed field or else the first name wins.
    """
    files = read_manifest(spark, root)
    if days is not None:
        files = files.where(F.col("dt").isin(list(days)))
    taken = {*RAW_SCHEMA.fieldNames(), *STAGED_COLUMNS}
    found: dict[str, str] = {}
    for (member,) in sorted(files.select(F.explode("members")).distinct().collect()):
        column = snake_case(member)
        if member not in taken and column and column not in taken:
            found[member] = column
            taken.add(column)
    return found


def list_days(spark: SparkSession, root: str) -> list[str]:
    """Names of the ``dt=`` directories under ``root`` (empty if absent), from a listing only.

    Choosing days this way reads no raw file; the day filter that follows is
    a literal partition filter, so a run reads only the days it stages.
    """
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("dt="):
            names.append(unquote(name[3:]))  # Spark escapes partition values as %XX
    return sorted(names)


def part_file_name(number: Column) -> Column:
    """File name of a number; it sorts after the names of all smaller numbers."""
    return F.when(number < SHORT_NUMBERS, F.format_string(PART_FILE_FORMAT, number)).otherwise(
        F.format_string(LATER_PART_FILE_FORMAT, number)
    )


def next_file_number(existing: DataFrame) -> int:
    """1 + the highest ``part-NNNNN`` number among ``existing`` rows' ``part_file`` (1 when none)."""
    number = F.regexp_extract("part_file", _PART_NUMBER, 1)
    top = existing.select(F.max(F.when(number != "", number.cast("long")))).first()[0]
    return 1 + (top or 0)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The files of the layer at ``root`` (empty if none)."""
    path = f"{root}/{MANIFEST}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def next_number(spark: SparkSession, root: str, earlier: DataFrame | None = None) -> int:
    """The next file number of the layer: after its manifest and any ``earlier`` raw lines.

    Reads the manifest (one row per file) and the ``part_file`` column of
    ``earlier``, never the layer's lines.
    """
    names = read_manifest(spark, root).select("part_file")
    if earlier is not None:
        names = names.unionByName(earlier.select("part_file"))
    return next_file_number(names)


@dataclass
class NewFiles:
    """Files reserved for one run: their names lie between ``first`` and ``last``."""

    table: DataFrame  # part_file, dt, page_offset
    first: str
    last: str
    days: list[str]


def reserve_files(rows: DataFrame, root: str, first_number: int, work_dir: str) -> NewFiles | None:
    """Name a file for each page and day of ``rows`` and enter it in the manifest; None without rows.

    ``rows`` carry ``page_offset``, ``dt`` and ``object``.  Names follow page and day.
    """
    spark = rows.sparkSession
    members = rows.select("page_offset", "dt", F.explode_outer(F.json_object_keys("object")).alias("member"))
    files = members.groupBy("page_offset", "dt").agg(F.collect_set("member").alias("members"))
    numbered = number_rows(files, ["page_offset", "dt"], work_dir)
    named = numbered.withColumn("part_file", part_file_name(F.col("number") + first_number))
    named.select("part_file", "dt", "page_offset", "members").write.mode("append").parquet(f"{root}/{MANIFEST}")
    count, days = named.agg(F.count("*"), F.collect_set("dt")).first()
    if not count:
        return None
    edges = spark.range(first_number, first_number + count, max(count - 1, 1)).select(part_file_name(F.col("id")))
    names = sorted(r[0] for r in edges.collect())
    table = read_manifest(spark, root).where(F.col("part_file").between(names[0], names[-1]))
    return NewFiles(table.select("part_file", "dt", "page_offset"), names[0], names[-1], sorted(days))


def assign_arrival(rows: DataFrame, files: NewFiles) -> DataFrame:
    """Give fetched rows their file and line: lines count from 1 within a page and day, at most one page per group."""
    line = F.row_number().over(Window.partitionBy("page_offset", "dt").orderBy("page_pos"))
    return rows.join(files.table, ["page_offset", "dt"]).withColumn("line_no", line.cast("long"))


def append_lines(lines: DataFrame, root: str) -> None:
    """Append whole objects (``object``, ``dt``, ``part_file``, ``line_no``) as gzip JSON lines by day.

    The arrival position follows an object's own members.
    """
    own = F.substring("object", F.lit(2), F.char_length("object") - 2)
    arrival = F.format_string('"part_file":"%s","line_no":%d', "part_file", "line_no")
    text = F.concat(F.lit("{"), F.when(own != "", F.concat(own, F.lit(","))).otherwise(""), arrival, F.lit("}"))
    lines.select(text.alias("value"), "dt").write.mode("append").partitionBy("dt").option("compression", "gzip").text(root)


def read_files(spark: SparkSession, root: str, files: NewFiles | None) -> DataFrame:
    """The lines of the given files, reading only their day directories."""
    if files is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    lines = read_raw_layer(spark, root)
    return lines.where(F.col("dt").isin(files.days) & F.col("part_file").between(files.first, files.last))
