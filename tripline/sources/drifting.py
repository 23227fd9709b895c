"""Monthly 2011+ trip files whose column types and spelling differ from file to file.

One read over all files would have to settle on one type per column, and would lose or
misread the values of the files that have another. Instead each file's own schema is read
from its footer, files with equal schemas are scanned together, and each group is brought
to the types of the layout before the groups are joined into one table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.normalize import canonical_with_month, normalize_modern, source_month
from tripline.schemas import SchemaMismatch
from tripline.sources.layouts import MODERN_LAYOUT, ROLES

# The types in which the layout's columns are compared and normalized.
ROLE_TYPES = {"distance": "double", "fare": "double", "passengers": "double", "pickup_time": "timestamp_ntz",
              "dropoff_time": "timestamp_ntz", "pickup_place": "bigint", "dropoff_place": "bigint"}
FOOTERS_AT_ONCE = 16


def needed_fields(file: str, schema: T.StructType) -> T.StructType:
    """The file's own fields for the layout's columns and ``source_file``, in fixed order.

    Names match without regard to case. Fails with the file and every name it lacks.
    """
    own = {f.name.lower(): f for f in schema.fields}
    names = [MODERN_LAYOUT.columns[role][0] for role in ROLES] + ["source_file"]
    missing = [name for name in names if name.lower() not in own]
    if missing:
        raise SchemaMismatch(f"{file} lacks {', '.join(missing)}")
    return T.StructType([T.StructField(own[n.lower()].name, own[n.lower()].dataType) for n in names])


def files_by_schema(spark: SparkSession, files: Iterable[str]) -> list[tuple[T.StructType, list[str]]]:
    """The needed fields of each group of files that share them. Only footers are read, several at once."""
    files = sorted(files)
    read = inheritable_thread_target(spark)(lambda file: needed_fields(file, spark.read.parquet(file).schema))
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, fields in zip(files, pool.map(read, files), strict=True):
            groups.setdefault(fields.json(), (fields, []))[1].append(file)
    return list(groups.values())


def read_drifting(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """All rows of the files with the layout's column names and types; one scan per schema."""
    out = None
    for fields, own in files_by_schema(spark, files):
        raw = spark.read.schema(fields).parquet(*own)
        columns = []
        for field, role in zip(fields.fields, ROLES):
            column, kind = F.col(field.name), ROLE_TYPES[role]
            same = field.dataType.simpleString() == kind  # an uncast column keeps its filters in the scan
            columns.append((column if same else column.cast(kind)).alias(MODERN_LAYOUT.columns[role][0]))
        part = raw.select(*columns, F.col(fields.fields[-1].name).alias("source_file"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no trip files were given")
    return out


def normalize_drifting(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Canonical trips of all files with their source month, as if they had one schema."""
    rows = normalize_modern(read_drifting(spark, files), keep=("source_file",))
    return canonical_with_month(rows.withColumn("source_month", source_month("source_file")))
