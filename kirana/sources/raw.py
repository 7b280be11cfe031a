"""Reading raw source tables and checking them against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.schemas import RAW_SCHEMAS


class SchemaMismatchError(Exception):
    """A raw table lacks a declared column or holds one with another type."""


@dataclass(frozen=True)
class SchemaDrift:
    missing: list[str]
    extra: list[str]
    mismatched: list[str]

    @property
    def matches(self) -> bool:
        return not (self.missing or self.extra or self.mismatched)


def schema_drift(actual: T.StructType, declared: T.StructType) -> SchemaDrift:
    """Declared columns missing, undeclared columns present and columns whose type
    differs (nullability ignored); names compare exactly, lists sorted by name."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    return SchemaDrift(
        missing=sorted(n for n in want if n not in have),
        extra=sorted(n for n in have if n not in want),
        mismatched=sorted(n for n in want if n in have and have[n] != want[n]))


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """``df`` unchanged, or ``SchemaMismatchError`` on a missing column or wrong type.

    Extra columns are allowed: they are landed unchanged.
    """
    drift = schema_drift(df.schema, declared)
    if drift.missing or drift.mismatched:
        raise SchemaMismatchError(
            f"{table}: missing {drift.missing}, type differs {drift.mismatched}")
    return df


class RawTables:
    """The raw tables of one export folder, one Parquet or CSV dataset per table."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None,
                 file_format: str = "parquet"):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"raw tables are read from parquet or csv, not {file_format}")
        self.file_format = file_format
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or RAW_SCHEMAS

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.file_format}"

    def read_unchecked(self, table: str) -> DataFrame:
        if self.file_format == "csv":
            return read_csv_export(self.spark, self.path(table), self.schemas[table])
        return self.spark.read.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The raw table, checked against its declared schema (footer-only, no scan)."""
        return check_schema(self.read_unchecked(table), self.schemas[table], table)


#: How exports are written as CSV: UTF-8 with a header line, quotes doubled, texts unchanged, and
#: this mark for null, so that empty text stays empty text.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": r"\N", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_export(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """A CSV export with its columns found by header name, in any order, in their declared types.

    Undeclared columns stay text.  A declared column that the header lacks is missing from
    the result, so that ``check_schema`` reports it.  A value that its type can't hold is an
    error when the rows are read.  Texts may hold line breaks, so each file is read by one
    task: large exports should come in several files.
    """
    rows = spark.read.csv(path, multiLine=True, **CSV_OPTIONS)
    kinds = {f.name: f.dataType for f in declared.fields}
    return rows.select(*[F.col(f"`{c}`").cast(kinds.get(c, T.StringType())).alias(c) for c in rows.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with types inferred by an extra pass over the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV read with a caller's schema and no inference pass.

    The header must name the schema's columns (``enforceSchema=False``), so a file
    with swapped or missing columns is an error rather than silently misread.
    """
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)
