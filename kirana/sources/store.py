"""Parquet table storage for the lakehouse layers.

Tables live under ``<root>/<layer>/<name>`` as plain Parquet, optionally partitioned,
and are registered in the session catalog as external tables ``<layer>.<name>`` with
their descriptions.  A prefix for the layers' catalog names keeps several lakes apart.
Column descriptions travel in the schema metadata, which Parquet
keeps, so they survive a reload.

A table that must outlive a stopped run is replaced in two steps.  The new rows are
written in full under ``<root>/_staging``, in the folders of the table's partitions.  Then
these folders are moved to the table's place, and the ones that were there are moved beside
the staged copy, so no row is written twice.  A run that stops in between leaves a finished
copy without the mark that it is done; the next run moves what is left of it before reading
the table.  This assumes one running job per lake and a file system that renames folders; a
catalog with row-level writes would use ``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder of the rows that have a null in a partition column, after the column's name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Tables are written more often than they are read whole, so the smaller files are worth their time.
COMPRESSION = "zstd"


def with_descriptions(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """``df`` with a ``comment`` in the metadata of each described column."""
    cols = [F.col(c).alias(c, metadata={**df.schema[c].metadata, "comment": comments[c]})
            if c in comments else F.col(c) for c in df.columns]
    return df.select(*cols)


class TableStore:
    """Layered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self.catalog_prefix = catalog_prefix
        self._checked: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.catalog_prefix}{layer}.{name}"

    def read(self, layer: str, name: str, columns: Sequence[str] | None = None) -> DataFrame | None:
        """The stored table, or None when it was never written or holds no file.

        Any other failure to read is raised, so that it is never taken for a missing table.
        """
        self.finish_swaps(layer, name)
        try:
            df = self.spark.read.parquet(self.path(layer, name))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        return df.select(*columns) if columns else df

    def replace(self, df: DataFrame, layer: str, name: str, *,
                partition_by: Sequence[str] = (), comment: str | None = None,
                column_comments: Mapping[str, str] | None = None,
                durable: bool = False, sort_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's rows and schema with ``df``; returns the stored table.

        ``durable`` goes through a staging copy.  It must be set when a stop may not lose
        the old rows, above all when ``df`` is computed from the table itself.  Rows of a partition
        that are sorted by an id take less room, as ids and times of neighbours are alike.
        """
        columns = df.columns
        if column_comments:
            df = with_descriptions(df, column_comments)
        if durable:
            self._swap(self._stage(df, layer, name, partition_by, sort_by=sort_by), layer, name)
        else:
            self._overwrite(df, layer, name, partition_by, sort_by)
        if self.register:
            self._register(layer, name, comment, bool(partition_by), df.schema)
        # a partitioned read puts partition columns last: restore the declared order
        return self.spark.read.parquet(self.path(layer, name)).select(*columns)

    def replace_by_part(self, layer: str, name: str, source: tuple[str, str], part: str, comment: str | None = None) -> DataFrame:
        """Replace the table by one partition of the stored table ``source``, named as its folder is.

        The folder is moved, so no row is written again and ``source`` loses the partition.
        """
        self.finish_swaps(layer, name)
        staged = self._new_staging(layer, name)
        columns = self.spark.read.parquet(f"{self.path(*source)}/{part}").schema
        self._plan(staged, only_partitions=False, rows="/".join([*source, part]))
        self._swap(staged, layer, name)
        if self.register:
            self._register(layer, name, comment, True, columns)
        return self.spark.read.parquet(self.path(layer, name))

    def replace_days(self, df: DataFrame, layer: str, name: str, partition: str, days: Sequence,
                     in_place: DataFrame | None = None, sort_by: Sequence[str] = ()) -> None:
        """Replace the given partitions by the rows of ``df``; one without rows is emptied.

        Rows ``in_place`` are written too.  They come straight from the table's files, where each task
        reads few partitions, so they aren't shuffled.
        """
        self._swap(self._stage(df, layer, name, [partition], [str(d) for d in days], in_place, sort_by), layer, name)
        self._refresh_partitions(layer, name)

    def finish_swaps(self, layer: str, name: str) -> None:
        """Put in place the staged copies that an earlier run finished but did not use up."""
        home = f"{self.root}/_staging/{layer}/{name}"
        if home in self._checked:
            return
        self._checked.add(home)
        files, path = self._files(home)
        if files.exists(path):
            for status in sorted(files.listStatus(path), key=lambda s: s.getPath().getName()):
                staged = f"{home}/{status.getPath().getName()}"
                if self._exists(f"{staged}/plan/_SUCCESS") and not self._exists(f"{staged}/done"):
                    self._swap(staged, layer, name)

    def _files(self, path: str):
        jvm = self.spark._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _exists(self, path: str) -> bool:
        files, place = self._files(path)
        return files.exists(place)

    def _stage(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str],
               days: Sequence[str] | None = None, in_place: DataFrame | None = None, sort_by: Sequence[str] = ()) -> str:
        """Write the rows and then what to do with them; names sort in order of time.

        With ``days`` only these partitions are to be replaced; one without rows gets a file without rows.
        """
        self.finish_swaps(layer, name)
        staged = self._new_staging(layer, name)
        self._write(df, f"{staged}/rows", partition_by, in_place, sort_by)
        for day in days or ():
            if not self._exists(f"{staged}/rows/{partition_by[0]}={day}"):
                df.drop(*partition_by).limit(0).write.parquet(f"{staged}/rows/{partition_by[0]}={day}")
        self._plan(staged, only_partitions=days is not None)
        return staged

    def _new_staging(self, layer: str, name: str) -> str:
        return f"{self.root}/_staging/{layer}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _plan(self, staged: str, **plan) -> None:
        """Write what to do with staged rows, from when on the next run would do it too."""
        self.spark.range(1).select(F.lit(json.dumps(plan)).alias("value")).write.text(f"{staged}/plan")

    def _swap(self, staged: str, layer: str, name: str) -> None:
        """Move staged folders to the table's place and mark the copy as done.

        After a stop it goes on with the folders that have not been moved yet.
        """
        plan = json.loads(self.spark.read.text(f"{staged}/plan").first()[0])
        rows = f"{self.root}/{plan['rows']}" if "rows" in plan else f"{staged}/rows"
        target = self.path(layer, name)
        if plan["only_partitions"]:
            files, place = self._files(rows)
            folders = [status.getPath().getName() for status in files.listStatus(place) if status.isDirectory()]
            for folder in folders:
                self._move_in(f"{rows}/{folder}", f"{target}/{folder}", f"{staged}/replaced/{folder}")
        elif self._exists(rows):
            self._move_in(rows, target, f"{staged}/replaced")
        files, done = self._files(f"{staged}/done")
        files.create(done).close()

    def _move_in(self, new: str, target: str, aside: str) -> None:
        """Put the folder ``new`` at ``target``, and what was there ``aside``."""
        for source, place in ((target, aside), (new, target)):
            files, path = self._files(source)
            if files.exists(path):
                _, to = self._files(place)
                files.mkdirs(to.getParent())
                if not files.rename(path, to):
                    raise OSError(f"{source} could not be moved to {place}")

    def _overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str], sort_by: Sequence[str]) -> None:
        self._write(df, self.path(layer, name), partition_by, sort_by=sort_by)

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: Sequence[str], in_place: DataFrame | None = None,
               sort_by: Sequence[str] = ()) -> None:
        if partition_by:
            # cluster rows by partition value so each value is written by few tasks;
            # adaptive execution splits a hot value and merges small ones
            df = df.hint("rebalance", *partition_by)
        if in_place is not None:
            df = df.unionByName(in_place)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        df.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path)

    def _refresh_partitions(self, layer: str, name: str) -> None:
        if self.register and self._is_ours(layer, name):
            self.spark.catalog.recoverPartitions(self.catalog_name(layer, name))
            self.spark.catalog.refreshTable(self.catalog_name(layer, name))

    def _is_ours(self, layer: str, name: str) -> bool:
        """Whether the catalog's table of this name is an external table on a path of ours."""
        fq = self.catalog_name(layer, name)
        if not self.spark.catalog.tableExists(fq):
            return False
        facts = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE FORMATTED {fq}").collect()}
        return facts.get("Type") == "EXTERNAL" and facts.get("Location", "").endswith(f"/{layer}/{name}")

    def _register(self, layer: str, name: str, comment: str | None, partitioned: bool,
                  schema) -> None:
        fq = self.catalog_name(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.catalog_prefix}{layer}")
        if self.spark.catalog.tableExists(fq):
            if not self._is_ours(layer, name):
                return  # someone else's table keeps its name; ours is read by path
            self.spark.sql(f"DROP TABLE {fq}")  # external: drops the catalog entry only
        if partitioned:
            # partition columns are discovered from the folder layout
            self.spark.catalog.createTable(fq, path=self.path(layer, name), source="parquet",
                                           description=comment or "")
            self.spark.catalog.recoverPartitions(fq)
        else:
            # the schema is known: registering it spares footer inference
            self.spark.catalog.createTable(fq, path=self.path(layer, name), source="parquet",
                                           schema=schema, description=comment or "")

    def append_partition(self, df: DataFrame, layer: str, name: str, *partition: str, comment: str | None = None) -> None:
        """Replace only the partitions of ``partition`` present in ``df``."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
           .partitionBy(*partition).parquet(self.path(layer, name)))
        if self.register and not self._is_ours(layer, name) and self.read(layer, name) is not None:
            self._register(layer, name, comment, True, df.schema)
        self._refresh_partitions(layer, name)

    def empty_partition(self, layer: str, name: str, **partition: str) -> None:
        """Take all rows from one partition, given as all its columns in order; its folder keeps a file without rows."""
        columns = self.read(layer, name).drop(*partition).schema
        folder = "/".join(f"{column}={value}" for column, value in partition.items())
        (self.spark.createDataFrame([], columns).write.mode("overwrite")
         .parquet(f"{self.path(layer, name)}/{folder}"))
        self._refresh_partitions(layer, name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a report under a name without materialising it (a session view)."""
    df.createOrReplaceTempView(name)
    return df
