"""Parquet table storage: versioned snapshots and the append-only raw table.

A snapshot table is a folder holding one sub-folder per written version,
``v=<version>``, and a ``_commits`` folder with one empty marker per
finished version. A version becomes visible only when its marker exists,
so readers never see a half-written rewrite, and a rewrite never has to
delete the previous copy. Versions sort by write time.

The raw table is append-only: every load writes a new sub-folder and a
commit marker, and a reader takes the union of all committed loads.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.session import new_work_dir

RAW_SCHEMA = "row_number int, raw_line string, source_file string, ingested_at timestamp_ntz"


def schema_fields(schema: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL schema string; commas inside brackets are kept."""
    fields, depth, current = [], 0, ""
    for ch in schema + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            if current.strip():
                name, kind = current.strip().split(" ", 1)
                fields.append((name, kind.strip()))
            current = ""
        else:
            current += ch
    return fields


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Entry names directly inside ``path`` with their sizes (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return {}
    return {status.getPath().getName(): status.getLen() for status in fs.listStatus(jpath)}


def write_stamp(spark: SparkSession, path: str) -> str:
    """When the table at ``path`` was last written: the time and size of its file, or of a folder's ``_SUCCESS`` file.

    Looks at one file, however many the table has. A folder without the file has no stamp.
    """
    fs, jpath = _fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        fs, jpath = _fs(spark, f"{path}/_SUCCESS")
        if not fs.exists(jpath):
            return ""
    status = fs.getFileStatus(jpath)
    return f"{status.getModificationTime()}-{status.getLen()}"


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


STAMP = "%Y%m%dT%H%M%S%f"


def new_version_id(at: dt.datetime | None = None) -> str:
    """A unique version name that sorts by its time (UTC, by default now)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return f"{at.strftime(STAMP)}-{uuid.uuid4().hex[:8]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the shared work folder and read it back from there."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class TableStore:
    """Named snapshot tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        return list_names(self.spark, f"{self.table_path(name)}/_commits")

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.table_path(name)}/v={versions[-1]}"

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        range_by: Sequence[Column] = (),
        sort_within: Sequence[Column] = (),
    ) -> str:
        """Write ``df`` as the new current version of ``name`` and return its path.

        ``range_by`` range-partitions before writing, so a large split (one
        busy year) spreads over many tasks while each task still writes few
        folders; ``sort_within`` orders rows inside every written file.
        """
        version = new_version_id()
        path = f"{self.table_path(name)}/v={version}"
        out = df
        if range_by:
            out = out.repartitionByRange(*range_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        touch(self.spark, f"{self.table_path(name)}/_commits/{version}")
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def publish(self, tables: dict[str, list[str]], as_of: dt.date) -> None:
        """Record the versions that make up each table at ``as_of`` as one published set.

        Readers of published tables then see all of them as the same refresh
        left them, never a mix of two refreshes.
        """
        body = json.dumps({"as_of": as_of.isoformat(), "tables": tables}, sort_keys=True)
        write_text(self.spark, f"{self.root}/_releases/{new_version_id()}.json", body)

    def _release(self) -> dict:
        releases = [n for n in list_names(self.spark, f"{self.root}/_releases") if n.endswith(".json")]
        return json.loads(read_text(self.spark, f"{self.root}/_releases/{releases[-1]}")) if releases else {}

    def published_versions(self) -> dict[str, list[str]]:
        """The versions that make up each published table (empty before the first refresh)."""
        return self._release().get("tables", {})

    def published_as_of(self) -> dt.date | None:
        """The date whose figures are published."""
        release = self._release()
        return dt.date.fromisoformat(release["as_of"]) if release else None

    def read_versions(self, name: str, versions: Sequence[str], schema: str | None = None) -> DataFrame:
        """The rows of several versions of ``name`` together."""
        root = self.table_path(name)
        reader = self.spark.read.option("basePath", root)
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{root}/v={v}" for v in versions]).drop("v")

    def read_published(self, name: str, schema: str | None = None) -> DataFrame:
        """``name`` as the latest published refresh left it."""
        versions = self.published_versions()
        if name not in versions:
            raise FileNotFoundError(f"table {name!r} is not in a published refresh under {self.root}")
        return self.read_versions(name, versions[name], schema)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    length = fs.getFileStatus(jpath).getLen()
    if length == 0:
        return ""
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class AppendTable:
    """An append-only table made of committed loads.

    Each load writes its rows to a new folder ``load=<load id>__<attempt>``
    (an attempt is named by the load's time) and then commits by creating the marker ``_loads/<load id>__<attempt>``.
    Readers see committed loads only. A load id that is already committed
    is skipped, so replaying a load (a retried stream batch, a re-sent
    file) adds nothing, and nothing is ever deleted. An existing Parquet
    table can be attached as a load without copying it; its marker then
    holds that table's path.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = tuple(name for name, _ in schema_fields(schema)) if schema else ()

    def committed(self) -> dict[str, str]:
        """Committed load ids mapped to the folder that holds their rows."""
        markers = list_sizes(self.spark, f"{self.root}/_loads")
        chosen: dict[str, str] = {}
        for marker in sorted(markers):
            load_id, _, _attempt = marker.rpartition("__")
            if load_id and (load_id not in chosen or marker < chosen[load_id]):
                chosen[load_id] = marker
        loads = {}
        for load_id, marker in chosen.items():
            target = read_text(self.spark, f"{self.root}/_loads/{marker}").strip() if markers[marker] else ""
            loads[load_id] = target or f"{self.root}/load={marker}"
        return loads

    def append(self, rows: DataFrame, load_id: str | None = None, at: dt.datetime | None = None) -> str:
        """Append ``rows`` as one load at a time and return its id (no-op if already committed)."""
        load_id = load_id or new_version_id()
        if load_id in self.committed():
            return load_id
        marker = f"{load_id}__{new_version_id(at)}"
        selected = rows.select(*self.columns) if self.columns else rows
        selected.write.mode("errorifexists").parquet(f"{self.root}/load={marker}")
        touch(self.spark, f"{self.root}/_loads/{marker}")
        return load_id

    def attach(self, path: str, load_id: str | None = None, at: dt.datetime | None = None) -> str:
        """Commit an existing Parquet table at ``path`` as one load, without copying it."""
        load_id = load_id or new_version_id()
        if load_id not in self.committed():
            write_text(self.spark, f"{self.root}/_loads/{load_id}__{new_version_id(at)}", path)
        return load_id

    def read(self) -> DataFrame:
        paths = sorted(self.committed().values())
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no committed load under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self._rows(paths)

    def read_load(self, load_id: str) -> DataFrame:
        """The rows of one committed load."""
        return self._rows([self.committed()[load_id]])

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        frame = self.spark.read.parquet(*paths)
        if self.schema is None:
            return frame
        return frame.select(*[F.col(c).cast(t).alias(c) for c, t in schema_fields(self.schema)])


class RawTable(AppendTable):
    """The append-only table of raw sale lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, RAW_SCHEMA)

    def attach(self, path: str, load_id: str | None = None, at: dt.datetime | None = None) -> str:
        """As for any table; the load's time is that of the latest row at ``path``."""
        if load_id in self.committed():
            return load_id
        return super().attach(path, load_id, at or self.spark.read.parquet(path).agg(F.max("ingested_at")).first()[0])

    def latest_ingested_at(self) -> dt.datetime | None:
        """The time of the latest load, taken from the names of the commit markers."""
        stamps = [marker.rpartition("__")[2].split("-")[0] for marker in list_names(self.spark, f"{self.root}/_loads")]
        return max((dt.datetime.strptime(stamp, STAMP) for stamp in stamps), default=None)
