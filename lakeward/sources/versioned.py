"""Parquet tables that are replaced part by part, with all earlier versions kept readable.

A part is a month, a hash bucket or a delivered file. New rows are written to a fresh folder, which nobody
reads yet. Then one small file, the commit, names the folders that make up the table from now on. It
appears at once, so readers see a change whole or not at all, and a job that dies before leaves the table
as it was. Commits hold a line for each part, never for each row, and count its rows.

One job at a time may write to a table; readers need no care. Folders that no commit names any more,
or never did, stay until someone clears them away.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.context import RunContext

COMMIT_SCHEMA = (
    "version long, operation string, run_id string, user_name string, commit_us long, num_output_rows long, read_version long, "
    "columns string, parts array<struct<part: string, folder: string, rows: long>>"
)
PART = "__part"


@dataclass(frozen=True)
class Part:
    """Rows of one part, all files in ``folder``."""

    part: str
    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    number: int
    schema: StructType
    parts: tuple[Part, ...]

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


class VersionedTable:
    """The table under ``path``, which needs not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path}/commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def version(self, number: int | None = None) -> Version | None:
        """A version, by default the newest; None if there is none."""
        commits = self._commits() if number is None else self._commits().where(F.col("version") == number)
        newest = commits.orderBy(F.desc("version")).limit(1).collect()
        if not newest and number is not None:
            raise ValueError(f"{self.path} has no version {number}")
        if not newest:
            return None
        row = newest[0]
        return Version(row["version"], StructType.fromDDL(row["columns"]), tuple(Part(*part) for part in row["parts"]))

    def rows_of(self, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        wanted = None if parts is None else set(parts)
        folders = [part.folder for part in version.parts if wanted is None or part.part in wanted]
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*folders)

    def read(self, number: int | None = None) -> DataFrame:
        """All rows, as they are now or were at version ``number``."""
        version = self.version(number)
        if version is None:
            raise ValueError(f"{self.path} has no version yet")
        return self.rows_of(version)

    def stage(self, df: DataFrame, part: Column) -> list[Part]:
        """Write ``df`` split by ``part`` (text fit for a folder name) where no reader looks yet."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(f"{PART} string").parquet(folder).groupBy(PART).count().collect()
        return [Part(row[PART], f"{folder}/{PART}={row[PART]}", row["count"]) for row in written]

    def stage_one(self, df: DataFrame, name: str) -> list[Part]:
        """Write ``df`` as the part ``name``, where no reader looks yet."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return [Part(name, folder, self.spark.read.schema(df.schema).parquet(folder).count())]

    def commit(
        self, schema: StructType, parts: Iterable[Part], ctx: RunContext, replaced: Iterable[str] = (), operation: str = "WRITE", base: Version | None = None
    ) -> Version:
        """Make ``parts`` live, in place of those of the same names and of those ``replaced``; all others
        stay. ``base`` is the newest version, if the caller knows it."""
        base = base or self.version()
        new = [part for part in parts if part.rows]
        gone = {part.part for part in new} | set(replaced)
        kept = [part for part in base.parts if part.part not in gone] if base else []
        return self._publish(schema, sorted(kept + new, key=lambda part: part.part), ctx, operation, base, sum(part.rows for part in new))

    def replace(self, df: DataFrame, part: Column, ctx: RunContext, replaced: Iterable[str] = ()) -> Version:
        """Replace the parts that ``df`` has rows of; those named in ``replaced`` go even without new rows."""
        return self.commit(df.schema, self.stage(df, part), ctx, replaced)

    def restore(self, number: int, ctx: RunContext) -> Version:
        """Make the rows of version ``number`` current again, as a new version. Nothing is copied."""
        old = self.version(number)
        return self._publish(old.schema, old.parts, ctx, "RESTORE", self.version(), old.rows)

    def _publish(self, schema: StructType, parts: Iterable[Part], ctx: RunContext, operation: str, base: Version | None, rows: int) -> Version:
        version = Version(base.number + 1 if base else 0, schema, tuple(parts))
        micros = int(ctx.now.timestamp()) * 1_000_000 + ctx.now.microsecond
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        listed = [(part.part, part.folder, part.rows) for part in version.parts]
        row = (version.number, operation, ctx.run_id, ctx.actor, micros, rows, base.number if base else None, columns, listed)
        # one row gives one file; a second writer of this version fails here
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.json(f"{self.path}/commits/{version.number:012d}")
        return version

    def run_ids(self, operation: str) -> list[str]:
        """The runs that made commits of one kind, oldest first."""
        return [row["run_id"] for row in self._commits().where(F.col("operation") == operation).orderBy("version").collect()]

    def history(self) -> DataFrame:
        """One row per commit, with the columns that commit histories of other tables have."""
        return self._commits().select(
            F.lit(self.name).alias("table_name"), "version", F.timestamp_micros("commit_us").alias("commit_ts"), "operation", "user_name",
            F.to_json(F.struct("run_id", F.size("parts").alias("parts"))).alias("operation_parameters"), "num_output_rows", "read_version",
        )
