"""The layered warehouse: raw, staging and mart tables stored as Parquet.

Tables live under a root folder given by the caller (a shared file system or
object store), ``<root>/<layer>/<table>``, and are registered in the
session catalog as ``<layer>.<table>`` so that ad-hoc SQL can use them. The
catalog is re-registered from the paths when a new session opens a table,
so stored rows never depend on one session's catalog.

A table is replaced in one step. Each replacement is written to a version folder
of its own, and the last version whose write has ended (which Spark marks with a
``_SUCCESS`` file) is the table. A stopped write therefore leaves the former
content in place, and readers never see half of a new one.

Several tables can change together (``together``). Their version folders then
bear the name of a group, and count only once ``<root>/_groups/<group>`` exists.
This one small file is the commit: before it, readers find all former tables,
after it all new ones.

Superseded versions stay, for readers that have them open. ``remove_old_versions``
deletes those that the same ``Warehouse`` object has written, and returns the
others, which the owner of the warehouse may remove.

Warehouses that share a catalog need a ``namespace`` each. It goes before the
layer (``trial_mart.<table>``), so a trial run does not take the names that
readers of another warehouse use.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

LAYERS = ("raw", "staging", "mart")
VERSION = "version-"


def default_root(spark: SparkSession, name: str) -> str:
    """A warehouse root named ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "ledgerline", name)


def _number(version: str) -> int:
    return int(version.removeprefix(VERSION).partition(".")[0])


class Warehouse:
    """Reads and writes the layered tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._group: str | None = None
        self._grouped: list[tuple[str, str]] = []
        self._written: set[str] = set()

    def with_session(self, spark: SparkSession) -> Warehouse:
        """The same warehouse as another session sees it."""
        return Warehouse(spark, self.root, self.namespace)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Tables replaced inside the block change for all readers at once, when it ends.

        Inside, this object reads its own new tables. If the block fails, all
        tables stay as they were. A block inside another belongs to the outer one.
        """
        if self._group:
            yield
            return
        self._group, self._grouped = uuid.uuid4().hex, []
        try:
            yield
            path, files = self._path(f"{self.root}/_groups/{self._group}")
            files.create(path, False).close()
            changed = self._grouped
        finally:
            self._group = None
        for layer, table in changed:
            self.register(layer, table)

    def _path(self, location: str):
        """A location and its file system, as Hadoop sees them."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def database(self, layer: str) -> str:
        """Catalog name of a layer."""
        return f"{self.namespace}_{layer}" if self.namespace else layer

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layers(self) -> None:
        """Ensure the three namespaces exist (idempotent)."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")

    def register(self, layer: str, table: str) -> str:
        """Point the catalog name ``<layer>.<table>`` at this warehouse's stored table.

        The table is external (it has an explicit location), so replacing the
        catalog entry never touches stored files. A managed table of that name
        is someone else's and would lose its files, so it is refused.
        """
        self.create_layers()
        name = f"{self.database(layer)}.{table}"
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; give this warehouse a namespace of its own")
        location = self.current(layer, table)
        if catalog.tableExists(name) and self.spark.table(name).schema == self.spark.read.parquet(location).schema:
            # the name never goes missing for its readers
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        return name

    def _versions(self, location: str) -> dict[str, bool]:
        """Version folders under ``location`` from old to new, and whether each is complete."""
        path, files = self._path(location)
        if not files.exists(path):
            return {}
        names = [f.getPath().getName() for f in files.listStatus(path)]
        names = sorted((n for n in names if n.startswith(VERSION)), key=_number)
        return {n: self._complete(f"{location}/{n}") for n in names}

    def _complete(self, version: str) -> bool:
        _, _, group = version.rpartition("/")[2].partition(".")
        committed = not group or group == self._group or self._exists(f"{self.root}/_groups/{group}")
        return committed and self._exists(f"{version}/_SUCCESS")

    def _exists(self, location: str) -> bool:
        path, files = self._path(location)
        return files.exists(path)

    def current(self, layer: str, table: str) -> str | None:
        """Folder of the table's last complete version, if it has any."""
        location = self.location(layer, table)
        complete = [n for n, done in self._versions(location).items() if done]
        return f"{location}/{complete[-1]}" if complete else None

    def _next(self, layer: str, table: str) -> str:
        location = self.location(layer, table)
        number = max(map(_number, self._versions(location)), default=0) + 1
        if not self._group:
            return f"{location}/{VERSION}{number}"
        self._grouped.append((layer, table))
        return f"{location}/{VERSION}{number}.{self._group}"

    def versions(self, layer: str, table: str) -> list[str]:
        """Folders of the table's complete versions, from old to new."""
        location = self.location(layer, table)
        return [f"{location}/{n}" for n, done in self._versions(location).items() if done]

    def tables(self) -> list[tuple[str, str]]:
        """Layer and name of every stored table."""
        found = []
        for layer in LAYERS:
            path, files = self._path(f"{self.root}/{layer}")
            names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
            found += [(layer, name) for name in sorted(names) if self.exists(layer, name)]
        return found

    def remove_old_versions(self, layer: str, table: str, keep: int = 3) -> list[str]:
        """Delete all but the last ``keep`` complete versions of a table, and what stopped writes left.

        Only folders that this object has written are deleted. Others that are
        out of use are returned; deleting them is up to the warehouse's owner.
        """
        if keep < 1:
            raise ValueError("the current version has to stay")
        location = self.location(layer, table)
        kept = set(self.versions(layer, table)[-keep:])
        foreign = []
        for name in self._versions(location):
            version = f"{location}/{name}"
            if version in kept:
                continue
            if version in self._written:
                path, files = self._path(version)
                files.delete(path, True)
                self._written.discard(version)
            else:
                foreign.append(version)
        return foreign

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        found = self.current(layer, table)
        if found is None:
            raise FileNotFoundError(f"{self.location(layer, table)} holds no complete version")
        return self.spark.read.parquet(found)

    def table(self, layer: str, table: str) -> DataFrame:
        """The stored table through the catalog, registering it first."""
        return self.spark.table(self.register(layer, table))

    def _write(self, df: DataFrame, location: str, mode: str) -> int:
        """Write and return the rows written, counted by the write itself (no second pass)."""
        observation = Observation(location)
        if mode == "errorifexists":
            self._written.add(location)
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode(mode).parquet(location)
        return int(observation.get["rows"])

    def overwrite_slice(self, df: DataFrame, layer: str, table: str, slice_name: str) -> int:
        """Replace one slice (a partition folder such as ``increment=N``) of a table."""
        return self._write(df, self.location(layer, f"{table}/{slice_name}"), "overwrite")

    def stage(self, df: DataFrame, run: str, name: str) -> tuple[str, int]:
        """Write a run's private, unregistered copy; returns (location, rows)."""
        location = self.location("_incoming", f"{run}/{name}")
        return location, self._write(df, location, "overwrite")

    def discard_stage(self, run: str) -> None:
        """Delete the private staging folder of ``run``, which that load run created itself."""
        path, files = self._path(self.location("_incoming", run))
        files.delete(path, True)

    def publish(self, df: DataFrame, layer: str, table: str) -> int:
        """Store the next version of a table, without a catalog entry; returns the rows written."""
        return self._write(df, self._next(layer, table), "errorifexists")

    def overwrite(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a table's content; returns the rows written (counted during the write)."""
        rows = self.publish(df, layer, table)
        if not self._group:
            self.register(layer, table)
        return rows

    def materialize(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace a table with a query result; later steps scan the stored table."""
        self.overwrite(df, layer, table)
        return self.table(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Append to a table, keeping stored rows; returns the rows written."""
        rows = self._write(df, self.current(layer, table) or self._next(layer, table), "append")
        self.register(layer, table)
        return rows
