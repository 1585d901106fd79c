"""Tables that change together, by numbered commits.

A warehouse is one folder.  A load writes its rows into new data folders, which nobody
reads yet.  Its commit is one small file with the next free number: it names, for every
table and part (a load month, a trip date), the data folders that hold that part from
now on.  So readers see a load in all its tables or in none, a replaced part is never
half there, and parts that a load leaves alone keep their files.

A load builds on the commit that was the newest when it began.  If another load
publishes first, the number is taken and the commit fails: nothing is lost or stored
twice, and the load runs again.  A load that dies leaves folders that nobody names.

Commits rely on renames being atomic, as on HDFS and local disks.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE, PART = "in_table", "in_part"      # folder names below a data folder
_COMMIT = re.compile(r"\d{12}")


class ConflictError(RuntimeError):
    """Another load published first; this one has to run again."""


@dataclass(frozen=True)
class Table:
    """A declared table: its name, columns, and the column whose values are its parts."""
    name: str
    schema: T.StructType = field(hash=False)
    part: str


class Warehouse:
    """The tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [x.getPath().getName() for x in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _state(self, number: int) -> dict:
        stream = self._fs.open(self._path(f"{self.path}/commits/{number:012d}/state.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def newest(self) -> int:
        """The number of the last commit; 0 if there is none."""
        return max([int(x) for x in self._names(f"{self.path}/commits") if _COMMIT.fullmatch(x)] + [0])

    def begin(self) -> "Change":
        """A load on top of the newest commit."""
        number = self.newest()
        return Change(self, number, self._state(number)["tables"] if number else {})

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """A table's rows as of the newest commit, or those of some parts."""
        return self.begin().read(table, parts)

    def _publish(self, number: int, tables: dict) -> None:
        token = uuid.uuid4().hex
        draft = f"{self.path}/commits/_draft-{token}"
        stream = self._fs.create(self._path(f"{draft}/state.json"), False)
        stream.write(json.dumps({"by": token, "tables": tables}, sort_keys=True).encode())
        stream.close()
        target = f"{self.path}/commits/{number:012d}"
        # Onto a taken number a rename fails, or moves the draft inside; only the winner's file lies on top.
        if not self._fs.exists(self._path(target)):
            self._fs.rename(self._path(draft), self._path(target))
        if not self._fs.exists(self._path(target)) or self._state(number)["by"] != token:
            raise ConflictError(f"another load of {self.path} published first; run this one again")


class Change:
    """A load under way.  It reads the commit it began with and its own writes; :meth:`commit` publishes these."""

    def __init__(self, warehouse: Warehouse, number: int, tables: dict):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.number = number
        self._tables = copy.deepcopy(tables)
        self._written: list[str] = []

    def parts(self, table: Table) -> dict[str, dict]:
        """Each part's record: its ``folders``, and what loads noted about it."""
        return self._tables.get(table.name, {})

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        records = self.parts(table)
        wanted = records if parts is None else [p for p in parts if p in records]
        folders = [f"{self.warehouse.path}/{folder}" for p in wanted for folder in records[p]["folders"]]
        if not folders:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def stored_bytes(self, table: Table, parts: Iterable[str]) -> int:
        """The size of some parts' files."""
        records, warehouse = self.parts(table), self.warehouse
        return sum(warehouse._fs.getContentSummary(warehouse._path(f"{warehouse.path}/{folder}")).getLength()
                   for p in parts if p in records for folder in records[p]["folders"])

    def write(self, rows: DataFrame, part: str, table: Column | str) -> dict[str, dict[str, str]]:
        """Write rows to a new data folder; returns its folders by table and part.

        ``table`` names the table, or is a column that does so for each row: one pass can fill several.
        """
        name = f"data/{uuid.uuid4().hex}"
        self._written.append(name)
        (rows.withColumns({TABLE: F.lit(table) if isinstance(table, str) else table, PART: F.col(part).cast("string")})
         .write.partitionBy(TABLE, PART).parquet(f"{self.warehouse.path}/{name}"))
        found: dict[str, dict[str, str]] = {}
        for folder in self.warehouse._names(f"{self.warehouse.path}/{name}"):
            if folder.startswith(TABLE + "="):
                below = self.warehouse._names(f"{self.warehouse.path}/{name}/{folder}")
                found[folder.split("=", 1)[1]] = {x.split("=", 1)[1]: f"{name}/{folder}/{x}" for x in sorted(below)}
        return found

    def replace(self, table: Table, parts: Iterable[str], folders: dict[str, str]) -> None:
        """``parts`` hold exactly ``folders`` from now on; one without a folder is empty."""
        records = self._tables.setdefault(table.name, {})
        for part in {*parts, *folders}:
            records[part] = {"folders": [folders[part]] if part in folders else []}

    def append(self, table: Table, folders: dict[str, str]) -> None:
        """Add ``folders`` to what their parts hold."""
        records = self._tables.setdefault(table.name, {})
        for part, folder in folders.items():
            records.setdefault(part, {"folders": []})["folders"].append(folder)

    def clear(self, table: Table) -> None:
        """The table exists and is empty."""
        self._tables[table.name] = {}

    def drop_parts(self, table: Table, parts: Iterable[str]) -> None:
        for part in parts:
            self.parts(table).pop(part, None)

    def note(self, table: Table, part: str, **facts) -> None:
        """Keep facts about a part, such as its row count, with the commit."""
        self.parts(table)[part].update(facts)

    def commit(self) -> int:
        """Publish; returns the commit's number.  Fails with :class:`ConflictError` if another load was faster."""
        self.warehouse._publish(self.number + 1, self._tables)
        return self.number + 1

    def discard(self) -> None:
        """Remove the data folders that this load wrote and did not publish."""
        for name in self._written:
            self.warehouse._fs.delete(self.warehouse._path(f"{self.warehouse.path}/{name}"), True)
        self._written.clear()


def run_change(warehouse: Warehouse, load: Callable[[Change], object], attempts: int = 1):
    """Run ``load`` on a new change and publish it; returns what it returned.

    A load that fails publishes nothing.  After a conflict it starts over on the
    newest commit, up to ``attempts`` times in all.
    """
    for attempt in range(1, attempts + 1):
        change = warehouse.begin()
        try:
            result = load(change)
            change.commit()
            return result
        except ConflictError:
            change.discard()
            if attempt == attempts:
                raise
        except Exception:
            change.discard()
            raise
