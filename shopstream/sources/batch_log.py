"""A table written batch by batch that others read meanwhile.

Rows go to folders that never change. A manifest lists the folders that count and the batches they hold, and each change
is a new version of it, made visible by one rename. So a reader sees whole batches only, a replayed batch
takes the place of its first write, and a reader that began before goes on with the old folders.

Folders of many batches are folded into one as they add up, so their number grows with the logarithm of the
table's age. A folder is read only if its range of positions meets the ranges asked for.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.sources.tables import hadoop_path

FAN_IN = 16  # folders of one size that are folded into the next size
MOST_RANGES = 100
VERSIONS_PER_FOLDER = 1000

Ranges = list[tuple[int, int]]


def range_edges(blocks: DataFrame) -> DataFrame:
    """The numbers (at) where runs of neighbouring numbers in ``blocks`` (b) begin, and those next to their ends.

    A number begins a run unless the one before it is there too, so no task needs to see all of them in order.
    """
    sides = F.array(
        F.struct(F.col("b").alias("at"), F.lit(True).alias("begins"), F.lit(False).alias("ends")),
        F.struct((F.col("b") + 1).alias("at"), F.lit(False).alias("begins"), F.lit(True).alias("ends")),
    )
    found = blocks.select(F.inline(sides)).groupBy("at").agg(F.max("begins").alias("begins"), F.max("ends").alias("ends"))
    return found.where("begins != ends").select("at")


def ranges_of(rows: DataFrame, position: str, width: int) -> Ranges:
    """Ranges, ``width`` apart or more, that hold the positions of all rows; one range if they were too many."""
    blocks = rows.select(F.floor(F.expr(position) / width).alias("b")).where(F.col("b").isNotNull())
    edges = sorted(at for (at,) in range_edges(blocks).limit(2 * MOST_RANGES + 1).collect())
    if len(edges) > 2 * MOST_RANGES:
        low, high = blocks.agg(F.min("b"), F.max("b")).first()
        edges = [low, high + 1]
    return [(low * width, high * width - 1) for low, high in zip(edges[::2], edges[1::2])]


class BatchLog:
    """The log at ``root``; ``position`` is an SQL expression over its columns that gives a whole number.

    ``fold`` reduces the rows of several batches to fewer that mean the same to readers.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, position: str, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.position, self.fold = spark, root.rstrip("/"), schema, position, fold

    def add(self, rows: DataFrame, first: int, last: int | None = None, fresh: bool = False) -> None:
        """Write ``rows`` as batches ``first`` to ``last``, in place of what the log held for them.

        A write of several batches must have the batch as its position, so that single ones can be replaced later. With
        ``fresh`` nothing else stays in the log.
        """
        last = first if last is None else last
        new = self._written(rows, first, last, 0)

        def change(entries: list[dict]) -> list[dict]:
            kept = []
            for e in [] if fresh else entries:
                if e["last"] < first or e["first"] > last:
                    kept.append(e)
                elif e["first"] < first or e["last"] > last:
                    rest = {"last": first - 1} if e["last"] <= last else {"first": last + 1} if e["first"] >= first else {}
                    kept.append(e | rest | {"without": [*e["without"], [first, last]]})
            return [*kept, *new]

        self._commit(change)
        self._fold_full_sizes(first)

    def compact(self, last: int, base: DataFrame | None = None) -> None:
        """Fold all batches up to ``last``, and the rows of ``base``, into one folder; later batches stay as they are."""
        self._replace([e for e in self._manifest()[1] if e["last"] <= last], base, 1000)

    def last_batch(self) -> int:
        """The number of the last batch, -1 if there is none."""
        return max((e["last"] for e in self._manifest()[1]), default=-1)

    def read(self, first: int | None = None, last: int | None = None, near: Ranges | None = None) -> DataFrame:
        """Rows of the folders whose batches lie in ``first`` .. ``last``, at positions in the ranges ``near``."""
        return self._rows([
            e for e in self._manifest()[1]
            if (first is None or e["first"] >= first) and (last is None or e["last"] <= last)
            and (near is None or any(low <= e["high"] and e["low"] <= high for low, high in near))
        ], near)

    def _rows(self, entries: list[dict], near: Ranges | None = None) -> DataFrame:
        def scan(paths: list[str]) -> DataFrame:
            rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
            return rows if near is None else rows.where(self._within(near))

        rows = scan([e["path"] for e in entries if not e["without"]])
        for e in entries:
            if e["without"]:
                rows = rows.unionByName(scan([e["path"]]).where(~self._within(e["without"])))
        return rows

    def _within(self, ranges: Ranges):
        within = F.lit(False)
        for low, high in ranges:
            within = within | F.expr(self.position).between(low, high)
        return F.coalesce(within, F.lit(False))

    def _written(self, rows: DataFrame, first: int, last: int, size: int) -> list[dict]:
        path = f"{self.root}/batches/{first}-{last}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(path)
        position = F.expr(self.position)
        n, low, high = self.spark.read.schema(self.schema).parquet(path).agg(F.count("*"), F.min(position), F.max(position)).first()
        # Rows without a position are found only by readers that ask for all.
        low, high = (0, -1) if low is None else (low, high)
        return [{"first": first, "last": last, "low": low, "high": high, "path": path, "size": size, "without": []}] if n else []

    def _fold_full_sizes(self, before: int) -> None:
        """Fold folders of one size where enough have added up; a batch that may still be replayed stays apart."""
        size = 0
        while len(full := [e for e in self._manifest()[1] if e["size"] == size and e["last"] < before]) >= FAN_IN:
            self._replace(full, None, size + 1)
            size += 1

    def _replace(self, entries: list[dict], base: DataFrame | None, size: int) -> None:
        rows = self._rows(entries)
        if base is not None:
            rows = rows.unionByName(base.select(*self.schema.names))
        rows = self.fold(rows).repartitionByRange(F.expr(self.position)).sortWithinPartitions(F.expr(self.position))
        first, last = min((e["first"] for e in entries), default=-1), max((e["last"] for e in entries), default=-1)
        new, old = self._written(rows, first, last, size), {e["path"] for e in entries}
        self._commit(lambda now: [*new, *(e for e in now if e["path"] not in old)])

    def _newest(self) -> int:
        """Number of the newest manifest, or 0."""
        folder, fs = hadoop_path(self.spark, f"{self.root}/manifests")
        names = lambda path: sorted((s.getPath().getName() for s in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
        for thousand in names(folder):
            for name in names(hadoop_path(self.spark, f"{self.root}/manifests/{thousand}")[0]):
                if name.endswith(".json") and not name.startswith((".", "_")):
                    return int(name.removesuffix(".json"))
        return 0

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version // VERSIONS_PER_FOLDER:09d}/{version:012d}.json"

    def _manifest(self) -> tuple[int, list[dict]]:
        version = self._newest()
        if not version:
            return 0, []
        path, fs = hadoop_path(self.spark, self._manifest_path(version))
        stream = fs.open(path)
        try:
            return version, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, change: Callable[[list[dict]], list[dict]]) -> None:
        """Make ``change`` to the manifest; if another writer was faster, make it to theirs."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        while True:
            version, entries = self._manifest()
            draft, fs = hadoop_path(self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}")
            stream = fs.create(draft, False)
            stream.write(json.dumps(change(entries)).encode())
            stream.close()
            target, _ = hadoop_path(self.spark, self._manifest_path(version + 1))
            fs.mkdirs(target.getParent())
            options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            try:
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(fs.makeQualified(draft), fs.makeQualified(target), options)
                return
            except Exception as exc:
                if "FileAlreadyExists" not in str(exc):
                    raise
