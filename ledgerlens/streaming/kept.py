"""Kept tables advanced once per micro-batch and published by a small commit log.

A kept table is a set of *parts*, each a parquet folder written by some batch:

- a whole table (``all``), replaced when its content cannot be split;
- append-only *segments* (``s<batch>``), one per batch that added rows;
- *buckets* (``b<k>``): rows whose key hashes to bucket k. A batch rewrites only the
  buckets its keys fall in and leaves the others where they are, so its cost follows
  the batch, not the whole history.

A batch writes its new parts first and then adds one commit record naming every
table's parts; readers follow the newest record, so a batch is visible whole or not
at all. A batch id that already has a record is skipped, which makes a replay after a
restart a no-op: nothing is lost or applied twice. Records are small files in folders of
a thousand, found by name, so reading the newest costs the same after any number of
batches. ``compact`` rewrites a table's current rows into one set of parts, and
``compact_segments`` does so once enough segments have gathered.
Nothing is deleted; superseded parts stay until an operator prunes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import file_system

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
MAX_SEGMENTS = 16
_RECORDS_PER_FOLDER = 1000


class KeptState:
    """Named tables under ``root`` that advance together, batch by batch."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.buckets = buckets
        self._commits = f"{self.root}/_commits"

    # The commit log ------------------------------------------------------------------

    def open(self) -> "KeptState":
        """Make sure the log exists; a record for batch -1 names no tables."""
        if self._newest() is None:
            self._append(-1, {})
        return self

    def _append(self, batch_id: int, tables: dict) -> None:
        """Add one commit record, whole or not at all; among equal batch ids the later one wins."""
        number = int(batch_id) + 1
        folder = f"{self._commits}/{number // _RECORDS_PER_FOLDER:012d}"
        name = f"{number:015d}-{time.time_ns():020d}.json"
        fs, staged = file_system(self.spark, f"{self._commits}/_staged-{uuid.uuid4().hex}")
        _, final = file_system(self.spark, f"{folder}/{name}")
        stream = fs.create(staged, False)
        try:
            stream.write(bytearray(json.dumps({"batch_id": int(batch_id), "tables": tables}).encode()))
        finally:
            stream.close()
        fs.mkdirs(final.getParent())
        if not fs.rename(staged, final):
            raise OSError(f"the record of batch {batch_id} could not be put in place")

    def _newest(self) -> str | None:
        """Path of the newest record: the last name in the last folder."""
        at = self._commits
        for _ in range(2):
            fs, path = file_system(self.spark, at)
            names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
            names = [n for n in names if not n.startswith("_")]
            if not names:
                return None
            at = f"{at}/{max(names)}"
        return at

    def _latest(self) -> dict:
        fs, path = file_system(self.spark, self._newest())
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _tables(self) -> dict[str, dict[str, str]]:
        return self._latest()["tables"]

    def last_batch(self) -> int:
        return int(self._latest()["batch_id"])

    def seen(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def publish(self, batch_id: int, changes: dict[str, dict[str, str]]) -> None:
        """Make staged parts current with one record (a batch with no changes still counts)."""
        tables = self._tables()
        for name, parts in changes.items():
            tables[name] = {**tables.get(name, {}), **parts}
        self._append(batch_id, tables)

    # Reading -------------------------------------------------------------------------

    def parts(self, name: str) -> dict[str, str]:
        return self._tables().get(name, {})

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The committed rows of ``name``; with ``buckets``, only those buckets' rows."""
        return self.read_parts(name, self.parts(name), buckets)

    def read_parts(self, name: str, parts: dict[str, str], buckets: list[int] | None = None) -> DataFrame:
        """Rows of the given parts of ``name``, committed or only staged."""
        schema = self.schemas[name]
        by_folder: dict[str, list[int]] = {}
        whole: list[str] = []
        for part, folder in parts.items():
            if part.startswith("b"):
                k = int(part[1:])
                if buckets is None or k in buckets:
                    by_folder.setdefault(folder, []).append(k)
            elif buckets is None:
                whole.append(folder)
        frames = [self.spark.read.schema(schema).parquet(*whole)] if whole else []
        with_bucket = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
        for folder, ks in by_folder.items():
            part = self.spark.read.schema(with_bucket).parquet(folder).where(F.col(BUCKET).isin(ks))
            frames.append(part.drop(BUCKET))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # Staging -------------------------------------------------------------------------

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/v{batch_id:012d}-{uuid.uuid4().hex}"

    def bucket_of(self, keys: list[str]) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(self.buckets)).cast(T.IntegerType())

    def touched(self, df: DataFrame, keys: list[str]) -> list[int]:
        """Buckets holding the keys of ``df`` (at most ``buckets`` small integers)."""
        return sorted(r[0] for r in df.select(self.bucket_of(keys).alias(BUCKET)).distinct().collect())

    def batch_input(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch once and read it back, so that its files are parsed a single
        time however often the merge reads them."""
        folder = self._folder("_input", batch_id)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def stage_whole(self, name: str, batch_id: int, df: DataFrame) -> dict[str, str]:
        folder = self._folder(name, batch_id)
        df.select(*self.schemas[name].fieldNames()).write.parquet(folder)
        return {"all": folder}

    def stage_segment(self, name: str, batch_id: int, df: DataFrame) -> dict[str, str]:
        folder = self._folder(name, batch_id)
        df.select(*self.schemas[name].fieldNames()).write.parquet(folder)
        return {f"s{batch_id}": folder}

    def stage_buckets(self, name: str, batch_id: int, df: DataFrame, keys: list[str], buckets: list[int]) -> dict[str, str]:
        """Write the full new content of ``buckets``; each becomes a part of one folder.

        Rows of a bucket are kept together, but a large bucket is written by many tasks.
        """
        folder = self._folder(name, batch_id)
        (
            df.select(*self.schemas[name].fieldNames())
            .withColumn(BUCKET, self.bucket_of(keys))
            .hint("rebalance", BUCKET)
            .sortWithinPartitions(BUCKET)
            .write.parquet(folder)
        )
        return {f"b{k}": folder for k in buckets}

    def compact(self, name: str, keys: list[str] | None = None) -> None:
        """Rewrite the current rows of ``name`` as fresh parts and publish them.

        With ``keys`` the table becomes all of its buckets in one folder; without, one
        whole part. The record reuses the last batch id, so the stream's next batch is
        still applied exactly once.
        """
        batch_id = self.last_batch()
        rows = self.read(name)
        if keys:
            parts = self.stage_buckets(name, batch_id, rows, keys, list(range(self.buckets)))
        else:
            parts = self.stage_whole(name, batch_id, rows)
        tables = self._tables()
        tables[name] = parts
        self._append(batch_id, tables)

    def compact_segments(self, name: str) -> None:
        """Rewrite ``name`` as one part once it has more than ``MAX_SEGMENTS``."""
        if len(self.parts(name)) > MAX_SEGMENTS:
            self.compact(name)
