"""Token ids of a corpus in compact files, in ascending order of document.

A store is a folder with three Parquet tables:

- ``code``: ``id`` and ``length``, the code length of every id that occurs. The codes follow
  from the lengths (canonical Huffman code), which follow from the counts of all ids.
- ``blocks``: whole documents, some tens of thousands of ids to a row: ``part`` and ``start``
  (the task that wrote it, and that task's ids before it), ``doc_ids``, ``sizes`` (ids of each
  document), ``bits`` and ``checkpoints`` (the bit at which every 128th id starts, 64-bit
  little-endian). Each block is decoded by itself.
- ``parts``: ``part`` and ``before``, the ids in all parts before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import huffman
from ledgerlens.llm.batches import map_texts
from ledgerlens.session import passing_folder

BLOCK_IDS = 1 << 17


def tokenised(docs: DataFrame, tokenizer_file: str, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 16-bit where all ids fit, else 32-bit) of every row."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from ledgerlens.llm.batches import bounded
        from ledgerlens.llm.token_ids import word_tokenizer

        tokenizer = word_tokenizer(tokenizer_file)
        for batch in bounded(batches):
            ids, ends = tokenizer.encode(batch.column(1))
            data = ids.astype(tokenizer.id_type).tobytes()
            width = tokenizer.id_type.itemsize
            rows = pa.array([data[a * width : b * width] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "ids"])

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return map_texts(picked, run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary")


def _id_counts(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    """How often each id occurs in all documents; as long as the largest id asks for."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                more = np.bincount(np.frombuffer(row.as_buffer(), id_type))
                if len(more) > len(counts):
                    counts, more = more, counts
                counts[: len(more)] += more
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], ["id", "n"])

    # One row for each id of the vocabulary at most comes to the driver.
    rows = map_texts(tokens.select("ids"), run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise every row of ``docs`` and write the ids as a store in the new folder ``folder``.

    Every document ends with its end id; a null text has only that. Null ids come first, and
    repeated rows are stored each.
    """
    from ledgerlens.llm.token_ids import WordTokenizer

    spark = docs.sparkSession
    id_type = WordTokenizer(tokenizer_file).id_type
    # Ids need about ten bits of their sixteen, which this codec gets near.
    raw = passing_folder(spark, "tokens")
    tokenised(docs, tokenizer_file, id_column, text_column).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.parquet(raw)
    lengths = huffman.code_lengths(_id_counts(tokens, id_type))
    used = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "id int, length int").coalesce(1).write.parquet(f"{folder}/code")
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        codes = huffman.canonical_codes(lengths)
        part, start = TaskContext.get().partitionId(), 0
        docs, rows, held = [], [], 0

        def block(doc_type: pa.DataType) -> pa.RecordBatch:
            nonlocal docs, rows, held, start
            bits, checkpoints = huffman.encode(np.concatenate(rows), lengths, codes)
            values = [part, start, docs, [len(r) for r in rows], bits, checkpoints.astype("<i8").tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.list_(doc_type), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            start += held
            docs, rows, held = [], [], 0
            names = ["part", "start", "doc_ids", "sizes", "bits", "checkpoints"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        doc_type = None
        for batch in batches:
            doc_type = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                rows.append(np.frombuffer(ids.as_py(), id_type))
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield block(doc_type)
        if rows:
            yield block(doc_type)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = map_texts(
        ordered, run, f"part int, start bigint, doc_ids array<{kind}>, sizes array<bigint>, bits binary, checkpoints binary"
    )
    blocks.write.parquet(f"{folder}/blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(sizes).alias("n"))
    # One row for each task that wrote blocks.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are unsigned 32-bit little-endian.
    """
    code = spark.read.parquet(f"{folder}/code").collect()  # one row for each id of the vocabulary at most
    lengths = np.zeros(max((r["id"] for r in code), default=-1) + 1, np.uint8)
    for row in code:
        lengths[row["id"]] = row["length"]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        decoder = huffman.Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                start, docs, sizes, bits, checkpoints = (batch.column(c)[i] for c in range(5))
                sizes = np.array(sizes.as_py(), np.int64)
                ids = decoder.decode(bits.as_py(), np.frombuffer(checkpoints.as_py(), "<i8"), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                rows = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                starts = pa.array(start.as_py() + ends - sizes, pa.int64())
                yield pa.RecordBatch.from_arrays([docs.values, starts, pa.array(rows, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each task that wrote blocks, so it stays small next to any block.
    placed = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    picked = placed.select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "bits", "checkpoints")
    return map_texts(picked, run, f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, start bigint, ids binary")
