"""Scores of how much texts read like a target domain: cross-entropy difference of two language models.

A target model learns from chosen documents, a background model from all of them. Both are
bigram models over the ids of one tokenizer, so they share their vocabulary and all texts are
cut alike. Background counts are scaled to the target's size, which makes the same smoothing
mean the same in both. Each id then costs so many nats in one model and so many in the other,
and the mean difference scores the document: below zero it reads like the target.

Counts of id pairs are exact at every size of corpus. Documents are put together in blocks;
each block sends its different pairs, counted, to the shards they belong to. A shard adds up
what all blocks sent and answers each with the sums for its own pairs, so a pair that every
text has costs one entry a block. A document is scored by the counts of all others: its own
are taken out first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.llm.token_store import tokenised
from ledgerlens.session import passing_folder

#: Weight of the shorter context, in ids seen.
PRIOR = 2.0
#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 19
#: Shards of the pairs at least, and ids of the corpus for each shard beyond that.
MIN_SHARDS, SHARD_IDS = 1 << 10, 1 << 22


def pair_keys(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ids`` of all but the first id of each text, and a key of each with the id before it.

    ``starts`` has the place of each text's first id. Multiplying by an odd number is one to
    one, so different pairs have different keys, spread evenly over the type's range.
    """
    inner = np.ones(len(ids), bool)
    inner[starts] = False
    second = np.flatnonzero(inner)
    wide, factor = (np.uint32, 0x9E3779B1) if ids.dtype.itemsize == 2 else (np.uint64, 0x9E3779B97F4A7C15)
    shift = wide(8 * ids.dtype.itemsize)
    return second, (ids[second - 1].astype(wide) << shift | ids[second]) * wide(factor)


def losses(first: np.ndarray, second: np.ndarray, pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Nats that ids cost, each given the one before it.

    ``pair`` has the counts of both together in a corpus of ``total`` ids, ``first`` and
    ``second`` those of each alone. Pairs lean on their second id's share, ids on an even spread.
    """
    alone = (second + PRIOR / vocabulary) / (total + PRIOR)
    return -np.log((pair + PRIOR * alone) / (np.maximum(first, pair) + PRIOR))


def _in_blocks(tokens: DataFrame) -> DataFrame:
    """One row for each block of documents: their ids one after another, and where each ends."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from ledgerlens.llm.batches import bounded

        names = ["doc_ids", "chosen", "sizes", "ids"]

        def block(held: list) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            doc_ids, ids, chosen = (pa.concat_arrays(table.column(c).chunks) for c in range(3))
            data = ids.to_pylist()
            ends = pa.array([0, len(data)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, a) for a in (doc_ids, chosen, pa.array(map(len, data), pa.int64()))]
            return pa.RecordBatch.from_arrays([*lists, pa.array([b"".join(data)], pa.binary())], names)

        held, size = [], 0
        for batch in bounded(batches, 1, BLOCK_IDS):
            more = batch.column(1).nbytes
            if held and size + more > 2 * BLOCK_IDS:
                yield block(held)
                held, size = [], 0
            if batch.num_rows:
                held.append(batch)
                size += more
        if held:
            yield block(held)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    blocks = map_texts(tokens.select("doc_id", "ids", "chosen"), run, f"doc_ids array<{kind}>, chosen array<boolean>, sizes array<bigint>, ids binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _opened(ids: bytes, sizes: list, chosen: list, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a block, the number of ids of each document, and which documents are the target's."""
    return np.frombuffer(ids, id_type), np.array(sizes, np.int64) // id_type.itemsize, np.array(chosen, bool)


def _single_counts(blocks: DataFrame, id_type: np.dtype, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents (row 0) and in the target's (row 1)."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts = np.zeros((2, vocabulary), np.int64)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                ids, sizes, chosen = _opened(*row, id_type)
                counts[0] += np.bincount(ids, minlength=vocabulary)
                counts[1] += np.bincount(ids[np.repeat(chosen, sizes)], minlength=vocabulary)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (used, *counts[:, used])], ["id", "n", "n_target"])

    whole = np.zeros((2, vocabulary), np.int64)
    found = map_texts(blocks.select("ids", "sizes", "chosen"), run, "id bigint, n bigint, n_target bigint")
    for row in found.groupBy("id").agg(F.sum("n"), F.sum("n_target")).collect():  # the tokenizer's ids at most
        whole[:, row[0]] = row[1:]
    return whole


def _pair_counts(blocks: DataFrame, id_type: np.dtype, total: int) -> DataFrame:
    """Counts in the whole corpus of the pairs that each block has: ``block``, ``shard``, ``n`` and ``n_target``.

    A block's shards in order have the counts of its different keys in order.
    """
    bits = max(MIN_SHARDS - 1, total // SHARD_IDS).bit_length()
    key_type = np.dtype("<u4" if id_type.itemsize == 2 else "<u8")
    count_type = np.dtype("<u4" if total < 1 << 32 else "<u8")

    def send(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
            offsets = (ends * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])

        for batch in batches:
            for block, *row in zip(*(c.to_pylist() for c in batch.columns)):
                ids, sizes, chosen = _opened(*row, id_type)
                second, keys = pair_keys(ids, np.cumsum(sizes) - sizes)
                keys, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
                n_target = np.bincount(inverse[np.repeat(chosen, sizes)[second]], minlength=len(keys))
                shards, starts = np.unique(keys >> keys.dtype.type(8 * key_type.itemsize - bits), return_index=True)
                ends = np.append(starts, len(keys))
                columns = [cut(keys.astype(key_type), ends), cut(n.astype(count_type), ends), cut(n_target.astype(count_type), ends)]
                names = ["block", "shard", "keys", "n", "n_target"]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(shards), pa.int64()), pa.array(shards, pa.int64()), *columns], names)

    def add(sent):
        import pyarrow as pa

        keys, n, n_target = (sent.column(c).to_pylist() for c in ("keys", "n", "n_target"))
        ends = np.cumsum([0, *map(len, keys)]) // key_type.itemsize
        different, inverse = np.unique(np.frombuffer(b"".join(keys), key_type), return_inverse=True)
        sums = []
        for counts in (n, n_target):
            whole = np.zeros(len(different), np.int64)
            np.add.at(whole, inverse, np.frombuffer(b"".join(counts), count_type).astype(np.int64))
            answers = whole.astype(count_type)[inverse]
            sums.append(pa.array([answers[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()))
        return pa.table([sent.column("block"), sent.column("shard"), *sums], ["block", "shard", "n", "n_target"])

    sent = map_texts(blocks.select("block", "ids", "sizes", "chosen"), send, "block bigint, shard bigint, keys binary, n binary, n_target binary")
    return sent.groupBy("shard").applyInArrow(add, "block bigint, shard bigint, n binary, n_target binary")


def domain_scores(
    docs: DataFrame,
    target_ids: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every row of ``docs`` by how much it reads like those whose ids ``target_ids`` holds.

    Returns ``doc_id``, ``n_tokens`` (end id included), ``target_loss`` and
    ``background_loss`` (nats per id after the first) and ``score``, the first less the second.

    A null text is empty. Texts without a word have one id, nothing to predict, and losses and
    score of zero. An empty target scores every text by smoothing alone. Repeated rows are
    scored each; ids that ``target_ids`` repeats count once, null ids are never in the target.
    """
    from ledgerlens.llm.token_ids import WordTokenizer

    spark = docs.sparkSession
    tokenizer = WordTokenizer(tokenizer_file)
    id_type, vocabulary = tokenizer.id_type, tokenizer.size
    chosen = target_ids.select(F.col(target_ids.columns[0]).alias("doc_id")).where("doc_id is not null").distinct().withColumn("chosen", F.lit(True))
    folder = passing_folder(spark, "scored-tokens")
    # A target of any size is joined alike, so that needs measured on a small one hold for a large one.
    joined = tokenised(docs, tokenizer_file, id_column, text_column).join(chosen.hint("merge"), "doc_id", "left")
    _in_blocks(joined.withColumn("chosen", F.coalesce("chosen", F.lit(False)))).write.option("compression", "zstd").parquet(folder)
    blocks = spark.read.parquet(folder)
    singles = _single_counts(blocks, id_type, vocabulary)
    totals = singles.sum(axis=1).tolist()
    scale = totals[1] / totals[0] if totals[0] and totals[1] else 1.0
    count_type = np.dtype("<u4" if totals[0] < 1 << 32 else "<u8")
    # Two counts for each id of the tokenizer.
    shared = spark.sparkContext.broadcast(singles)

    def run(block, answers):
        import pyarrow as pa

        doc_ids = block.column("doc_ids").combine_chunks()
        doc_ids = (doc_ids.chunk(0) if isinstance(doc_ids, pa.ChunkedArray) else doc_ids).flatten()
        ids, sizes, chosen = _opened(*(block.column(c)[0].as_py() for c in ("ids", "sizes", "chosen")), id_type)
        second, keys = pair_keys(ids, np.cumsum(sizes) - sizes)
        _, pairs = np.unique(keys, return_inverse=True)
        doc = np.repeat(np.arange(len(sizes)), sizes)

        def own(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
            """How often each value occurs in its own document."""
            _, inverse, often = np.unique(owners << 32 | values, return_inverse=True, return_counts=True)
            return often[inverse]

        answers = answers.sort_by("shard")
        own_single, own_pair, of = own(ids.astype(np.int64), doc), own(pairs, doc[second]), doc[second]
        means = []
        for k, (name, part, weight) in enumerate((("n", np.ones(len(sizes), bool), scale), ("n_target", chosen, 1.0))):
            seen = np.frombuffer(b"".join(answers.column(name).to_pylist()), count_type).astype(np.int64)
            single = (shared.value[k][ids] - own_single * part[doc]) * weight
            pair = (seen[pairs] - own_pair * part[of]) * weight
            total = (totals[k] - sizes * part) * weight
            cost = losses(single[second - 1], single[second], pair, total[of], vocabulary)
            means.append(np.bincount(of, cost, len(sizes)) / np.maximum(sizes - 1, 1))
        background, target = means
        columns = [pa.array(a) for a in (sizes, target, background, target - background)]
        return pa.table([doc_ids, *columns], ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    answers = _pair_counts(blocks, id_type, totals[0])
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(run, f"doc_id {kind}, n_tokens bigint, target_loss double, background_loss double, score double")
    )
