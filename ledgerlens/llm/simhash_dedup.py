"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Two fingerprints that differ in at most three bits differ in at most one bit in one of their
halves. So each half is indexed 32 times, each time with another bit left out: halves that
differ in that bit, or not at all, then have an equal entry. An equality join finds these
pairs, and the distance of the whole fingerprints decides.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts
from ledgerlens.llm.representatives import one_of_each
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialised

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text in UTF-8, over its word shingles with repeats.

    Words lie between ASCII blanks, A-Z count as a-z. A text with fewer words than a shingle
    is one shingle; without words the fingerprint is zero.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    k = min(shingle_words, len(words))
    hashes = [xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[k - 1 :])]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[i : i + _CHUNK], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row; a null text has no words."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return map_texts(picked, run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, bits bigint")


def links(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` (0 to 3) bits apart.

    ``points`` has ``bits``, each value once, and ``node``. Returns ``a`` and ``b``, the nodes
    of each pair; a pair may come twice.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one left-out bit find up to 3 differing bits")
    halves = F.array(F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(0xFFFFFFFF))
    entries = points.select("bits", "node", F.posexplode(halves).alias("half", "value")).select(
        "bits", "node", "half", "value", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("out")
    )
    mask = F.expr("shiftleft(1L, out)")
    # One long holds the half's number, the place of the bit left out, and the other 31 bits.
    key = F.shiftleft(F.col("half") * 32 + F.col("out").cast("long"), 32).bitwiseOR(F.col("value").bitwiseAND(F.bitwise_not(mask)))
    index = entries.select(key.alias("key"), "bits", "node")
    # Spark takes the index to be as small as the points it comes from, and would send it whole to
    # every executor by way of the driver; it has 64 entries for each point.
    left, right = index.alias("l"), index.hint("merge").alias("r")
    apart = F.col("l.bits").bitwiseXOR(F.col("r.bits"))
    found = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.bits") < F.col("r.bits")) & (F.bit_count(apart) <= max_distance))
    return found.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Class of near-duplicates of every row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents link where their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id that a document reaches over links, itself included.
    Equal fingerprints are merged before the search, so copies cost nothing in it.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows get
    equal results. A row with a null id takes the class of its fingerprint's other rows, or
    null where there are none. Other columns of ``docs`` play no part.
    """
    marked = materialised(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    points = materialised(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(links(points.where(F.col("node").isNotNull()), max_distance))
    classes = materialised(
        points.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-classes"
    )
    return marked.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest id, all columns as they are.

    Of rows that repeat id and text one stays, and a row without an id stays only where all
    rows of its class have none.
    """
    classes = lambda rows: near_duplicates(rows, "row", "text").select(F.col("doc_id").alias("row"), F.col("component_id").alias("class"))
    return one_of_each(docs, classes, id_column, text_column, largest=False)
