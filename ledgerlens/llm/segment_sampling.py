"""Sampled segmentations of texts into the pieces of a SentencePiece model, without repeats.

A text has very many ways to be cut into pieces. Under a unigram model of the pieces they form
a lattice, and this module draws the best ``k`` of them after adding Gumbel noise to their
log-probabilities: a sample without replacement. The search is best-first. The noisy value of
the best segmentation behind every branch of the lattice is drawn from the branch's total
probability, so no segmentation is built but those that are returned; the next one leaves an
earlier one at the branch with the highest value.

The public model file holds merge ranks, not probabilities. Pieces are weighed by Zipf's law on
their rank.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_texts

SAMPLES = 4
SPACE = "▁"
#: No piece crosses the start of a word or a line break, nor joins a letter with a full stop or
#: comma behind it, so texts are cut there first: ``_cut`` gives what this pattern finds.
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n](?:[^{SPACE}\n.,]+|(?<![A-Za-zÀ-ÖØ-öø-ÿ])[.,])*|{SPACE}+|\n")
_LETTERS = np.array([re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", chr(c)) is not None for c in range(257)])
#: Stands between chunks; a code point that is no character.
_END = "\U0010ffff"
#: Bytes of text to cut at a time; bounds memory only.
_BATCH_BYTES = 1 << 20


class Pieces:
    """Pieces of a model file with their log-probabilities, as a tree of characters."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [b""] * len(ids)
        self.byte_ids = [0] * 256
        normal = []
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.byte_ids[value], self.texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                normal.append(i)
                self.texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        total = math.log(sum(1 / (rank + 2.7) for rank in range(len(normal))))
        self.plant({model.id_to_piece(i): (i, -math.log(rank + 2.7) - total) for rank, i in enumerate(normal)})

    def plant(self, known: dict[str, tuple[int, float]]) -> None:
        """Build the tree from each piece's id and log-probability."""
        self.known = known
        self.longest = max(map(len, known))
        #: A character without a piece of its own is spelt in bytes, each as rare as the rarest piece.
        self.rarest = min(p for _, p in known.values())
        self.log = np.full(max(i for i, _ in known.values()) + 1, -np.inf)
        steps: dict[tuple[int, str], int] = {}
        ends = {}
        for text, (i, log) in known.items():
            self.log[i], at = log, 0
            for c in text:
                at = steps.setdefault((at, c), len(steps) + 1)
            ends[at] = i
        #: Where each character leads from the root, or -1.
        self.root = np.full(ord(_END) + 1, -1, np.int32)
        for (at, c), to in steps.items():
            if not at:
                self.root[ord(c)] = to
        keys = np.array([at << 21 | ord(c) for at, c in steps], np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], np.array(list(steps.values()))[order]
        self.piece = np.full(len(steps) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def matches(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces found in ``chars``: the place where each starts, its length and its id.

        ``chars`` ends with a mark that no piece has.
        """
        starts, lengths, ids = [], [], []
        places = np.flatnonzero(self.root[chars] >= 0)
        at = self.root[chars[places]].astype(np.int64)
        for length in range(1, self.longest + 1):
            if length > 1:
                key = at << 21 | chars[places + length - 1]
                step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                on = self.keys[step] == key
                places, at = places[on], self.next[step[on]]
            found = self.piece[at]
            is_piece = found >= 0
            starts.append(places[is_piece])
            lengths.append(np.full(len(starts[-1]), length))
            ids.append(found[is_piece])
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(ids)


class Lattices:
    """Lattices of many chunks of text side by side.

    Each chunk has a node for each character and one for its end. A branch is a piece that
    starts at a node; the branches of a node lie together, the longest first.
    """

    def __init__(self, pieces: Pieces, chunks: pa.LargeStringArray):
        # No piece has the mark between chunks, so none is found across it.
        marked = pc.binary_join_element_wise(chunks, pa.scalar(_END, chunks.type), pa.scalar("", chunks.type))
        text = str(marked.buffers()[2] or b"", "utf-8")[: int(pc.sum(pc.utf8_length(marked)).as_py() or 0)]
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = pc.utf8_length(marked).to_numpy()
        ends = np.cumsum(sizes)
        self.node = ends - sizes
        left = np.repeat(ends - 1, sizes) - np.arange(len(chars))
        self.is_end = left == 0
        start, length, piece = pieces.matches(chars)
        alone = ~self.is_end
        alone[start[length == 1]] = False
        spelt = np.flatnonzero(alone)
        price = pieces.rarest * _utf8_length(chars[spelt])
        start, length = np.concatenate([start, spelt]), np.concatenate([length, np.ones(len(spelt), np.int64)])
        score = np.concatenate([pieces.log[piece], price])
        #: Id of each branch's piece; a spelt character c is -2 - c.
        piece = np.concatenate([piece, -2 - chars[spelt]])
        # By node, the longest first; then by distance from the chunk's end, to work out each distance at one go.
        order = _by_node(start, length, len(chars))
        order = order[np.argsort(_small(left[start[order]]), kind="stable")]
        self.piece, self.start, score = piece[order], start[order], score[order]
        self.to = self.start + length[order]
        self.first = np.zeros(len(chars), np.int64)
        heads = np.flatnonzero(np.diff(self.start, prepend=-1))
        self.first[self.start[heads]] = heads
        counts = np.diff(heads, append=len(order))
        groups = np.searchsorted(left[self.start[heads]], np.arange(1, left.max(initial=0) + 2))
        # Log-probability of all that can follow each node.
        behind = np.zeros(len(chars))
        self.log, self.upto = np.empty(len(order)), np.empty(len(order))
        for begin, end in zip(groups, groups[1:]):
            if begin == end:
                continue
            a, b = heads[begin], heads[end] if end < len(heads) else len(order)
            firsts, many = heads[begin:end] - a, counts[begin:end]
            paths = score[a:b] + behind[self.to[a:b]]
            top = np.maximum.reduceat(paths, firsts)
            shares = np.exp(paths - np.repeat(top, many))
            total = np.add.reduceat(shares, firsts)
            whole = top + np.log(total)
            behind[self.start[a:b][firsts]] = whole
            self.log[a:b] = paths - np.repeat(whole, many)
            shares /= np.repeat(total, many)
            for i in range(1, int(many.max())):  # running sums within each node
                more = firsts[many > i] + i
                shares[more] += shares[more - 1]
            shares[firsts + many - 1] = 1.0
            self.upto[a:b] = shares
        #: How many branches lie together with each.
        self.count = np.repeat(counts, counts)
        #: Log-probability of all others that lie together with each.
        self.others = np.full(len(order), -np.inf)
        forks = np.flatnonzero(self.count > 1)
        with np.errstate(divide="ignore"):
            self.others[forks] = np.log(-np.expm1(np.minimum(self.log[forks], 0.0)))

    def walk(self, nodes: np.ndarray, keys: np.ndarray, places: np.ndarray, purpose: int) -> tuple[np.ndarray, np.ndarray]:
        """From each node to the end of its chunk: the branches taken, and which of ``nodes`` each belongs to."""
        steps, who = [], np.arange(len(nodes))
        counts = np.zeros(len(nodes), np.int64)
        while len(who):
            branch = self.first[nodes]
            u = _uniform(keys[who], places[who] + len(steps), purpose)
            beyond = np.flatnonzero(u > self.upto[branch])
            while len(beyond):
                branch[beyond] += 1
                beyond = beyond[u[beyond] > self.upto[branch[beyond]]]
            steps.append((who, branch))
            counts[who] += 1
            nodes = self.to[branch]
            on = ~self.is_end[nodes]
            who, nodes = who[on], nodes[on]
        begin = np.cumsum(counts) - counts
        taken = np.empty(counts.sum(), np.int64)
        for i, (who, branch) in enumerate(steps):
            taken[begin[who] + i] = branch
        return taken, np.repeat(np.arange(len(counts)), counts)


def _cut(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunks of all texts, one after the other; where each lies in its text; and how many there are up to each text's end."""
    marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    whole, sizes = "".join(marked), np.array([len(t) for t in marked], np.int64)
    chars = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    space, line, stop = chars == ord(SPACE), chars == ord("\n"), (chars == ord(".")) | (chars == ord(","))
    letter = _LETTERS[np.minimum(chars, 256)]
    begins = line.copy()
    begins[1:] |= line[:-1] | (space[1:] & ~space[:-1]) | (stop[1:] & letter[:-1])
    begins[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    places = np.flatnonzero(begins)
    marks = np.concatenate([[0], np.cumsum(_utf8_length(chars))])[np.append(places, len(chars))]
    chunks = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(marks), pa.py_buffer(whole.encode()))
    ends = np.searchsorted(places, np.cumsum(sizes))
    return chunks, places - np.repeat(np.cumsum(sizes) - sizes, np.diff(ends, prepend=0)), ends


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    """How many bytes each code point takes in UTF-8."""
    return 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)


def _by_node(start: np.ndarray, length: np.ndarray, nodes: int) -> np.ndarray:
    """Order of branches by node and falling length; no node has two of one length."""
    taken = np.bincount(start, minlength=nodes)
    free = np.cumsum(taken) - taken
    order = np.empty(len(start), np.int64)
    for n in range(int(length.max(initial=0)), 0, -1):
        own = np.flatnonzero(length == n)
        order[free[start[own]]] = own
        free[start[own]] += 1
    return order


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in 16 bits where they fit, which sort much faster."""
    return numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers


def _uniform(key: np.ndarray, place: np.ndarray, purpose: int) -> np.ndarray:
    """Numbers in (0, 1) that follow from their arguments alone."""
    with np.errstate(over="ignore"):
        x = place.astype(np.uint64)
        x *= np.uint64(0x9E3779B97F4A7C15)
        x += key + np.uint64(purpose * 0xD1B54A32D192ED03 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        x >>= np.uint64(12)
    return (x.astype(np.float64) + 0.25) * 2.0**-52


def _below(place: np.ndarray, most: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values around ``place`` that stay below ``most``; minus infinity where nothing is left."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(np.isneginf(place), -np.inf, place - np.logaddexp(place - most, np.log(-np.log(u))))


class _Path:
    """One segmentation: its branches, the log-probability up to each, and the best value behind its other branches."""

    def __init__(self, branches: np.ndarray, upto: np.ndarray, log: float, rest: np.ndarray):
        self.branches, self.upto, self.log, self.rest = branches, upto, log, rest
        self.gone: dict[int, set[int]] = {}
        self.find_top()

    def find_top(self) -> None:
        self.at = int(self.rest.argmax()) if len(self.rest) else 0
        self.top = float(self.rest[self.at]) if len(self.rest) else -math.inf


class Sampler:
    """Draws segmentations of many texts side by side."""

    def __init__(self, pieces: Pieces, texts: Sequence[str], keys: np.ndarray):
        chunks, places, ends = _cut(texts)
        chunks = chunks.dictionary_encode()
        self.lattices = Lattices(pieces, chunks.dictionary)
        self.byte_ids, self.keys = np.array(pieces.byte_ids), keys
        self.starts = np.split(self.lattices.node[chunks.indices.to_numpy()], ends[:-1])
        # Where each chunk lies in its text, to seed its draws.
        self.places = np.split(places, ends[:-1])

    def sample(self, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` different segmentations, the highest noisy value first.

        Each has its branches, log-probability and logarithm of its inclusion probability.
        """
        docs = len(self.starts)
        paths: list[list[_Path]] = [[] for _ in range(docs)]
        # The lattice as a whole has log-probability 0.
        value = -np.log(-np.log(_uniform(self.keys, np.zeros(docs, np.int64), 1)))
        # What each text does next: branches it keeps, then nodes to walk from.
        todo = [(d, np.zeros(0, np.int64), self.starts[d], self.places[d]) for d in range(docs)]
        for turn in range(k):
            if not todo:
                break
            self._draw(todo, paths, value, turn)
            todo = self._leave([t[0] for t in todo], paths, value, turn)
        return [[(path.branches, path.log, _inclusion(path.log, value[d])) for path in found] for d, found in enumerate(paths)]

    def _draw(self, todo: list[tuple], paths: list[list[_Path]], value: np.ndarray, turn: int) -> None:
        """Walk every text of ``todo`` to its end and value what it has passed by."""
        lattices, who = self.lattices, np.array([t[0] for t in todo])
        sizes = np.array([len(t[2]) for t in todo])
        walked, owner = lattices.walk(
            np.concatenate([t[2] for t in todo]), np.repeat(self.keys[who], sizes), np.concatenate([t[3] for t in todo]), 2 + 4 * turn
        )
        cuts = np.searchsorted(owner, np.cumsum(sizes))
        parts = [x for t, a, b in zip(todo, [0, *cuts[:-1]], cuts) for x in (t[1], walked[a:b])]
        branches = np.concatenate(parts)
        kept = np.array([len(t[1]) for t in todo])
        lengths = kept + np.diff(cuts, prepend=0)
        ends = np.cumsum(lengths)
        log = lattices.log[branches]
        spans = list(zip((ends - lengths).tolist(), ends.tolist()))
        # Text by text, so that no text's rounding depends on its neighbours.
        upto = np.concatenate([np.cumsum(log[a:b]) for a, b in spans])
        total = [float(upto[b - 1]) if b > a else 0.0 for a, b in spans]
        upto -= log
        place = np.arange(len(branches)) - np.repeat(ends - lengths, lengths)
        others, rest = lattices.others[branches], np.full(len(branches), -np.inf)
        # Branches that a path keeps belong to the path it left.
        open_ = np.flatnonzero((others > -np.inf) & (place >= np.repeat(kept, lengths)))
        doc = np.repeat(who, lengths)[open_]
        rest[open_] = _below(upto[open_] + others[open_], value[doc], _uniform(self.keys[doc], place[open_], 3 + 4 * turn))
        for d, (a, b), whole in zip(who.tolist(), spans, total):
            paths[d].append(_Path(branches[a:b], upto[a:b], whole, rest[a:b]))

    def _leave(self, docs: list[int], paths: list[list[_Path]], value: np.ndarray, turn: int) -> list[tuple]:
        """Branch off each text where its highest value is left; texts without any other segmentation are done."""
        lattices, jobs, behind = self.lattices, [], []
        draws = [_uniform(self.keys[docs], np.full(len(docs), i), 4 + 4 * turn) for i in (0, 1)]
        for d, aim, again in zip(docs, *(u.tolist() for u in draws)):
            old = max(paths[d], key=lambda path: path.top)
            value[d] = old.top
            if old.top == -math.inf:
                continue
            at = old.at
            branch = int(old.branches[at])
            gone = old.gone.setdefault(at, {branch})
            first, count = lattices.first[lattices.start[branch]], lattices.count[branch]
            left = [(i, math.exp(log)) for i, log in enumerate(lattices.log[first : first + count].tolist(), int(first)) if i not in gone]
            total = sum(mass for _, mass in left)
            aim *= total
            for new, mass in left:
                aim -= mass
                if aim <= 0:
                    break
            gone.add(new)
            # What is still behind this node has a lower value than what leaves it now.
            others = sum(m for i, m in left if i != new)
            behind.append((old, at, float(old.upto[at]) + math.log(others) if others > 0 else -math.inf, old.top, again))
            kept = np.append(old.branches[:at], new)
            passed = int(np.count_nonzero(lattices.is_end[lattices.to[kept]]))
            nodes, places = self.starts[d][passed:], self.places[d][passed:]
            if not lattices.is_end[lattices.to[new]]:
                nodes = np.concatenate([[lattices.to[new]], nodes[1:]])
            jobs.append((d, kept, nodes, places))
        if behind:
            place, most, u = np.array([b[2:] for b in behind]).T
            for (path, at, *_), rest in zip(behind, _below(place, most, u).tolist()):
                path.rest[at] = rest
                path.find_top()
        return jobs

    def ids(self, paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of all paths, one after the other, and where each path begins, with the end of the last."""
        found = self.lattices.piece[np.concatenate([np.zeros(0, np.int64), *paths])]
        # Characters without a piece of their own take one id for each byte.
        spelt = np.flatnonzero(found < 0)
        chars = (-2 - found[spelt]).astype("<u4")
        sizes = np.ones(len(found), np.int64)
        sizes[spelt] = _utf8_length(chars)
        ids = np.repeat(found, sizes)
        ids[ids < 0] = self.byte_ids[np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, paths)])]


def _inclusion(log: float, least: float) -> float:
    """Logarithm of the probability that a value around ``log`` is above ``least``, the highest that was not drawn."""
    if least == -math.inf:
        return 0.0
    # Of very small probabilities, 1 - exp(-x) is x.
    return log - least if log - least < -30 else math.log(-math.expm1(-math.exp(min(log - least, 700.0))))


@lru_cache(maxsize=2)
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def sample_segmentations(
    docs: DataFrame, model_file: str, samples: int = SAMPLES, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw up to ``samples`` different segmentations of every whole text.

    Returns ``doc_id``, ``sample`` (from 0, the highest noisy value first), ``ids`` (unsigned
    16-bit little-endian, 32-bit for models of more than 65,536 pieces), ``log_prob`` and
    ``log_inclusion``, the logarithm of the probability that a segmentation is in the sample
    given the highest value left out; the ratio of the two weighs it in an unbiased estimate.

    Draws follow from ``seed`` and the row's id, however rows are spread over tasks. Rows that
    repeat id and text get equal samples. A null or empty text has one segmentation, without
    pieces; a text with fewer segmentations than ``samples`` has a row for each.
    """

    def run(batches: Iterator) -> Iterator:
        from ledgerlens.llm.batches import bounded

        pieces = _pieces(model_file)
        width = np.dtype("<u2" if len(pieces.texts) <= 1 << 16 else "<u4")
        for batch in bounded(batches, max_bytes=_BATCH_BYTES):
            docs = batch.column(0).to_pylist()
            keys = np.array([zlib.crc32(f"{seed}:{d}".encode()) | zlib.crc32(f"{d}:{seed}".encode()) << 32 for d in docs], np.uint64)
            sampler = Sampler(pieces, [t or "" for t in batch.column(1).to_pylist()], keys)
            rows = [(i, n, *one) for i, found in enumerate(sampler.sample(samples)) for n, one in enumerate(found)]
            index, number, paths, log, inclusion = list(zip(*rows)) or [()] * 5
            ids, marks = sampler.ids(paths)
            marks = pa.py_buffer((marks * width.itemsize).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(paths), [None, marks, pa.py_buffer(ids.astype(width))])
            arrays = [pa.array(number, pa.int32()), packed, pa.array(log, pa.float64()), pa.array(inclusion, pa.float64())]
            names = ["doc_id", "sample", "ids", "log_prob", "log_inclusion"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(index, pa.int64())), *arrays], names)

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return map_texts(picked, run, f"doc_id {kind}, sample int, ids binary, log_prob double, log_inclusion double")


def decode(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` (as ``sample_segmentations`` returns it) with ``text``, its pieces put together, in place of ``ids``.

    The model's mark for a space reads as a space, also where the text itself had that mark.
    """
    place = segmented.columns.index("ids")

    def run(batches: Iterator) -> Iterator:
        from ledgerlens.llm.batches import bounded

        pieces = _pieces(model_file)
        width, n = np.dtype("<u2" if len(pieces.texts) <= 1 << 16 else "<u4"), len(pieces.texts)
        # Every text opens with a space that is not its own, so each piece is there without it too.
        texts = pa.array([*pieces.texts, *(t[1:] for t in pieces.texts)], pa.large_binary())
        for batch in bounded(batches, place):
            packed = batch.column(place).cast(pa.large_binary())
            _, offsets, data = packed.buffers()
            ends = np.frombuffer(offsets, np.int64)[packed.offset : packed.offset + len(packed) + 1] // width.itemsize
            ids = np.frombuffer(data or b"", width)[ends[0] : ends[-1]].astype(np.int64)
            ends = ends - ends[0]
            ids[ends[:-1][np.diff(ends) > 0]] += n
            # Texts lie one behind the other in what is taken, and so are cut out by their ends alone.
            taken = texts.take(pa.array(ids))
            marks = np.frombuffer(taken.buffers()[1], np.int64)[ends] if len(ids) else ends
            whole = pa.LargeStringArray.from_buffers(len(packed), pa.py_buffer(marks), taken.buffers()[2])
            columns = [*batch.columns[:place], whole.cast(pa.string()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:place], "text", *batch.schema.names[place + 1 :]])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in segmented.schema]
    return map_texts(segmented, run, ", ".join(kinds))
