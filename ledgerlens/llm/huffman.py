"""Canonical Huffman codes of limited length, packed and unpacked with whole-array steps."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints. All stretches of a block are decoded side by side.
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Best code length of each symbol, at most ``limit`` bits; 0 for symbols that never occur.

    Package-merge: coins of each symbol's count are paired and merged ``limit`` times over,
    and the symbol's length is the number of its coins among the cheapest. The limit is
    raised where it could not tell all symbols apart.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(n - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    packages = np.zeros(0)
    is_coin = []
    for _ in range(limit):
        both = np.concatenate([coins, packages])
        place = np.argsort(both, kind="stable")
        is_coin.append(place < n)
        both = both[place]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for coin in reversed(is_coin):
        chosen = int(coin[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes that follow from the lengths alone: ascending by length, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths.max())
        width = np.uint64(1) << (longest - lengths[order].astype(np.uint64))
        codes[order] = (np.cumsum(width) - width) >> (longest - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bits of ``ids``, first bit first, and the bit at which every ``STRIDE``-th id starts."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    if not len(ids):
        return b"", starts
    word, room = starts >> 6, 64 - (starts & 63) - size
    code = codes[ids]
    split = np.flatnonzero(room < 0)
    head = code << np.maximum(room, 0).astype(np.uint64)
    head[split] = code[split] >> (-room[split]).astype(np.uint64)
    out = np.zeros((ends[-1] >> 6) + 2, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_or.reduceat(head, first)
    # At most one code runs over the end of each word.
    out[word[split] + 1] |= code[split] << (64 + room[split]).astype(np.uint64)
    return out.astype(">u8").tobytes()[: (ends[-1] + 7) >> 3], starts[::STRIDE]


class Decoder:
    """Decodes by a table of all values that the next bits can have."""

    def __init__(self, lengths: np.ndarray):
        self._bits = max(int(lengths.max(initial=0)), 1)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        repeats = 1 << (self._bits - lengths[order].astype(np.int64))
        self._symbol = np.zeros(1 << self._bits, np.uint32)
        self._length = np.ones(1 << self._bits, np.int64)
        self._symbol[: repeats.sum()] = np.repeat(order, repeats)
        self._length[: repeats.sum()] = np.repeat(lengths[order], repeats)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids; ``checkpoints`` as ``encode`` gives them."""
        # The last stretch may be short and then reads on into these zeros.
        raw = np.frombuffer(data + bytes(STRIDE * self._bits // 8 + 8), np.uint8).astype(np.uint32)
        at = checkpoints.astype(np.int64)
        out = np.empty((len(at), STRIDE), np.uint32)
        for i in range(STRIDE if len(at) else 0):
            byte = at >> 3
            window = (raw[byte] << 24) | (raw[byte + 1] << 16) | (raw[byte + 2] << 8) | raw[byte + 3]
            value = (window >> (32 - self._bits - (at & 7)).astype(np.uint32)) & np.uint32((1 << self._bits) - 1)
            out[:, i] = self._symbol[value]
            at = at + self._length[value]
        return out.reshape(-1)[:count]
