"""Token ids of whole texts with a public tokenizer file, each different word encoded once."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a Python worker remembers at most, at about 40 bytes each; bounds memory, not results.
MAX_WORDS = 1 << 20
_TOGETHER = 1024
END_ID = 1
_LETTERS = np.zeros(256, bool)
_LETTERS[[*string.ascii_letters.encode()]] = True
_MARKS = b".,"


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pa.array(values))


def _split_marks(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each word without a full stop or comma that follows a letter, and that mark's place in ``_MARKS``, or -1."""
    raw = words.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"\0", np.uint8)
    last = data[ends[1:] - 1] if len(raw) else np.zeros(0, np.uint8)
    before = _LETTERS[data[np.maximum(ends[1:] - 2, 0)]] & (np.diff(ends) > 1)
    mark = np.where(before & (last == _MARKS[0]), 0, np.where(before & (last == _MARKS[1]), 1, -1))
    return pc.if_else(pa.array(mark >= 0), pc.binary_slice(raw, 0, -1), raw), mark


class WordTokenizer:
    """Encodes texts word by word with the ``tokenizers`` library.

    For tokenizers that ignore case, drop white space and never join characters across it,
    nor letters with punctuation: the ids of a text are then those of its words in turn.
    ``encode`` checks nothing of this; tests compare it with encoding whole texts.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        #: Smallest unsigned type that holds every id.
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._max_words = max_words
        # Words and their ids in two Arrow arrays, which take a small part of a dictionary's memory.
        self._words = pa.array([], pa.large_binary())
        self._ids = _lists(np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _known(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of each of the different ``words``, encoding those not remembered."""
        place = pc.index_in(words, value_set=self._words)
        unmet = place.is_null()
        if place.null_count:
            new, old = words.filter(unmet), len(self._words)
            parts = new.cast(pa.large_string()).to_pylist()
            coded = [self._encoded(parts[i : i + _TOGETHER]) for i in range(0, len(parts), _TOGETHER)]
            more = _lists(*(np.concatenate(c) for c in zip(*coded)))
            self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays([self._ids, more])
            place = pc.replace_with_mask(place, unmet, pa.array(np.arange(old, len(self._words), dtype=np.int32)))
        found = self._ids.take(place)
        if len(self._words) > self._max_words:
            # Start again from the words at hand, or from none.
            few = slice(0, self._max_words // 2)
            self._words, self._ids = pa.concat_arrays([words[few]]), pa.concat_arrays([found[few]])
        return found

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids: encoded as one text, where ids start in it tells whose they are."""
        coded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded))
        return np.diff(np.searchsorted(starts, ends), prepend=0), np.array(coded.ids, np.uint32)

    def _word_ids(self, words: pa.Array, end_id: int | None) -> pa.LargeListArray:
        """Ids of each word, and behind them those of the end of a text."""
        # Special tokens are told by their case.
        stems, mark = _split_marks(pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words)))
        # The marks' own ids come first.
        both = pa.concat_arrays([pa.array([_MARKS[:1], _MARKS[1:]], pa.large_binary()), stems]).dictionary_encode()
        known, code = self._known(both.dictionary), both.indices.to_numpy()
        known = known.take(pa.array(np.column_stack([code[2:], np.where(mark < 0, -1, code[mark])]).ravel(), mask=np.column_stack([mark < -1, mark < 0]).ravel()))
        sizes = pc.fill_null(pc.list_value_length(known), 0).to_numpy().reshape(-1, 2).sum(axis=1)
        end = [] if end_id is None else [end_id]
        return _lists(np.append(sizes, len(end)), np.append(known.flatten().to_numpy(), np.array(end, np.uint32)))

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it (one more than texts).

        A null text is empty. ``end_id`` closes each text unless it is None.
        """
        # Large offsets: a batch of very long texts can pass two gigabytes.
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        ends = split.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        codes = words.indices.to_numpy()
        if end_id is not None:  # as one more word at the end of each text
            codes = np.insert(codes, ends[1:], len(words.dictionary))
            ends += np.arange(len(ends))
        taken = self._word_ids(words.dictionary, end_id).take(pa.array(codes))
        return taken.values.to_numpy(), taken.offsets.to_numpy()[ends]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file, so that tasks share what it remembers."""
    return WordTokenizer(path)
