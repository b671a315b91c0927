"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CACHED_WORDS = 800_000
TEXTS_AT_ONCE = 512
WORDS_AT_ONCE = 16_384  # words encoded in one call; the tokenizer's own results take about 1 KB each
WORD_END = r"([\pL\pN])([!-/:-@\[-`{-~])"  # a letter or digit, then ASCII punctuation
SPECIAL = "<|"  # how special tokens begin


class WordTokens:
    """Token ids of texts, looked up word by word.

    Made for vocabularies that lower-case texts and never join characters
    across white space, or a letter or digit with the punctuation after it. The
    ids of a text are then those of its parts in turn. Each part is encoded
    once and kept until ``CACHED_WORDS`` of them are known.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)  # the ids of all known words, with room for more
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Add words that are not known yet."""
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        begin = self.starts[-1]
        ends = begin + np.cumsum([len(x) for x in found])
        self.starts = np.concatenate([self.starts, ends])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(ends[-1], np.uint32)])
        self.ids[begin : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] - begin)

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text."""
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2")
        # Special tokens are found by their exact spelling, so texts that may hold one stay as written.
        parted = pc.if_else(pc.match_substring(texts, SPECIAL), texts, parted)
        for space in "\n\t\r":
            parted = pc.replace_substring(parted, space, " ")
        split = pc.split_pattern(parted, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.place) > CACHED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.place]
        for k in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[k : k + WORDS_AT_ONCE])
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        begins, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return np.split(ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())])[:-1]


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    """One table per worker process, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(tokenizer_json)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of every document, in pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; other columns play no part. ``end_id``
    follows each document's own ids. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before the piece), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). Only documents longer than
    ``capacity`` have more than one piece, and only the last may be shorter. A
    null text counts as empty and gives the end id alone.

    ``tokenizer_file`` is read where the job is started and sent to the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, found in enumerate(tokens.encode(part["text"].fill_null(""))):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(found), capacity)):
                        own = found[start : start + capacity]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(own))
                        ids.append(own.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(rows)),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )
