"""Subword ids of texts by byte-pair merges over flat arrays, and texts from ids.

Texts are split into words, and every new word of a batch is encoded once. All
symbols of these words lie in one array. Each merge round finds the best ranked
pair of every word, merges its occurrences from the left in all words at once,
and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space within pieces
ROUNDS = 256
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 256
_UNRANKED = np.iinfo(np.int64).max
_SHIFT = 21  # bits of a symbol: every character and piece has its own number


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_by_one)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and where each list starts in it."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int64, starts[-1]), starts


def _gather(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists of a flat array one after another, and where each ends."""
    sizes = starts[chosen + 1] - starts[chosen]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[chosen] - ends + sizes, sizes)], ends


class PieceModel:
    """The vocabulary of a byte-pair model with byte fallback, as lookup arrays.

    Symbols are numbers: the id of a piece, or the vocabulary size plus the code
    point of a character that is no piece.
    """

    def __init__(self, model: bytes) -> None:
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that keep texts as they are and put a space before them are supported")
        self.size = size = library.vocab_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        ids = range(size)
        pieces = [library.id_to_piece(i) for i in ids]
        self.raw = {int(pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        if len(self.raw) < 256:
            raise ValueError("only models with a piece for every byte are supported")
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.symbols = {p: i for i, p in enumerate(pieces) if i not in special}
        self.rank = np.array([-library.get_score(i) for i in ids], np.int64)
        self.of_character = np.arange(size, size + 0x110000)
        for piece, i in self.symbols.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self._learn_merges()
        self._learn_bytes(library, pieces, special)
        whole = "".join(self.symbols)
        breaks = "".join(c for c in "\n\t\r" if c not in whole)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + (f"|[{breaks}]" if breaks else ""))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.symbols):
            self.words = re.compile("(?s).+")
        self.forget()

    def _symbol(self, text: str) -> int | None:
        return int(self.of_character[ord(text)]) if len(text) == 1 else self.symbols.get(text)

    def _learn_merges(self) -> None:
        """Which two symbols make which piece, and which characters stand together in any piece."""
        merges, neighbours = {}, set()
        for piece, i in self.symbols.items():
            characters = self.of_character[[ord(c) for c in piece]].tolist()
            neighbours.update((a << _SHIFT) + b for a, b in zip(characters, characters[1:]))
            for k in range(1, len(piece)):
                left, right = self._symbol(piece[:k]), self._symbol(piece[k:])
                if left is not None and right is not None:
                    merges[(left << _SHIFT) + right] = i
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.neighbours = np.array(sorted(neighbours), np.int64)
        # Pieces that can at once merge further, before other pairs of their own rank.
        self.urgent = np.zeros(self.size, bool)
        for part in (self.pairs >> _SHIFT, self.pairs & ((1 << _SHIFT) - 1)):
            known = part < self.size
            part, into = part[known], self.merged[known]
            self.urgent[part[self.rank[into] <= self.rank[part]]] = True

    def _learn_bytes(self, library: SentencePieceProcessor, pieces: list[str], special: set[int]) -> None:
        """The UTF-8 bytes that every id stands for in a decoded text."""
        texts = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in special:
            texts[i] = b"" if library.is_control(i) else " ⁇ ".encode()
        for value, i in self.raw.items():
            texts[i] = bytes([value])
        self.bytes, self.byte_starts = _flat(texts)
        self.bytes = self.bytes.astype(np.uint8)
        self.spaced = np.array([p.startswith(SPACE) for p in pieces])
        self.silent = np.array([library.is_control(i) for i in range(self.size)])

    def forget(self) -> None:
        """Drop all words learnt so far."""
        self.place: dict[str, int] = {}
        self.ids = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or -1."""
        wanted = (left << _SHIFT) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words in one array, and the word each belongs to."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.of_character[letters]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # Merges never cross two characters that no piece holds side by side.
        bound = ~np.isin((symbols[:-1] << _SHIFT) + symbols[1:], self.neighbours) | (word[1:] != word[:-1])
        part = np.concatenate([[0], np.cumsum(bound)])
        place = np.arange(len(symbols))
        done = []
        for _ in range(ROUNDS):
            made = np.append(np.where(part[1:] == part[:-1], self._merge_of(symbols[:-1], symbols[1:]), -1), -1)
            rank = np.where(made >= 0, self.rank[made], _UNRANKED)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(first, append=len(part))
            best = np.minimum.reduceat(rank, first)
            active = np.repeat(best < _UNRANKED, sizes)
            if not active.all():
                done.append((place[~active], symbols[~active]))
                if not active.any():
                    return self._ordered(done, word)
                symbols, part, place, made, rank = (x[active] for x in (symbols, part, place, made, rank))
                sizes, best = sizes[best < _UNRANKED], best[best < _UNRANKED]
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            owner = part[hits]
            # Of hits that overlap in a chain, every other one merges, from the left.
            chained = (np.diff(hits, prepend=-2) == 1) & (np.diff(owner, prepend=-1) == 0)
            link = np.arange(len(hits))
            link -= np.maximum.accumulate(np.where(chained, 0, link))
            # Where a new piece may merge further at once, only the first hit of its part merges.
            leading = np.diff(owner, prepend=-1) != 0
            group = np.cumsum(leading) - 1
            hasty = np.bincount(group, self.urgent[made[hits]]) > 0
            hits = hits[(link % 2 == 0) & (leading | ~hasty[group])]
            symbols[hits] = made[hits]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            symbols, part, place = symbols[stay], part[stay], place[stay]
        borders = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for a, b in zip(borders, borders[1:]):
            kept, found = self._merge_singly(symbols[a:b].tolist())
            done.append((place[a:b][kept], np.array(found, np.int64)))
        return self._ordered(done, word)

    @staticmethod
    def _ordered(done: list[tuple[np.ndarray, np.ndarray]], word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], word[place[order]]

    def _merge_singly(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Finish one long part pair by pair: the places that stay, and their symbols.

        For parts in which each merge waits for the one before it, such as long
        runs of spaces.
        """
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < count:
                made = self.merges.get((symbols[a] << _SHIFT) + symbols[b])
                if made is not None:
                    heapq.heappush(queue, (int(self.rank[made]), a, symbols[a], symbols[b]))

        for k in range(count - 1):
            offer(k, k + 1)
        while queue:
            _, a, left, right = heapq.heappop(queue)
            b = after[a]
            if symbols[a] != left or b >= count or symbols[b] != right:
                continue
            symbols[a], symbols[b] = self.merges[(left << _SHIFT) + right], -1
            after[a] = after[b]
            if after[b] < count:
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        kept = [k for k in range(count) if symbols[k] >= 0]
        return kept, [symbols[k] for k in kept]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        symbols, word = self.merge(words)
        foreign = symbols >= self.size
        kinds, which = np.unique(symbols[foreign], return_inverse=True)
        values, starts = _flat([[self.raw[b] for b in chr(k - self.size).encode()] for k in kinds.tolist()])
        lengths = np.ones(len(symbols), np.int64)
        lengths[foreign] = np.diff(starts)[which]
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(foreign, lengths)] = _gather(values, starts, which)[0]
        sizes = np.bincount(word, lengths, len(words)).astype(np.int64)
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end."""
        if len(self.place) > CACHED_WORDS:
            self.forget()
        words = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w: None for w in chain.from_iterable(words) if w not in self.place})
        if new:
            self._learn(new)
        chosen = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64)
        ids, ends = _gather(self.ids, self.starts, chosen)
        counts = np.cumsum([len(w) for w in words])
        return np.split(ids, np.concatenate([[0], ends])[counts])[:-1]

    def decode(self, texts: list[np.ndarray]) -> list[str]:
        """The text of each array of ids.

        The space put before every text is taken off. Bytes that are no valid
        UTF-8 each become a replacement character.
        """
        found = []
        for ids in texts:
            text = _gather(self.bytes, self.byte_starts, ids)[0].tobytes().decode("utf-8", "replace-each-byte")
            heard = np.flatnonzero(~self.silent[ids])
            found.append(text[1:] if len(heard) and self.spaced[ids[heard[0]]] else text)
        return found


@lru_cache(maxsize=1)
def _model(model: bytes) -> PieceModel:
    """One vocabulary per worker process, kept between its tasks."""
    return PieceModel(model)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """The subword ids of every whole text, between the model's begin and end ids.

    Reads ``doc_id`` and ``text``; other columns play no part. Returns one row
    per input row: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit
    numbers). They equal those of the sentencepiece library without sampling.
    A null text counts as empty; empty texts have only the begin and end ids.

    ``model_file`` is read where the job is started and sent to the tasks. It
    must hold a byte-pair model with byte fallback that keeps texts as they are.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = pieces.encode(part["text"].fill_null("").to_pylist())
                ids = [np.concatenate([[pieces.begin], f, [pieces.end]]).astype("<u4").tobytes() for f in found]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of every row stand for.

    Reads and returns ``doc_id`` and ``ids`` as ``encode_pieces`` gives them.
    Null ids give an empty text.
    """
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.frombuffer(i or b"", "<u4").astype(np.int64) for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], pa.array(pieces.decode(ids), pa.string())], names=["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
