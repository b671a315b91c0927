"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical form of a URL. The states of all rules
are packed side by side into 64-bit words. One step per character shifts the
words, masks them by the rules that accept the character, and keeps the states
that stand on a wildcard, so the cost does not depend on how many rules match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, where the path starts with the rule's path."""

    text: str  # host and path, such as "example.org/private/"
    verdict: str

    @property
    def glob(self) -> str:
        """The rule over ``.host/path``; the leading dot makes subdomains and the host itself alike."""
        literal = "".join(f"\\{c}" if c in "*?\\" else c for c in self.text)
        return f"*.{literal}**"


class GlobAutomaton:
    """Matches byte strings against many globs.

    ``*`` is any run without a slash, ``**`` any run, ``?`` one character, and
    ``\\`` quotes the next character.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        accepts: list[tuple[int, list[int]]] = []  # state and the bytes that lead into it
        stays: list[tuple[int, list[int]]] = []  # state and the bytes that keep it
        self.starts, self.finals, state = [], [], 0
        for glob in globs:
            self.starts.append(state)
            quoted = False
            for at, char in enumerate(glob):
                if char == "\\" and not quoted:
                    quoted = True
                elif char == "*" and not quoted:
                    doubled = glob[at + 1 : at + 2] == "*"
                    stays.append((state, [b for b in range(256) if doubled or b != ord("/")]))
                elif char == "?" and not quoted:
                    state += 1
                    accepts.append((state, [*range(0x80), *range(0xC0, 0x100)]))
                    stays.append((state, [*range(0x80, 0xC0)]))  # the rest of a UTF-8 character
                else:
                    for byte in char.encode("utf-8", "surrogatepass"):
                        state += 1
                        accepts.append((state, [byte]))
                    quoted = False
            self.finals.append(state)
            state += 1
        self.words = state // 64 + 1
        self.enter, self.keep = self._masks(accepts), self._masks(stays)
        self.initial = np.bitwise_or.reduce([self._bit(s) for s in self.starts], initial=np.uint64(0), axis=0)

    def _bit(self, state: int) -> np.ndarray:
        bits = np.zeros(self.words, np.uint64)
        bits[state // 64] = np.uint64(1) << np.uint64(state % 64)
        return bits

    def _masks(self, moves: list[tuple[int, list[int]]]) -> np.ndarray:
        masks = np.zeros((256, self.words), np.uint64)
        for state, given in moves:
            masks[given] |= self._bit(state)
        return masks

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text with a flag per glob. Longer texts come first inside, so each step touches only open ones."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        open_at = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        states = np.tile(self.initial, (len(texts), 1)).reshape(len(texts), self.words)
        for step, count in enumerate(open_at):
            byte, now = data[begins[:count] + step], states[:count]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:count] = (shifted & self.enter[byte]) | (now & self.keep[byte])
        found = np.empty((len(texts), len(self.finals)), bool)
        for k, final in enumerate(self.finals):
            found[order, k] = (states[:, final // 64] >> np.uint64(final % 64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Judge the URL of every page by the longest rule that fits it.

    Reads ``page_id`` and ``url``; other columns play no part. Returns one row
    per input row: ``page_id``, ``host``, ``path``, ``rule`` (the text of the
    rule that decided, or null) and ``verdict`` (the rule's, or ``default``).

    The host is what follows the first ``://``, with A-Z lower-cased; the path
    follows it up to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``, which no rule fits. Of equally long rules, the first given
    decides. The number of rules is bounded by what one worker's memory holds.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    globs = [r.glob for r in ranked]
    texts = np.array([*(r.text for r in ranked), None], object)
    verdicts = np.array([*(r.verdict for r in ranked), default], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(places: pd.Series) -> pd.DataFrame:
        found = GlobAutomaton(globs).match([p.encode("utf-8", "surrogatepass") for p in places])
        chosen = np.hstack([found, np.ones((len(places), 1), bool)]).argmax(axis=1)
        return pd.DataFrame({"rule": texts[chosen], "verdict": verdicts[chosen]})

    rest = F.when(F.locate("://", "url") > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return (
        pages.select("page_id", F.regexp_extract(rest, r"^([^?#]*)", 1).alias("place"))
        .select(
            "page_id",
            F.translate(F.regexp_extract("place", "^([^/]*)", 1), UPPER, LOWER).alias("host"),
            F.regexp_extract("place", r"^[^/]*([\s\S]*)$", 1).alias("path"),
        )
        .withColumn("judged", judge(F.concat(F.lit("."), "host", "path")))
        .select("page_id", "host", "path", "judged.rule", "judged.verdict")
    )
