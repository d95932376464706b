"""Exact token counts for every prefix of a text.

No piece of the vocabulary continues across a space, so a text's tokens are those of
its units, a unit being spaces and the word after them. The count at the end of a
unit is the count before it plus the unit's own, and each different unit is
encoded once.

Inside a unit, every prefix is its last token and the shorter prefix before that. Only one
token can be the last: it must be the model's own choice next to the last token of the shorter
prefix. So counts go from left to right, one character at a time. Truncation and budget
questions are then look-ups in the counts; no text is encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Different units whose counts a worker remembers; past it, it starts again.
REMEMBERED = 200_000
_PER_PROCESS: dict[bytes, PrefixCounts] = {}


class PrefixCounts:
    """Running token counts under a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.pieces.get_piece_size()):
            if "▁" in self.pieces.id_to_piece(i).lstrip("▁"):
                raise ValueError("the vocabulary has pieces that continue across a space")
        ordinary = (i for i in range(self.pieces.get_piece_size()) if not (
            self.pieces.is_control(i) or self.pieces.is_unknown(i) or self.pieces.is_byte(i)))
        self.vocabulary = {self.pieces.id_to_piece(i) for i in ordinary}
        self.longest = max(map(len, self.vocabulary))
        self.known: dict[str, int] = {"": 1}  # a lone space at the end
        self.neighbours: dict[tuple[str, str], bool] = {}

    def units(self, text: str) -> list[str]:
        """Units without their first space; the model puts one before the text itself."""
        text = text.replace("▁", " ")
        if "  " not in text and text[:1] != " ":
            return text.split(" ")
        return [u[1:] for u in re.findall(" +[^ ]*", " " + text)]

    def ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Character position after each unit, and the tokens of the text up to there."""
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        units = self.units(text)
        counts = list(map(self.known.get, units))
        if None in counts:
            new = list({u for u, c in zip(units, counts) if c is None})
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {"": 1}
                new = list(set(units) - {""})
            found = dict(zip(new, map(len, self.pieces.encode(new, num_threads=1))))
            self.known.update((u, c) for u, c in found.items() if len(u) <= 64)
            counts = [found[u] if u in found else self.known[u] for u in units]
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        return np.cumsum(lengths + 1) - 1, np.cumsum(np.array(counts, np.int64))

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the model leaves two neighbouring tokens as they are."""
        if left not in self.vocabulary or right not in self.vocabulary:
            return True  # a character outside the vocabulary becomes bytes, which join nothing
        if (left, right) not in self.neighbours:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            # The line feed keeps the space that the model adds in front away from the two.
            self.neighbours[left, right] = self.pieces.encode(f"\n{left}{right}", out_type=str)[2:] == [left, right]
        return self.neighbours[left, right]

    def within(self, unit: str) -> Iterator[int]:
        """Tokens of a unit's first 0, 1, 2 ... characters, with the space before it."""
        text = "▁" + unit.replace(" ", "▁")
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if (token in self.vocabulary or start == end - 1) and (not start or self.stay_apart(last[start], token)):
                    break
            last.append(token)
            counts.append(counts[start] + (1 if token in self.vocabulary else len(token.encode())))
            yield counts[-1]

    def fitting(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and the length of its longest prefix with at most ``limit`` tokens."""
        at, total = self.ends(text)
        if not len(total) or total[-1] <= limit:
            return (int(total[-1]) if len(total) else 0), len(text)
        whole = int(np.searchsorted(total, limit, side="right"))
        before, start = (int(total[whole - 1]), int(at[whole - 1]) + 1) if whole else (0, 0)
        best, over = start - 1 if whole else 0, 0
        for length, count in enumerate(self.within(text[start:int(at[whole])])):
            fits = before + count <= limit
            best, over = (start + length, 0) if fits else (best, over + 1)
            if over > self.longest:  # a longer prefix passes one of these on its way
                break
        return int(total[-1]), best


def prefix_counts(model: bytes) -> PrefixCounts:
    """The model's counter, made once in each Python process."""
    if model not in _PER_PROCESS:
        _PER_PROCESS[model] = PrefixCounts(model)
    return _PER_PROCESS[model]


def count_tokens(text: Column, model: bytes, limit: int) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars`` for each whole text.

    ``fitting_chars`` is the length of the longest prefix within ``limit`` tokens. A null or
    empty text has no tokens.
    """

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = prefix_counts(model)
        return pd.DataFrame([counter.fitting(text or "", limit) for text in texts], columns=["n_tokens", "fitting_chars"])

    return count(text)
