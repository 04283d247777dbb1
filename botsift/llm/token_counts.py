"""Token counts of whole texts under a byte-level BPE tokenizer.

A byte-level tokenizer first cuts a text into pre-tokens (words with their
leading space, numbers, punctuation, white space) and then splits each by
itself. So the number of pieces is found once per distinct pre-token, joined to
the pre-token frequencies of each document and summed; no document's ids are
ever built. Each worker keeps the pre-tokens it has met and joins in memory:
shuffling the frequencies of all documents would move more than their texts.
"""

from __future__ import annotations

import functools
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: The published split of byte-level BPE vocabularies of this family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pre-tokens kept per Python worker before its memory is started afresh.
KEPT_PIECES = 1_000_000


class PieceCounts:
    """Number of tokens per distinct pre-token."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}

    def totals(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text. Strings of special tokens inside a text count as one token each."""
        per_text, specials = [], []
        for text in texts:
            parts = self.special.split(text) if text else []
            specials.append(max(0, len(parts) - 1))
            per_text.append(Counter(piece for part in parts for piece in PRE_TOKEN.findall(part)))
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = [piece for piece in set().union(*per_text) if piece not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        known = self.known
        return [n + sum(known[piece] * times for piece, times in pieces.items())
                for n, pieces in zip(specials, per_text)]


@functools.lru_cache(2)
def piece_counts(tokenizer_file: str) -> PieceCounts:
    """The counts, kept per Python worker. Every worker must be able to read the file."""
    return PieceCounts(tokenizer_file)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add column ``n_tokens``: how many tokens each whole text has, without begin or end tokens.

    A null or empty text has none. A column of the output's name is replaced;
    all others stay.
    """

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        counts, rows = piece_counts(tokenizer_file), texts.to_pylist()
        # A few texts at a time, so that the pre-tokens held at once stay few.
        return pa.array([n for at in range(0, len(rows), 256) for n in counts.totals(rows[at:at + 256])], pa.int64())

    return df.withColumn(n_tokens, run(F.col(f"`{text}`")))
