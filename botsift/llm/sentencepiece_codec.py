"""Encoding and decoding with a SentencePiece BPE model.

The encoder follows from one property of byte-pair merges: the encoding of a
text's prefix ends in exactly one piece, and dropping that piece leaves the
encoding of the shorter prefix. So one pass over the text can note the last
piece of every prefix. An automaton, whose steps are worked out when first taken,
lists the pieces that end at a position; the right one is that which may follow the piece noted where it begins, a test
on two pieces alone. The ids are then read off backwards. Time is linear in the
length of the text, whatever its merges.

Spaces start pieces and never stand inside one, so a text is cut there and the
result of each distinct word is kept for the next time it occurs. So are those of
its runs of Latin letters and of other characters, unless the model has pieces that hold both.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from botsift.llm.recent import Recent

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Latin letters, or characters that are none.
_RUN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+|[^A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Memory for the ids of words, per Python worker and generation (see Recent).
WORD_MEGABYTES = 60
#: Steps and neighbours of pieces that are kept from one part of the texts to the next.
STEPS = 500_000
#: Texts encoded together.
PART = 2000
#: Texts that don't split into words at single spaces: empty ones, and those with runs of spaces or the space mark.
_UNEVEN = f"^$|^ | $|  |{SPACE}"


class _Noted(dict):
    """Values that are worked out when first asked for."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class PieceCodec:
    """A BPE model with byte fallback, no text normalisation and a leading space."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.text = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        self.byte_id = {}
        for i in size:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_id[value], self.text[i] = i, bytes([value])
        self.ids = {model.id_to_piece(i): i for i in size
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.halves: dict[str, tuple[str, str]] = {}  # the two parts that merge into a piece
        reached = {piece for piece in self.ids if self._merge(piece) == [piece]}
        self.starts = {piece[:n] for piece in reached for n in range(len(piece) + 1)}
        self.right_edge = {piece: self._edge(piece, 1) for piece in reached}
        self.left_edge = {piece: self._edge(piece, 0) for piece in reached}
        self.forget_steps()
        self.runs_stand_alone = all(len(_RUN.findall(piece.lstrip(SPACE))) < 2 for piece in self.ids)
        # By word; a later run of a word stands behind a space, which no word has.
        self.words = Recent(self._word_ids, WORD_MEGABYTES)
        self.end = array("i", [self.end_id]).tobytes()
        self.texts = np.array(self.text, object)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of ``piece`` while it is merged, each with the score that ends it."""
        edge, until = [], -math.inf
        while True:
            edge.append((piece, until))
            if piece not in self.halves:
                return edge
            until, piece = self.score[piece], self.halves[piece][side]

    def may_follow(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` yields just these two pieces.

        It does unless a part at the end of ``a`` and one at the start of ``b``
        stand side by side when their own merge is due. Of equal merges the
        leftmost comes first.
        """
        score = self.score
        for x, x_until in self.right_edge[a]:
            for y, y_until in self.left_edge[b]:
                merged = score.get(x + y)
                if merged is not None and merged > x_until and merged >= y_until:
                    return False
        return True

    def forget_steps(self) -> None:
        """Start the automaton anew, without the steps and neighbours noted so far."""
        self.noted = 0
        self.follows = _Noted(lambda piece: _Noted(functools.partial(self._follows, piece)))
        self.states = _Noted(self._state)

    def _follows(self, piece: str, before: str | None) -> bool:
        self.noted += 1
        return before is None or self.may_follow(before, piece)

    def _state(self, text: str) -> tuple[dict, list[tuple[str, int, dict]]]:
        """The next states by character, and the pieces that end ``text``, each with its length and what it may follow."""
        ends = [text[at:] for at in range(len(text))]
        return _Noted(functools.partial(self._step, text)), [(p, len(p), self.follows[p]) for p in ends if p in self.right_edge]

    def _step(self, text: str, character: str) -> tuple[dict, list[tuple[str, int, dict]]]:
        """The state of the longest end of ``text + character`` that starts a piece."""
        self.noted += 1
        text += character
        while text not in self.starts:
            text = text[1:]
        return self.states[text]

    def _merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging the best-scored neighbours, leftmost first on ties."""
        parts: list[str | None] = list(text)
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (joined := parts[left] + parts[right]) in self.score:
                heapq.heappush(heap, (-self.score[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            self.halves[joined] = parts[left], parts[right]
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _to_ids(self, pieces) -> list[int]:
        """Ids of pieces; characters that are none become their bytes."""
        out: list[int] = []
        for piece in pieces:
            out += [self.ids[piece]] if piece in self.ids else [self.byte_id[b] for b in piece.encode()]
        return out

    def _word_ids(self, word: str) -> bytes:
        """Ids as plain integers in bytes, which take a fraction of a list's memory."""
        if word.startswith(" "):
            return array("i", self._encode_word(word[1:])).tobytes()
        if self.runs_stand_alone and not word.startswith(SPACE) and len(runs := _RUN.findall(word)) > 1:
            return self.words[runs[0]] + b"".join([self.words[" " + run] for run in runs[1:]])
        return array("i", self._encode_word(SPACE + word)).tobytes()

    def _encode_word(self, word: str) -> list[int]:
        if word.startswith(SPACE * 2):
            return self._to_ids(self._merge(word))  # runs of spaces have equal scores, so order decides
        last: list[str | None] = [None] * (len(word) + 1)  # last piece of each prefix
        (steps, _), ids = self.states[""], self.ids
        for end, character in enumerate(word, 1):
            steps, pieces = steps[character]
            for piece, length, follows in pieces:
                # Nothing is noted before the start of the word or after a character outside the vocabulary.
                if follows[last[end - length]]:
                    last[end] = piece
                    break
        found, at = [], len(word)
        while at:
            if (piece := last[at]) is None:  # a character that is no piece becomes its bytes
                found += [self.byte_id[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                found.append(ids[piece])
                at -= len(piece)
        found.reverse()
        return found

    def _encode_uneven(self, text: str) -> bytes:
        """Ids of a text in which runs of spaces stay together."""
        words = [w[1:] for w in _WORD.findall(SPACE + text.replace(" ", SPACE))] if text else []
        return b"".join([*map(self.words.__getitem__, words), self.end])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of whole texts. Each distinct word of the batch is looked up once, all else are array operations."""
        if self.noted > STEPS:
            self.forget_steps()
        texts = pc.fill_null(texts.cast(pa.string()), "")
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
        coded = words.flatten().dictionary_encode()
        pieces = [*map(self.words.__getitem__, coded.dictionary.to_pylist()), self.end]
        # Every text is closed by the last entry, which holds the end id.
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        places = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(pieces) - 1)
        ids = _lists(pieces).take(pa.array(places, pa.int32()))
        text_ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64)[ends + np.arange(len(ends))]
        even = pa.ListArray.from_arrays(pa.array(np.r_[0, text_ends], pa.int32()), ids.flatten())
        if not uneven.any():
            return even
        odd = _lists([self._encode_uneven(text) for text in texts.filter(pa.array(uneven)).to_pylist()])
        order = np.argsort(np.argsort(uneven, kind="stable"))  # even texts come first in the joined lists
        return pa.concat_arrays([even, odd]).take(pa.array(order))

    def decode(self, rows: pa.Array) -> list[str]:
        """Text of each list of ids. Bytes that are no UTF-8 become replacement characters."""
        pieces = self.texts[rows.flatten().to_numpy(zero_copy_only=False)].tolist()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        return [b"".join(pieces[a:b]).removeprefix(b" ").decode("utf-8", "replace") for a, b in itertools.pairwise(ends)]


def _lists(rows: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


@functools.lru_cache(2)
def codec(model_file: str) -> PieceCodec:
    """The model, loaded once per Python worker. Every worker must be able to read the file."""
    return PieceCodec(model_file)


def encode(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the piece ids of each whole text, closed by the end id.

    A null text counts as empty and gives the end id alone. A column of the
    output's name is replaced; all others stay.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        # In parts, as the words of a part are all in memory at once.
        parts = [codec(model_file).encode(texts.slice(at, PART)) for at in range(0, len(texts), PART)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(ids, run(F.col(f"`{text}`")))


def decode(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the texts of ``ids``. Null ids give an empty text."""

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        return pa.array(codec(model_file).decode(rows), pa.string())

    return df.withColumn(text, run(F.col(f"`{ids}`")))
