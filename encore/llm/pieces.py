"""Encode text as SentencePiece ids and back, without loss, with a streaming Viterbi search.

The search runs along the text and keeps the best split up to each recent position. No piece
is longer than a fixed window, so once the best splits up to all positions of the last window
have a boundary in common, what lies before it is final: it is given out and forgotten.

Characters outside the vocabulary become one id for each byte.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MODEL = "piece_bpe_32k.model"
_KNOWN_WORDS = 400_000
_REACH = 256


class Pieces:
    """The pieces of a vocabulary: their ids, and log-probabilities by Zipf's law on their rank."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not model.is_control(i) and not model.is_unknown(i):
                self.ids[model.id_to_piece(i).replace("▁", " ")] = i
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no ids for single bytes, so it can't encode every text")
        first = min(self.ids.values())
        self.scores = {p: -math.log((i - first + 2) * math.log(len(self.ids) + 1)) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Also holds what pieces begin with, so that a search stops where no piece goes on.
        self.openings = {p[:k]: -math.inf for p in self.ids for k in range(1, len(p))} | self.scores
        self.unknown = min(self.scores.values()) - 10
        #: Places that no piece crosses: before the spaces in front of a word, and around line breaks.
        free = not any(re.search(r"[^ ] |\n", p) for p in self.ids)
        self.stretches = re.compile(r" *[^ \n]+| +|\n" if free else r"(?s).+")
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def split(self, text: str) -> Iterator[str]:
        """The pieces of the best split, given out as soon as they are final."""
        done, reach = 0, _REACH
        while done < len(text):
            part = text[done:done + reach]
            back = self._starts(part)
            common = len(part) if done + reach >= len(text) else self._common(back)
            reach = _REACH if common else 2 * reach
            done += common
            cuts = []
            while common:
                cuts.append(part[back[common]:common])
                common = back[common]
            yield from reversed(cuts)

    def _starts(self, text: str) -> list[int]:
        """For each position, where the last piece of the best split up to there begins."""
        best, back, known = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1), self.openings
        for start in range(len(text)):
            score = best[start]
            for end in range(start + 1, min(len(text), start + self.longest) + 1):
                found = known.get(text[start:end])
                if found is None:
                    break
                if score + found > best[end]:
                    best[end], back[end] = score + found, start
            if score + self.unknown > best[start + 1]:
                best[start + 1], back[start + 1] = score + self.unknown, start
        return back

    def _common(self, back: list[int]) -> int:
        """The last boundary that the best splits of all positions in the window share."""
        alive = set(range(max(0, len(back) - self.longest), len(back)))
        while len(alive) > 1:
            last = max(alive)
            alive.discard(last)
            alive.add(back[last])
        return alive.pop()

    def _encoded(self, stretch: str) -> bytes:
        ids = []
        for piece in self.split(stretch):
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, with a space put in front of it as in training."""
        known, parts = self.known, []
        for stretch in self.stretches.findall(" " + text) if text else ():
            ids = known.get(stretch)
            if ids is None:
                ids = self._encoded(stretch)
                if len(known) >= _KNOWN_WORDS:
                    known.clear()
                if len(stretch) < 64:
                    known[stretch] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for; control ids stand for none."""
        table = [b""] * (max(*self.ids.values(), *self.bytes.values()) + 1)
        for piece, i in self.ids.items():
            table[i] = piece.encode()
        for byte, i in self.bytes.items():
            table[i] = bytes([byte])
        return table


def load_pieces(path: str | None = None) -> Pieces:
    """Read a model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def encoded(text: Column | str, pieces: Pieces) -> Column:
    """Ids of each text as an array; null stays null, and an empty text has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [pieces.encode(t.as_py()) if t.is_valid else None for t in texts]
        bounds = np.cumsum([0, *(0 if x is None else len(x) for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)]),
                                        mask=pa.array([x is None for x in ids]))
    return encode(text)


def encoded_with_proof(text: Column | str, pieces: Pieces) -> Column:
    """The ``ids`` of each text, and whether they decode to exactly that text (``exact``; null for a null text)."""
    table = pieces.decoder()

    @F.arrow_udf("struct<ids: array<int>, exact: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, exact = [], []
        for text in texts.to_pylist():
            found = None if text is None else pieces.encode(text)
            ids.append(found)
            exact.append(None if text is None else b"".join(map(table.__getitem__, found.tolist()))[1:] == text.encode())
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["ids", "exact"])
    return encode(text)


def decoded(ids: Column | str, pieces: Pieces) -> Column:
    """The text that ``encoded`` made the ids from. Bytes that are no UTF-8 become U+FFFD."""
    table = pieces.decoder()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        texts = (b"".join([table[i] for i in flat[a:b].tolist()])[1:].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False))
        return pa.array([t if ok else None for t, ok in zip(texts, lists.is_valid().to_pylist(), strict=True)], pa.string())
    return decode(ids)
