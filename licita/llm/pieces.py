"""Encode texts into SentencePiece ids and back with a weighted finite-state transducer.

The transducer is compiled from a model file and has three parts: the
normaliser (white-space marks and the mark before the text), an arc for each
piece, and arcs that spell unknown characters as bytes. An input is composed
with it, which gives a lattice of all ways to cut the text into pieces, and the
shortest path in the tropical semiring (weights add along a path, the least sum
wins) is the encoding.

The pieces of a byte-pair model carry merge ranks, which can't simply be summed
up. They are compiled into weights on pairs of neighbouring pieces: 0 if merging the
pair's characters by rank gives back just this pair, infinite otherwise. One
path of weight 0 exists for each text, and it is what the merges would produce.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.tables import read

MARK = "▁"
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Encoded words and piece pairs that a worker remembers, at most; beyond that, each is computed anew.
MEMORY = 600_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = number() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at : at + size]
        at += size


class PieceTransducer:
    """Encoder and decoder of one SentencePiece byte-pair model."""

    def __init__(self, model: bytes) -> None:
        self.pieces, self.ranks, self.ids, self.bytes = [], {}, {}, {}
        self.sizes: dict[int, int] = {}
        trainer, normaliser = {}, {}
        for field, value in _fields(model):
            if field == 1:
                self._add({1: b"", 2: struct.pack("<f", 0), 3: NORMAL} | dict(_fields(value)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        if trainer.get(3, 1) != 2 or len(self.bytes) != 256:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if normaliser.get(2) or not normaliser.get(5, 1):
            raise ValueError("only models without a character map and with white-space marks are supported")
        self.prefix, self.squeeze = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        # For each start of three characters, the length of the longest piece; for each piece, the next shorter arc.
        self.reach: dict[str, int] = {}
        self.shorter: dict[int, int] = {}
        self.raw = {place: struct.pack("<i", place) for place in self.ids.values()}
        for p, place in self.ids.items():
            if len(p) > 2:
                self.reach[p[:3]] = max(len(p), self.reach.get(p[:3], 0))
            if len(p) > 1:
                less = next((p[:i] for i in range(len(p) - 1, 1, -1) if p[:i] in self.ids), p[0])
                self.shorter[place] = self.ids.get(less, ~ord(less[0]))
        self.inner = {pair for p in self.ids for pair in zip(p, p[1:], strict=False)}
        # Where no piece has a mark after another character, words are encoded one by one.
        self.by_word = all(a == MARK or b != MARK for a, b in self.inner)
        self.words: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}

    def _add(self, piece: dict) -> None:
        text, kind, place = piece[1].decode(), piece[3], len(self.pieces)
        if kind == BYTE:
            self.bytes[int(text[1:-1], 16)] = place
            self.pieces.append(bytes([int(text[1:-1], 16)]))
        elif kind in (UNKNOWN, CONTROL, UNUSED):
            self.pieces.append(b"")
        elif kind == USER:
            raise ValueError("models with user-defined pieces are not supported")
        else:
            self.pieces.append(text.replace(MARK, " ").encode())
            self.ids[text], self.ranks[text] = place, -struct.unpack("<f", piece[2])[0]
            self.sizes[place] = len(text)

    def normalised(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (" " + text if self.prefix and text else text).replace(" ", MARK)

    def _merged(self, text: str) -> list[str]:
        """Merge characters by rank, the leftmost first among equals."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (rank, i, j, parts[i] + parts[j]))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def _text(self, arc: int) -> str:
        return chr(~arc) if arc < 0 else self.pieces[arc].decode().replace(" ", MARK)

    def _weigh(self, left: int | None, right: int) -> bool:
        """Whether the way from one arc to the next has weight 0; `left` is None at the start."""
        pair = [self._text(x) for x in (left, right) if x is not None]
        return self._merged("".join(pair)) == pair

    def _longest(self, text: str, at: int) -> int:
        """The longest arc that leaves a place: the id of a piece, or a negative number for an unknown character."""
        ids = self.ids
        for size in range(min(self.reach.get(text[at : at + 3], 2), len(text) - at), 1, -1):
            arc = ids.get(text[at : at + size])
            if arc is not None:
                return arc
        return ids.get(text[at], ~ord(text[at]))

    def _shortest(self, text: str) -> list[int]:
        """The path of weight 0 through the lattice of `text`.

        Follows long arcs first. A prefix of the text has just one path of
        weight 0, so a place that once led nowhere is never entered again.
        """
        path, at, dead, fits = [], 0, set(), self.fits
        arc: int | None = self._longest(text, 0)
        while at < len(text):
            left = path[-1] if path else None
            while arc is not None:
                end = at + self.sizes.get(arc, 1)
                if end not in dead:
                    pair = (-(1 << 21) if left is None else left) * (1 << 22) + arc
                    free = fits.get(pair)
                    if free is None:
                        free = self._weigh(left, arc)
                        if len(fits) < MEMORY:
                            fits[pair] = free
                    if free:
                        break
                arc = self.shorter.get(arc)
            if arc is not None:
                path.append(arc)
                at = end
                arc = self._longest(text, at) if at < len(text) else None
            else:
                dead.add(at)
                last = path.pop()
                at -= self.sizes.get(last, 1)
                arc = self.shorter.get(last)
        return path

    def _spelled(self, arc: int) -> bytes:
        """Ids of an arc as 32-bit numbers: the piece, or the bytes of an unknown character."""
        return self.raw.get(arc) or np.array([self.bytes[b] for b in chr(~arc).encode()], np.int32).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word, cut first where no piece reaches across."""
        known = self.words.get(word)
        if known is not None:
            return known
        ids, start, inner = [], 0, self.inner
        cuts = [i + 1 for i, pair in enumerate(zip(word, word[1:], strict=False)) if pair not in inner]
        for end in [*cuts, len(word)]:
            part = word[start:end]
            start = end
            known = self.words.get(part)
            if known is None:
                # Marks alone have equal ranks for all their merges, which depend on the whole run.
                run = part.startswith(MARK * 2)
                path = [self.ids.get(p, ~ord(p[0])) for p in self._merged(part)] if run else self._shortest(part)
                known = b"".join(map(self._spelled, path))
                if len(self.words) < MEMORY:
                    self.words[part] = known
            ids.append(known)
        known = b"".join(ids)
        if len(self.words) < MEMORY:
            self.words[word] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        text = self.normalised(text)
        if not self.by_word:
            return np.frombuffer(self._word(text), np.int32)
        words = re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", text)
        found = list(map(self.words.get, words))
        if None in found:
            found = [self._word(w) if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        data = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return data.removeprefix(b" " if self.prefix else b"").decode(errors="replace")


_COMPILED: dict[bytes, PieceTransducer] = {}


def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, compiled once in each process."""
    if model not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[model] = PieceTransducer(model)
    return _COMPILED[model]


def encoded(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """`doc_id`, `n_pieces`, `piece_ids` and `restored` (decoding gives the text back), one row per row of `docs`.

    `model_file` is read by the driver and sent to the executors. A null text
    has null ids and no pieces, an empty one an empty list. A text that holds the
    white-space mark itself can't be told from one with a space there, so `restored` is false.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("restored", pa.bool_())])

    def encode(texts: pa.Array) -> pa.Array:
        transducer, ids, restored = compiled(model.value), [], []
        for text in texts:
            text = text.as_py()
            ids.append(None if text is None else transducer.encode(text))
            restored.append(text is None or transducer.decode(ids[-1]) == text)
        lists = pa.array(ids, pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], fields=list(kind))

    found = docs.select("doc_id", F.arrow_udf(encode, "struct<ids: array<int>, restored: boolean>")("text").alias("found"))
    size = F.coalesce(F.size("found.ids"), F.lit(0))
    return found.select("doc_id", F.greatest(size, F.lit(0)).cast("long").alias("n_pieces"), F.col("found.ids").alias("piece_ids"), "found.restored")


def default_model() -> Path:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the ids of its whole text, their number, and whether they decode to the text."""
    return encoded(read(spark, folder, "documents").select("doc_id", "text"), default_model())
