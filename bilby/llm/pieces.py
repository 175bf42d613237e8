"""SentencePiece encoding and decoding with a unigram model.

The pieces lie in a double-array trie. For each text the Viterbi algorithm finds the
segmentation of highest total log score; characters that no piece covers become byte pieces.
White space is part of the pieces, so decoding restores the text exactly.

Pieces have a space only at their start or are runs of spaces. The best segmentation of a text
is therefore that of its words, each with the spaces before it, and every task keeps the
segmentations of words that it has met.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

MARKER = "▁"
# A character without a piece costs this much more than the worst piece.
UNKNOWN_COST = 10.0
# Words kept per Python worker, and as many older ones that go when these are full.
MAX_KEPT_WORDS = 300_000
# Places tried for a state's followers before the search no longer starts at the first free one.
MAX_TRIES = 32


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Splits a text where no piece continues: before spaces, and between letters and other characters.

    Letters that some piece joins with other characters count as others. ``pieces`` have spaces at
    their start only.
    """
    joining = {c for p in pieces if re.search(r"[\W\d_]", p.lstrip(" ")) for c in re.findall(r"[^\W\d_]", p)}
    others = re.escape("".join(sorted(joining)))
    return re.compile(rf" *[^\W\d_{others}]+| *(?:[^\w ]|[\d_{others}])+| +")


@dataclass
class DoubleArray:
    """From state ``s`` the code ``c`` leads to ``base[s] + c`` if ``check`` there is ``s``."""
    base: list[int]
    check: list[int]
    value: list[int]


def build_trie(keys: dict[bytes, int]) -> DoubleArray:
    """A double array over byte strings, with each key's value at the state after its last byte."""
    ordered = sorted(keys)
    size = 1024
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0] = -2
    start = 1
    stack = [(0, 0, len(ordered), 0)]
    while stack:
        state, low, high, depth = stack.pop()
        if len(ordered[low]) == depth:
            value[state] = keys[ordered[low]]
            low += 1
        groups = []
        while low < high:
            code, first = ordered[low][depth], low
            while low < high and ordered[low][depth] == code:
                low += 1
            groups.append((code + 1, first, low))
        if not groups:
            continue
        while check[start] != -1:
            start += 1
        at = max(start - groups[0][0], 0)
        for tries in count():
            if at + 258 > size:
                base += [0] * size
                check += [-1] * size
                value += [-1] * size
                size *= 2
            if all(check[at + code] == -1 for code, _, _ in groups):
                break
            at += 1
        base[state] = at
        for code, first, last in groups:
            check[at + code] = state
            stack.append((at + code, first, last, depth + 1))
        if tries > MAX_TRIES:  # little room is left before this place
            start = max(start, at)
    return DoubleArray(base, check, value)


class UnigramModel:
    """Pieces with log scores, byte pieces and a trie."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], ignored: Iterable[int] = ()):
        """``byte_ids`` has the ids of the pieces of bytes 0 to 255; ``ignored`` ids, such as those of
        control pieces, never match text."""
        skip = {*byte_ids, *ignored}
        self.scores, self.byte_ids = scores, byte_ids
        self.bytes = [b"" if i in skip else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        if crossing := [p for i, p in enumerate(pieces) if i not in skip and MARKER in p.lstrip(MARKER)]:
            raise ValueError(f"pieces must have no {MARKER} after other characters, as {crossing[0]!r} has")
        self.words = word_pattern(p.decode() for p in self.bytes)
        self.trie = build_trie({p: i for i, p in enumerate(self.bytes) if p})
        self.next = [b + 1 for b in self.trie.base]
        self.longest = max(map(len, self.bytes))
        self.unknown = min(s for i, s in enumerate(scores) if i not in skip) - UNKNOWN_COST
        for b, i in enumerate(byte_ids):
            self.bytes[i] = bytes([b])
        self.name = hashlib.sha256(repr((pieces, scores)).encode()).hexdigest()
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def segment(self, word: str) -> list[int]:
        """Viterbi over the word's bytes; of equal totals the one with the longest last piece wins."""
        text = word.encode("utf-8", "surrogatepass")
        n, first, check, value, scores = len(text), self.next, self.trie.check, self.trie.value, self.scores
        best, back = [-math.inf] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here = best[i]
            if here == -math.inf:  # inside a character
                continue
            state, end = 0, i
            for byte in text[i:i + self.longest]:
                following = first[state] + byte
                if check[following] != state:
                    break
                state = following
                end += 1
                piece = value[state]
                if piece >= 0:
                    total = here + scores[piece]
                    if total > best[end]:
                        best[end], back[end] = total, piece
            # Bytes cost more than any piece, so they matter only where no piece ends.
            end = i + (1 if text[i] < 0x80 else 2 if text[i] < 0xE0 else 3 if text[i] < 0xF0 else 4)
            if best[end] == -math.inf:
                best[end] = here + self.unknown
        ids = []
        while n:
            piece = back[n]
            if piece >= 0:
                ids.append(piece)
                n -= len(self.bytes[piece])
            else:
                end = n
                n -= 1
                while text[n] & 0xC0 == 0x80:
                    n -= 1
                ids += [self.byte_ids[b] for b in reversed(text[n:end])]
        return ids[::-1]

    def _segment_kept(self, word: str) -> bytes:
        found = self.older.get(word) or np.array(self.segment(word), dtype=np.int32).tobytes()
        if len(self.kept) >= MAX_KEPT_WORDS:
            self.older.clear()
            self.older.update(self.kept)
            self.kept.clear()
        if len(word) <= 64:
            self.kept[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, which gets a leading space unless it is empty."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        get, make = self.kept.get, self._segment_kept
        return np.frombuffer(b"".join([get(w) or make(w) for w in self.words.findall(" " + text)]), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the leading space that encoding adds."""
        joined = b"".join(map(self.bytes.__getitem__, ids))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


def read_model(path: str) -> UnigramModel:
    """Read a SentencePiece model file.

    A unigram model has log probabilities as scores. A BPE model has ranks instead; by Zipf's
    law the piece of rank r gets the log score -log(r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    scores = [model.get_score(i) for i in range(n)]
    byte_ids = sorted(i for i in range(n) if model.is_byte(i))
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces")
    ignored = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    normal = [i for i in range(n) if i not in ignored and not model.is_byte(i)]
    if all(scores[i] == int(scores[i]) for i in normal):
        worst = -min(scores[i] for i in normal if scores[i] > -1e8)
        scores = [-math.log(min(max(-s, 0), worst) + 1) for s in scores]
        total = math.log(sum(math.exp(scores[i]) for i in normal))
        scores = [s - total for s in scores]
    return UnigramModel([model.id_to_piece(i) for i in range(n)], scores, byte_ids, ignored)


# Segmented words of each model, kept by a Python worker from task to task.
_KEPT: dict[str, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def _local(shared: Broadcast) -> UnigramModel:
    """The broadcast model with this worker's memory of words."""
    model = shared.value
    model.kept, model.older = _KEPT.setdefault(model.name, ({}, {}))
    return model


def encode_texts(docs: DataFrame, model: UnigramModel, text: str = "text", ids: str = "piece_ids",
                 check: str | None = None) -> DataFrame:
    """``docs`` with the array column ``ids``: null for a null text, empty for an empty one.

    With ``check``, a boolean column of that name says whether decoding gives the text back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name not in (ids, check)]
    names = [f.name for f in kept]
    schema = StructType(kept).add(ids, ArrayType(IntegerType()))
    if check:
        schema = schema.add(check, "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _local(shared)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            found = [None if t is None else own.encode(t) for t in texts]
            ends = np.cumsum([0] + [0 if f is None else len(f) for f in found], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int32)] + [f for f in found if f is not None]))
            missing = pa.array([f is None for f in found], pa.bool_())
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), values, mask=missing))
            if check:
                columns.append(pa.array([None if t is None else own.decode(f.tolist()) == t
                                         for t, f in zip(texts, found)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names + [ids] + [check] * bool(check))
    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, model: UnigramModel, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the decoded text of the array column ``ids``; null for null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _local(shared)
        for rows in batches:
            yield rows.map(lambda r: None if r is None else own.decode(r.tolist())).astype(object)
    return docs.withColumn(text, decode(F.col(ids)))
