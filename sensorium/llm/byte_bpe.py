"""Byte-level BPE: whole texts to token ids and back."""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import ROW, numbered, slices

# Code points whose boundaries are found in one go, and tokens decoded in one go.
SCAN_CHARS = 1 << 20
DECODE_TOKENS = 1 << 18
# Pieces whose ids a task remembers.
CACHED_PIECES = 150_000
BLOCK = 256
# A space before a visible character always starts a piece, so long texts are cut there.
CUT = re.compile(r" (?=\S)")

# What a character does to the piece that it may continue.
LETTER, NUMBER, OTHER, SPACES, GLUE, BREAK, SHORT, LONG, END = range(9)
# What the last character has left: a run, a space that joins the next character, or the
# rest of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, GLUED, ONE_LEFT, TWO_LEFT = range(8)


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document: ``row, doc_id, ids, ends``.

    ``ranks`` is the content of a rank file: a base64 token and its rank a line.  ``ids`` are
    the token ids and ``ends`` the offsets in the UTF-8 text behind each token, both as
    little-endian unsigned 32-bit integers.  Texts are split into contractions, words,
    numbers, other signs and white space as such ranks expect, and special tokens are
    ordinary text.  Null and empty texts have no tokens.  ``row`` is the number that
    ``numbered`` gives.  Other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = parse_ranks(ranks)
        pieces, lengths = PieceIds(vocabulary), _token_lengths(vocabulary)
        for batch in slices(batches):
            ids = encode_texts((t.as_py() or "" for t in batch.column("text")), pieces)
            ends = (np.cumsum(lengths[np.frombuffer(i, "<u4")], dtype="<u4").tobytes() for i in ids)
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "ids", "ends"])

    texts = numbered(docs.select("doc_id", "text")).select("row", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"{ROW}, doc_id {kind}, ids binary, ends binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded (row, doc_id, ids, ends)`` with the ``text`` of the tokens, as bytes."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = parse_ranks(ranks)
        lengths, letters = _token_lengths(vocabulary), np.frombuffer(b"".join(vocabulary), np.uint8)
        starts = np.zeros(len(lengths), np.int64)
        # The vocabulary is in the order of its file, which need not be that of the ids.
        order = np.fromiter(vocabulary.values(), np.int64, len(vocabulary))
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        for batch in slices(batches):
            texts = [
                _join_tokens(np.frombuffer(i.as_buffer(), "<u4"), np.frombuffer(e.as_buffer(), "<u4"), letters, starts, lengths)
                for i, e in zip(batch.column("ids"), batch.column("ends"))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "text"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{kept}, text binary")


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def _token_lengths(vocabulary: dict[bytes, int]) -> np.ndarray:
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


def _join_tokens(ids, ends, letters, starts, lengths) -> bytes:
    parts = []
    for at in range(0, len(ids), DECODE_TOKENS):
        some, sizes = ids[at : at + DECODE_TOKENS], lengths[ids[at : at + DECODE_TOKENS]]
        begin = ends[at : at + DECODE_TOKENS].astype(np.int64) - sizes
        shift = np.repeat(starts[some] - begin, sizes)
        parts.append(letters[shift + np.arange(begin[0], begin[0] + len(shift))].tobytes())
    return b"".join(parts)


class PieceIds(dict):
    """The token ids of pieces as bytes; unknown pieces are merged once and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(merge_pairs(piece, self.ranks), "<u4").tobytes()
        return ids


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` after merging, again and again, the first neighbours of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    none = len(ranks) + 1 << 32
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) > 64:
        return _merge_long(parts, ranks)
    order = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while order and (lowest := min(order)) < none:
        i = order.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(order):
            order[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same merges for long pieces, with a heap, so the time stays near linear."""
    from heapq import heapify, heappop, heappush

    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(r, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := ranks.get(a + b)) is not None]
    heapify(heap)
    while heap:
        _, i, merged = heappop(heap)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != merged:
            continue
        parts[i], parts[j], after[i] = merged, b"", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for x in (before[i], i):
            if x >= 0 and after[x] < len(parts) and (r := ranks.get(pair := parts[x] + parts[after[x]])) is not None:
                heappush(heap, (r, x, pair))
    return [ranks[p] for p in parts if p]


def encode_texts(texts: Iterator[str], pieces: PieceIds) -> list[bytes]:
    """The ids of each text; short texts are searched for boundaries together."""
    ids: list[list[bytes]] = []
    group: list[tuple[int, str]] = []
    size = 0
    for number, text in enumerate(texts):
        ids.append([])
        for part in _cut(text):
            group.append((number, part))
            size += len(part)
            if size >= SCAN_CHARS:
                _encode_group(group, pieces, ids)
                group, size = [], 0
    _encode_group(group, pieces, ids)
    return [b"".join(parts) for parts in ids]


def _cut(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + SCAN_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _encode_group(group: list[tuple[int, str]], pieces: PieceIds, ids: list[list[bytes]]) -> None:
    if not group:
        return
    # A code point beyond the last one stands behind each text and ends its last piece.
    end = np.array([sys.maxunicode + 1], np.uint32)
    codes = np.concatenate([x for _, part in group for x in (np.frombuffer(part.encode("utf-32-le"), np.uint32), end)])
    starts = np.flatnonzero(piece_starts(codes))
    widths = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
    widths[codes > sys.maxunicode] = 0
    offsets = np.concatenate(([0], np.cumsum(widths, dtype=np.int64)))[np.append(starts, len(codes))]
    closing = np.flatnonzero(codes[starts] > sys.maxunicode).tolist()
    offsets, first = offsets.tolist(), 0
    data = "".join(part for _, part in group).encode()
    for (number, _), last in zip(group, closing):
        spans = zip(offsets[first:last], offsets[first + 1 : last + 1])
        ids[number].append(b"".join([pieces[data[a:b]] for a, b in spans]))
        first = last + 1


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces start among code points; the first one beyond Unicode ends a text.

    Each character maps the state before it to the state behind it.  Such maps can be
    joined in any grouping, so all states follow from one scan over blocks.
    """
    kinds = _kinds()[codes]
    following = np.append(kinds[1:], END)
    spaces = kinds == SPACES
    visible = spaces & (following != SPACES) & (following != END)
    kinds[visible] = np.where(codes[visible] == ord(" "), GLUE, BREAK)
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce(pairs)]] = LONG
    maps, joined, starts = _machine()
    states = maps[_scan(kinds, joined), FRESH]
    return starts[kinds, np.concatenate(([FRESH], states[:-1]))]


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point, by its general category."""
    kinds = np.full(sys.maxunicode + 2, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        sign = chr(code)
        major = unicodedata.category(sign)[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
        # Python also takes the four ASCII separators for white space.
        elif sign.isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = SPACES
    kinds[-1] = END
    return kinds


def _step(kind: int, state: int) -> tuple[int, bool]:
    """The state behind a character, and whether a piece starts at it."""
    if kind == END:
        return FRESH, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if kind in (GLUE, BREAK):
        return (GLUED if kind == GLUE else FRESH), True
    if kind == SPACES:
        return IN_SPACES, state != IN_SPACES
    if kind in (SHORT, LONG):
        if state not in (IN_OTHER, GLUED):
            return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
        kind = OTHER
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[kind]
    return run, state not in (run, GLUED)


@cache
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps between states that characters make together, how they join, and the starts."""
    steps = [[_step(kind, state) for state in range(8)] for kind in range(9)]
    maps = [tuple(state for state, _ in step) for step in steps]
    known = {m: i for i, m in reversed(list(enumerate(maps)))}
    for first in maps:  # grows while new maps are found
        for second in maps[:9]:
            both = tuple(second[state] for state in first)
            if both not in known:
                known[both] = len(maps)
                maps.append(both)
    joined = np.zeros((len(maps), len(maps)), np.uint16)
    for (i, first), (j, second) in product(enumerate(maps), enumerate(maps)):
        joined[i, j] = known[tuple(second[state] for state in first)]
    return np.array(maps, np.uint8), joined, np.array([[start for _, start in step] for step in steps])


def _scan(maps: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The map of each prefix of ``maps``: within blocks side by side, then over the blocks."""
    maps = maps.astype(np.uint16)
    if len(maps) <= BLOCK:
        for i in range(1, len(maps)):
            maps[i] = joined[maps[i - 1], maps[i]]
        return maps
    blocks = np.pad(maps, (0, -len(maps) % BLOCK)).reshape(-1, BLOCK).T.copy()
    for i in range(1, BLOCK):
        blocks[i] = joined[blocks[i - 1], blocks[i]]
    before = _scan(blocks[-1], joined)
    blocks[:, 1:] = joined[before[:-1], blocks[:, 1:]]
    return blocks.T.reshape(-1)[: len(maps)]
