"""Removing every byte that lies in a long string occurring twice, within a text or across texts.

Every string of ``length`` bytes has an anchor: the ``GRAM`` bytes in it with the smallest hash.
Equal strings have equal anchors at equal places, so they meet in one block when texts are
cut around anchors and dealt by the anchors' hashes.

Very frequent byte sequences are anchors only in strings that have no other.  A passage that many
texts share thus has such anchors only inside, where its pieces are equal and few of them are
sent.  The strings across its edges differ from text to text, and so do their anchors.

A block sorts the suffixes that start at its anchors and keeps the bytes before them: the
columns of a Burrows-Wheeler transform that belong to anchors.  Intervals of suffixes that
share their beginning are extended backwards, breadth first, by one byte at a time.  Each level
tells which strings that start one byte further left are repeated: those whose interval still
shares enough bytes on the right to make up ``length``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import per_text

LENGTH = 200
#: Bytes in an anchor.
GRAM = 16
#: Bytes of text cut at a time, and bytes of pieces that a block gets on average.
CHUNK, BLOCK = 4 << 20, 40 << 20

#: A sequence is very frequent if it occurs that often, or if it makes up more than this part of all text.
FREQUENT, FREQUENT_PART = 1 << 16, 2**-26
#: Frequent sequences are counted in one of so many slices of text, each of so many bytes.
SAMPLED, SLICE = 256, 1 << 14
#: Pieces with very frequent anchors that a task remembers, so as not to send them again.
REMEMBERED = 200_000
_MARK = np.uint64(1 << 63)

#: What a block learns of a piece: its anchor's hash, its text's code, where it starts there, where in
#: it the anchor starts, and how many strings start in it.
_PIECE = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("left", "<i4"), ("count", "<i4")])
#: A part of a text that is known to be repeated.
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each byte on."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    code = words * np.uint64(0x9E3779B97F4A7C15)
    step = 8
    while step < GRAM:
        code ^= code >> np.uint64(29)
        code = code[:-step] * np.uint64(0xBF58476D1CE4E5B9) + code[step:]
        step *= 2
    code ^= code >> np.uint64(32)
    code *= np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


class Frequent:
    """Hashes of very frequent sequences."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.sort(codes)
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self.codes >> np.uint64(40)] = True

    def marked(self, codes: np.ndarray) -> np.ndarray:
        """The hashes without their last bit; those of frequent sequences come after all others."""
        shorter = codes >> np.uint64(1)
        if len(self.codes):
            places = np.flatnonzero(self.maybe[codes >> np.uint64(40)])
            found = np.searchsorted(self.codes, codes[places]).clip(max=len(self.codes) - 1)
            shorter[places[self.codes[found] == codes[places]]] |= _MARK
        return shorter


def frequent_sequences(docs: DataFrame, at_least: int, sampled: int = SAMPLED) -> np.ndarray:
    """Hashes of the sequences that occur about ``at_least`` times or more, by a count in a sample of slices.

    There are at most as many as the bytes of all texts divided by ``at_least``.  The result
    decides only which anchors are taken, not which strings are found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                size = len(text.as_buffer() or b"") if text.is_valid else 0
                chosen = [at for at in range(0, size - GRAM + 1, SLICE) if (code + at // SLICE) % sampled == 0]
                for at in chosen:
                    part = np.frombuffer(text.as_buffer(), "u1")[at : at + SLICE + GRAM - 1]
                    codes, times = np.unique(_gram_hashes(part), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view("i8")), pa.array(times)], ["gram", "times"])

    counts = docs.select("code", "text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    found = counts.where(F.col("times") >= at_least / sampled).select("gram").toArrow()
    return found.column(0).to_numpy().astype("i8").view("u8")


def _pieces(texts: list[tuple[int, int, bytes]], length: int, frequent: Frequent) -> tuple[np.ndarray, list[bytes]]:
    """Pieces of texts, each with all strings that share one anchor.  A text comes with its code and offset."""
    data = np.frombuffer(b"".join(text for _, _, text in texts), "u1")
    sizes = np.array([len(text) for _, _, text in texts])
    begins = np.cumsum(sizes) - sizes
    codes = frequent.marked(_gram_hashes(data))
    low = (codes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes), dtype="u8")
    window, width = length - GRAM + 1, 1
    while width < window:
        step = min(width, window - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchors = (low & np.uint64(0xFFFFFFFF)).astype("i8")
    text_of = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= (begins + sizes)[text_of]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(anchors))
    first, count = first[whole[first]], count[whole[first]]
    pieces = np.empty(len(first), _PIECE)
    pieces["gram"] = codes[anchors[first]]
    pieces["doc"] = np.array([doc for doc, _, _ in texts])[text_of[first]]
    pieces["start"] = first - begins[text_of[first]] + np.array([offset for _, offset, _ in texts])[text_of[first]]
    pieces["left"] = anchors[first] - first
    pieces["count"] = count
    joined = data.tobytes()
    return pieces, [joined[a:b] for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]


def _spans(pieces: np.ndarray, length: int) -> np.ndarray:
    spans = np.empty(len(pieces), _SPAN)
    spans["doc"], spans["start"] = pieces["doc"], pieces["start"]
    spans["end"] = pieces["start"] + pieces["count"] + length - 1
    return spans


def _dealt(
    texts: list[tuple[int, int, bytes]], blocks: int, length: int, frequent: Frequent, sent_before: dict[int, np.ndarray]
) -> pa.RecordBatch:
    """Pieces by block.  Of equal pieces only one is sent; all their spans are known to be repeated.

    ``sent_before`` has the spans of pieces with frequent anchors that this task has sent.
    """
    pieces, cut = _pieces(texts, length, frequent)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, cut), "u8", len(cut)) ^ pieces["left"].astype("u8")
    _, first, group, times = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    block = (pieces["gram"] % np.uint64(blocks)).astype("i8")
    spans, again = _spans(pieces, length), times > 1
    new, earlier, earlier_block = np.ones(len(first), bool), [spans[:0]], []
    for at in np.flatnonzero(pieces["gram"][first] & _MARK):
        place, code = first[at], int(codes[first[at]])
        if code in sent_before:
            new[at], again[at] = False, True
            earlier.append(sent_before[code])
            earlier_block += [block[place]] * len(sent_before[code])
            sent_before[code] = spans[:0]
        elif len(sent_before) < REMEMBERED:
            sent_before[code] = spans[place : place + 1].copy()
    known = np.concatenate([spans[again[group]], *earlier])
    known_block = np.concatenate([block[again[group]], np.array(earlier_block, "i8")])
    sent = first[new]
    sent, order = sent[np.argsort(block[sent], kind="stable")], np.argsort(known_block, kind="stable")
    known, known_block, sent_block = known[order], known_block[order], block[sent]
    # one of two equal pieces is enough for others to be compared with
    pack = zstandard.ZstdCompressor(level=3).compress
    rows = []
    for number in np.union1d(sent_block, known_block):
        part = sent[slice(*np.searchsorted(sent_block, [number, number + 1]))]
        told = known[slice(*np.searchsorted(known_block, [number, number + 1]))]
        text = b"".join(map(cut.__getitem__, part.tolist()))
        rows.append((int(number), pack(pieces[part].tobytes()), pack(text), pack(told.tobytes())))
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], ["block", "pieces", "text", "known"])


def repeated_starts(pieces: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each piece and place, whether the string that starts there is repeated among the pieces.

    Column r stands for the string that starts r bytes before the anchor.
    """
    window = length - GRAM + 1
    sizes = pieces["count"] + length - 1
    anchor = np.cumsum(sizes) - sizes + pieces["left"]
    right_size = sizes - pieces["left"]
    # texts from the anchors on, and backwards from them; 0 is no byte
    right = np.zeros((len(pieces), length), "u1")
    before = np.zeros((window, len(pieces)), "u1")
    text = text + np.uint8(1)
    for at in range(length):
        has = np.flatnonzero(at < right_size)
        right[has, at] = text[anchor[has] + at]
    for at in range(window):
        has = np.flatnonzero(at < pieces["left"])
        before[at, has] = text[anchor[has] - 1 - at]
    keys = np.hstack([pieces["gram"].astype(">u8").view("u1").reshape(-1, 8), right])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
    # how many bytes each suffix shares with the one sorted before it; -1: not even the anchor
    differs = right[order[1:]] != right[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    shared = np.minimum(shared, np.minimum(right_size[order[1:]], right_size[order[:-1]]))
    shared[pieces["gram"][order[1:]] != pieces["gram"][order[:-1]]] = -1
    shared = np.concatenate([[-1], shared])
    repeated = np.zeros((window, len(pieces)), bool)
    rank, interval = np.arange(len(order)), np.cumsum(shared < 0)
    for level in range(window):
        alone = np.ones(len(rank) + 1, bool)
        alone[1:-1] = interval[1:] != interval[:-1]
        inside = ~(alone[:-1] & alone[1:])
        rank, interval = rank[inside], interval[inside]
        if not len(rank):
            break
        enough = np.cumsum(shared < length - level)[rank]
        twins = np.flatnonzero((interval[1:] == interval[:-1]) & (enough[1:] == enough[:-1]))
        repeated[level, order[rank[twins]]] = repeated[level, order[rank[twins + 1]]] = True
        letter = before[level, order[rank]]
        rank, interval, letter = rank[letter > 0], interval[letter > 0], letter[letter > 0]
        split = interval * 256 + letter
        moved = np.argsort(split, kind="stable")
        rank, split = rank[moved], split[moved]
        interval = np.cumsum(np.diff(split, prepend=-1) != 0)
    return repeated.T


def _find(batches: list[dict], length: int) -> np.ndarray:
    """Spans of the strings that are repeated among the pieces of one block."""
    unpack = zstandard.ZstdDecompressor().decompress
    pieces = np.concatenate([np.frombuffer(unpack(row["pieces"]), _PIECE) for row in batches])
    known = np.concatenate([np.frombuffer(unpack(row["known"]), _SPAN) for row in batches])
    text = np.concatenate([np.frombuffer(unpack(row["text"]), "u1") for row in batches])
    _, group, times = np.unique(pieces["gram"], return_inverse=True, return_counts=True)
    again = times[group] > 1
    text = text[np.repeat(again, pieces["count"] + length - 1)]
    pieces = pieces[again]
    if not len(pieces):
        return known
    repeated = repeated_starts(pieces, text, length)
    edges = np.diff(repeated.astype("i1"), prepend=0, append=0, axis=1)
    row, nearest = np.nonzero(edges == 1)
    _, beyond = np.nonzero(edges == -1)
    found = np.empty(len(row), _SPAN)
    anchor = pieces["start"][row] + pieces["left"][row]
    found["doc"], found["start"], found["end"] = pieces["doc"][row], anchor - beyond + 1, anchor - nearest + length
    return np.concatenate([known, found])


def repeated_spans(docs: DataFrame, length: int = LENGTH, at_least: int = FREQUENT, sampled: int = SAMPLED) -> DataFrame:
    """``code``, ``start`` and ``end`` of parts that consist of repeated strings; parts of one text may overlap.

    ``docs`` has a ``code`` for each text and the ``text`` as bytes.  For ``at_least`` and
    ``sampled`` see ``frequent_sequences``; they don't change what is found.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total * (2 * length // (length - GRAM) + 2) // BLOCK
    common = docs.sparkSession.sparkContext.broadcast(frequent_sequences(docs, max(at_least, int(total * FREQUENT_PART)), sampled))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size, sent, frequent = [], 0, {}, Frequent(common.value)
        for batch in batches:
            for code, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or b""
                for offset in range(0, len(text) - length + 1, CHUNK):
                    part = text[offset : offset + CHUNK + length - 1]
                    texts.append((code.as_py(), offset, part))
                    size += len(part)
                    if size >= CHUNK:
                        yield _dealt(texts, blocks, length, frequent, sent)
                        texts, size = [], 0
        if texts:
            yield _dealt(texts, blocks, length, frequent, sent)

    def find(table: pa.Table) -> pa.Table:
        spans = _find(table.to_pylist(), length)
        return pa.table({"code": spans["doc"], "start": spans["start"], "end": spans["end"]})

    dealt = docs.select("code", "text").mapInArrow(cut, "block long, pieces binary, text binary, known binary")
    return dealt.groupBy("block").applyInArrow(find, "code long, start long, end long")


def remove(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the spans, and the spans joined where they touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    edges = [0, *(at for span in joined for at in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), joined


def removal_report(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without its repeated strings, one row for each row of ``docs``.

    Returns the id, ``n_bytes``, ``n_removed`` bytes in ``n_spans`` runs, and ``kept_sha256`` of
    the bytes left.  A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else in these texts.  Null texts count as empty, and shorter ones lose nothing.
    """
    text = F.col(text_col).cast("string")
    coded = docs.select(F.xxhash64(F.col(id_col), text).alias("code"), F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    spans = repeated_spans(coded, length).groupBy("code").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = coded.join(spans.withColumnRenamed("code", "found"), F.col("code") == F.col("found"), "left")

    def report(text: bytes, found: list[dict] | None) -> tuple:
        left, runs = remove(text, [(span["start"], span["end"]) for span in found or ()])
        return len(text), len(text) - len(left), len(runs), hashlib.sha256(left).hexdigest()

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return per_text(joined, lambda: report, fields, "id", "text", "spans").withColumnRenamed("id", id_col)
