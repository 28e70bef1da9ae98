"""Packing tokenized documents into as few fixed-size sequences as possible.

Only the histogram of piece lengths, at most ``CAPACITY`` numbers, is planned
with.  Patterns of two or three lengths that fill a sequence exactly get repeat
counts by non-negative least squares; what rounding leaves over is packed by
best fit.  The plan then says where the n-th piece of each length goes, and
every piece finds its place from its number among those of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.session import materialize
from lodestone.sources.landed import read_landed

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers cut texts before merging: endings like 's, words, numbers, signs, white space.
BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIT_STEPS = 300
#: Pieces of one length are numbered in up to ``MOST_CELLS`` groups of about this many.
ROWS_PER_CELL, MOST_CELLS = 500, 1024


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_ranks(rules: dict) -> dict[bytes, int] | None:
    """The vocabulary of a tokenizer's JSON file as bytes with their ids; None unless it is a
    byte-level one that cuts texts by ``BYTE_LEVEL_CUTS`` and numbers tokens in the order of merging."""
    cut, model = rules.get("pre_tokenizer") or {}, rules["model"]
    if (cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space", True)
            or rules.get("normalizer") or model.get("type") != "BPE" or model.get("dropout")
            or model.get("ignore_merges") or not all(x["special"] and not (x["lstrip"] or x["rstrip"] or x["single_word"])
                                                     for x in rules.get("added_tokens", []))):
        return None
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged):
        return None
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown}
    byte_of |= {chr(256 + k): x for k, x in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {x["content"] for x in rules.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in word): k for word, k in model["vocab"].items() if word not in special}


def text_encoder(tokenizer: str):
    """A function from a whole text to the array of its ids, for the text of a tokenizer's JSON file.

    The name of a special token in a text is that token, as the tokenizer reads it.  Byte-level vocabularies are
    run by tiktoken, which gives the same ids in a quarter of the time.
    """
    rules = json.loads(tokenizer)
    ranks = byte_ranks(rules)
    if ranks:
        import tiktoken

        model = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=ranks,
                                  special_tokens={x["content"]: x["id"] for x in rules.get("added_tokens", [])})
        return lambda text: model.encode_to_numpy(text, allowed_special="all")
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    return lambda text: np.array(model.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenize_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                    capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document: ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    A document is its text's ids and ``end_id``; a null text counts as empty.
    One longer than ``capacity`` is cut so that only its first piece is shorter.
    ``tokenizer`` is the text of a tokenizer's JSON file.
    """
    def cut(batches):
        encode = text_encoder(tokenizer)
        for rows in batches:
            out = []
            for row, text in enumerate(rows.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(row, k, a, b - a, zlib.crc32(ids[a:b]))
                        for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            if out:
                row, piece, start, length, crc = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     *map(pa.array, (start, length, crc))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of the given lengths that sum to ``capacity``, as rows
    of three ascending lengths; a pair has a 0 first."""
    held = np.zeros(capacity + 1, bool)
    held[lengths] = True
    held[0] = True
    a, b = np.meshgrid(np.flatnonzero(held), np.flatnonzero(held), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    good = (b > 0) & (a <= b) & (b <= c)
    a, b, c = a[good], b[good], c[good]
    good = held[c]
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose lengths come nearest to the histogram, in least
    squares, by multiplicative updates."""
    wanted = histogram.astype(float).copy()
    wanted[0] = 0
    aim = wanted[patterns].sum(axis=1)
    # Pairs are favoured from the start, as triples use up the short pieces that long ones need.
    repeats = np.where(patterns[:, 0] == 0, 1.0, 1e-4) * wanted.mean()
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(wanted))
        made[0] = 0
        repeats *= aim / np.maximum(made[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(histogram: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Best-fit decreasing over a histogram: each pattern of lengths with its repeats.

    Equal lengths and equal sequences are placed together, so the work depends
    on the number of lengths, not of pieces.
    """
    rooms: list[dict[tuple[int, ...], int]] = [defaultdict(int) for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        room = length
        while left:
            while room <= capacity and not rooms[room]:
                room += 1
            pattern, count = rooms[room].popitem() if room <= capacity else ((), left)
            space = min(room, capacity)
            fit = space // length
            full = min(count, left // fit)
            if full:
                rooms[space - fit * length][pattern + (length,) * fit] += full
                left -= full * fit
            if left and full < count:
                rooms[space - left * length][pattern + (length,) * left] += 1
                left, full = 0, full + 1
            if pattern and full < count:
                rooms[space][pattern] += count - full
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    for group in rooms:
        for pattern, count in group.items():
            plan[pattern] += count
    return plan


def plan_patterns(histogram: np.ndarray, capacity: int = CAPACITY) -> dict[tuple[int, ...], int]:
    """Patterns with repeats that use up the histogram (``histogram[n]`` pieces of length n)."""
    left = histogram.astype(np.int64).copy()
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
            lengths = [int(x) for x in patterns[k] if x]
            count = min(int(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if count:
                plan[tuple(lengths)] += count
                for x in lengths:
                    left[x] -= count
    for pattern, count in best_fit(left, capacity).items():
        plan[pattern] += count
    return plan


def _places(plan: dict[tuple[int, ...], int], capacity: int):
    """For each length: numbers at which a new run of places starts, with the run's
    first sequence and its offset there."""
    runs = [([], [], []) for _ in range(capacity + 1)]
    used, sequence = [0] * (capacity + 1), 0
    for pattern, count in plan.items():
        offset = 0
        for length in pattern:
            for values, value in zip(runs[length], (used[length], sequence, offset)):
                values.append(value)
            used[length] += count
            offset += length
        sequence += count
    return [tuple(np.array(x, np.int64) for x in run) for run in runs]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of their place.

    Needs a ``length`` from 1 to ``capacity``.  Pieces may repeat; every row gets
    a place of its own.  An empty table gives no rows.
    """
    names = pieces.columns
    pieces = materialize(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    runs = _places(plan_patterns(histogram, capacity), capacity)

    # A common length is numbered in several cells, each from where the last one ends.
    cells = np.clip(-(-histogram // ROWS_PER_CELL), 1, MOST_CELLS)
    first = np.concatenate([[0], np.cumsum(cells)])
    spread = F.pmod(F.xxhash64(*names), F.get(F.lit(cells.tolist()), F.col("length").cast("int")))
    celled = materialize(pieces.withColumn(
        "_cell", F.get(F.lit(first.tolist()), F.col("length").cast("int")) + spread)
        .withColumn("_number", F.row_number().over(Window.partitionBy("_cell").orderBy("ids_crc32"))))
    sizes = np.zeros(first[-1], np.int64)
    for cell, count in celled.groupBy("_cell").agg(F.max("_number")).collect():
        sizes[cell] = count
    before = np.cumsum(sizes) - sizes
    before -= np.repeat(before[first[:-1]], cells)

    def place(batches):
        for rows in batches:
            length = rows.column("length").to_numpy()
            number = before[rows.column("_cell").to_numpy()] + rows.column("_number").to_numpy() - 1
            sequence, offset = np.empty_like(number), np.empty_like(number)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    starts, sequences, offsets = runs[length[own[0]]]
                    run = np.searchsorted(starts, number[own], side="right") - 1
                    sequence[own] = sequences[run] + number[own] - starts[run]
                    offset[own] = offsets[run]
            out = rows.select(names)
            yield out.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return celled.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents (``doc_id``, ``text``) and pack their pieces.

    Repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as source:
        return pack(tokenize_pieces(docs, source.read(), capacity=capacity), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed document in sequences of at most 1024 tokens."""
    return pack_documents(read_landed(spark, base_dir, "documents", "doc_id", "text"))
