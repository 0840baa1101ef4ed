"""Pack tokenised documents into as few fixed-length sequences as possible.

1. Tasks tokenise whole texts and cut those that are too long.
2. The pieces are dealt at random to shares of a fixed size, and each share is packed in a
   task: best-fit, longest first, then by a local search.
3. The search exchanges one piece for one, two for one, or moves a piece between underfull
   bins.  Every step fills the fuller bin further, which raises the sum of squared fills,
   until bins run empty or no step is left.  Equal bins are handled together.
4. What the shares leave in underfull bins is dealt and packed again, until one share holds
   it or packing it again no longer fills bins.

No step depends on all documents at once, so tasks stay as they are when the corpus grows.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.session import reliable_checkpoint

END_OF_TEXT = 0
#: How a byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, tiktoken.Encoding] = {}

#: Pieces that one task packs together.
SHARE_PIECES = 20_000
#: Tasks at most for one round of packing, each with as many shares as it takes.
MOST_TASKS = 10_000

_PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACES = f"{_PIECES}, sequence_id long, offset long, open boolean"


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; ``vocabulary`` is the text of a byte-level BPE
    tokenizer file (JSON).  A document is its token ids, special tokens in the text read as
    such, and END_OF_TEXT; a null text counts as empty.  Only documents longer than a
    sequence are cut, so that all pieces but the first are full.

    Returns one row per piece: doc_id, piece, start (the document's tokens before it),
    length, ids_crc32 (of its ids as unsigned little-endian 32-bit numbers), sequence_id
    and offset (its place in the sequence; sequences have no gaps).  Repeated rows are packed
    each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    left = reliable_checkpoint(docs.select("doc_id", "text").mapInArrow(lambda b: _pieces(b, shared.value, capacity), _PIECES))
    done, count, turn = [], left.count(), 0
    while True:
        shares = -(-count // SHARE_PIECES) or 1
        share = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(shares))
        dealt = left.withColumn("share", share).repartition(min(shares, MOST_TASKS), "share").groupBy("share")
        packed = reliable_checkpoint(dealt.applyInArrow(_share_packer(capacity, turn), _PLACES))
        still_open = packed.where("open").count()
        if shares == 1 or 10 * still_open > 9 * count:  # little is gained by another round
            done.append(packed)
            break
        done.append(packed.where("not open"))
        left, count, turn = packed.where("open").drop("sequence_id", "offset", "open"), still_open, turn + 1
    return reduce(DataFrame.unionAll, done).drop("row", "open")


def _share_packer(capacity: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    """Gives a share's pieces their places; ``open`` tells those in underfull sequences."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        rows = defaultdict(list)
        for row, length in enumerate(lengths.tolist()):
            rows[length].append(row)
        # sequences of different rounds and shares have different numbers
        sequence = (turn << 56) + (table.column("share")[0].as_py() << 24)
        places = np.zeros((3, len(lengths)), np.int64)
        packed = pack({length: len(r) for length, r in rows.items()}, capacity)
        for bins, n in packed.items():
            for _ in range(n):
                offset = 0
                for length in bins:
                    places[:, rows[length].pop()] = sequence, offset, sum(bins) < capacity
                    offset += length
                sequence += 1
        columns = [*(table.column(c) for c in table.column_names if c != "share"), *map(pa.array, places[:2]), pa.array(places[2] > 0)]
        return pa.table(columns, [*(c for c in table.column_names if c != "share"), "sequence_id", "offset", "open"])

    return run


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file, whose ids follow the order of its merges."""
    key = hash(vocabulary)
    if key not in _encoders:
        file = json.loads(vocabulary)
        ids, special = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
        # the file writes bytes as printable characters, those that print as themselves
        plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in ids.items() if all(c in byte for c in token)}
        ranks = {token: i for token, i in ranks.items() if token.decode(errors="replace") not in special}
        _encoders[key] = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[key]


def encode(text: str, vocabulary: str) -> list[int]:
    """Token ids of a text.

    tiktoken is several times as fast, but gives up on runs of a million spaces or so, which
    the slower tokenizer takes.
    """
    try:
        return encoder(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.array(encode(text.as_py() or "", vocabulary), "<u4")
            raw = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4").tobytes()
            total, start, piece = len(ids) + 1, 0, 0
            end = (total - 1) % capacity + 1
            while start < total:
                out.append((row, doc_id, piece, start, end - start, crc32(raw[4 * start : 4 * end])))
                start, end, piece, row = end, end + capacity, piece + 1, row + 1
        names = ("row", "doc_id", "piece", "start", "length", "ids_crc32")
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 6, kinds)], list(names))


def pack(lengths: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Bins for a histogram of lengths: the lengths in a bin -> how many such bins."""
    return improve(best_fit(lengths, capacity), capacity)


def best_fit(lengths: dict[int, int], capacity: int) -> Counter:
    """Longest first, each into the fullest bin that has room."""
    by_room: dict[int, Counter] = defaultdict(Counter)
    rooms: list[int] = []  # sorted

    def add(bins: tuple[int, ...], room: int, n: int) -> None:
        if room not in by_room or not by_room[room]:
            rooms.insert(bisect_left(rooms, room), room)
        by_room[room][bins] += n

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                each = capacity // length
                if left >= each:
                    add((length,) * each, capacity - each * length, left // each)
                    left %= each
                if left:
                    add((length,) * left, capacity - left * length, 1)
                break
            room = rooms[i]
            bins, n = by_room[room].popitem()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(i)
            used = min(n, left)
            if n > used:
                add(bins, room, n - used)
            add((*bins, length), room - length, used)
            left -= used
    return Counter({bins: n for same in by_room.values() for bins, n in same.items()})


def improve(bins: Counter, capacity: int) -> Counter:
    """Local search between underfull bins, many equal bins at a time, until none can be filled further."""
    bins = Counter(bins)
    least = -(-sum(sum(b) * n for b, n in bins.items()) // capacity)
    underfull = sorted((sum(b), b) for b in bins if sum(b) < capacity)
    donors = list(underfull)  # the emptiest first, then bins as they change
    tried: Counter = Counter()  # donors that have nothing for a taker
    while bins.total() > least:
        step = None
        for fill, taker in reversed(underfull):  # the fullest takes from the emptiest
            for donor_fill, donor in donors[tried[taker] :]:
                if donor_fill <= fill and bins[donor] > (donor == taker):
                    step = _exchange(taker, donor, capacity - fill)
                    if step:
                        break
                tried[taker] += 1
            if step:
                break
        if not step:
            break
        out, into = step
        new_taker, new_donor = _replaced(taker, out, into), _replaced(donor, into, out)
        n = bins[taker] // 2 if donor == taker else min(bins[taker], bins[donor])
        for b, change in ((taker, -n), (donor, -n), (new_taker, n), (new_donor, n)):
            if not b:
                continue
            entry = (sum(b), b)
            bins[b] += change
            if change > 0 and entry[0] < capacity:
                donors.append(entry)
            i = bisect_left(underfull, entry)
            listed = i < len(underfull) and underfull[i] == entry
            if not bins[b]:
                del bins[b]
                if listed:
                    underfull.pop(i)
            elif not listed and entry[0] < capacity:
                underfull.insert(i, entry)
    return bins


def _exchange(taker: tuple[int, ...], donor: tuple[int, ...], room: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """What the taker gives and gets to fill most of its room: a move, one for one, or two for one."""
    lengths = sorted(donor)
    best, gain = None, 0
    for out in ((), *((x,) for x in set(taker))):
        most = room + sum(out)
        i = bisect_right(lengths, most)
        if i and lengths[i - 1] - sum(out) > gain:
            best, gain = (out, (lengths[i - 1],)), lengths[i - 1] - sum(out)
        if not out:
            continue
        low, high = 0, len(lengths) - 1
        while low < high:  # the two that come closest to `most` from below
            both = lengths[low] + lengths[high]
            if both > most:
                high -= 1
                continue
            if both - sum(out) > gain:
                best, gain = (out, (lengths[low], lengths[high])), both - sum(out)
            low += 1
    return best


def _replaced(bins: tuple[int, ...], out: tuple[int, ...], into: tuple[int, ...]) -> tuple[int, ...]:
    kept = Counter(bins)
    kept.subtract(out)
    kept.update(into)
    return tuple(sorted(kept.elements(), reverse=True))
