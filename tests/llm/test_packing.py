import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadflow.llm import packing
from roadflow.llm.packing import _exchange, best_fit, encode, pack, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def vocabulary():
    with open(VOCABULARY) as f:
        return f.read()


def check(rows, docs, tokenizer, capacity):
    """Every document comes back whole from its pieces, every sequence is gapless."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        for i, r in enumerate(sorted(pieces.pop(doc_id), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, start) and (i == 0 or r.length == capacity)
            assert r.ids_crc32 == crc32(np.array(ids[start : start + r.length], "<u4").tobytes())
            start += r.length
        assert start == len(ids) and (i == 0) == (len(ids) <= capacity)
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-sum(r.length for r in rows) // capacity)


def test_round_trip(spark, small_dir, tokenizer):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-1, ""), (-2, None), (-3, "x <|endoftext|> y"), (-4, "é​\n\n  \t z" * 900), (-5, "a" * 5000), (-6, " " * 5000)]
    docs = [tuple(r) for r in table.collect()] + odd
    rows = pack_documents(table.union(spark.createDataFrame(odd, table.schema)).repartition(5), vocabulary(), 512).collect()
    used, least = check(rows, docs, tokenizer, 512)
    assert used <= least + 1
    assert pack_documents(table.limit(0), vocabulary()).count() == 0


def test_search_beats_best_fit():
    rng = random.Random(4)
    better = 0
    for trial in range(30):
        lengths = Counter(rng.randint(150, 600) for _ in range(200))
        plain, packed = best_fit(lengths, 1000), pack(lengths, 1000)
        assert all(sum(b) <= 1000 for b in packed)
        assert sum((Counter({x: c * n for x, c in Counter(b).items()}) for b, n in packed.items()), Counter()) == lengths
        assert packed.total() <= plain.total()
        better += packed.total() < plain.total()
    assert better >= 5


def test_search_leaves_no_exchange():
    rng = random.Random(2)
    for _ in range(6):
        lengths = Counter(rng.randint(340, 700) for _ in range(300))
        packed = pack(lengths, 1000)
        if packed.total() == -(-sum(k * n for k, n in lengths.items()) // 1000):
            continue
        for a in packed:
            for b in packed:
                if sum(b) <= sum(a) < 1000 and packed[b] > (a == b):
                    assert not _exchange(a, b, 1000 - sum(a))


def test_tokenizer_on_long_runs(tokenizer):
    text = "word" * 20000 + "\n" * 3000 + "1" * 3000
    assert encode(text, vocabulary()) == tokenizer.encode(text, add_special_tokens=False).ids
    spaces = "a" + " " * 2_000_000 + "b"
    assert encode(spaces, vocabulary()) == tokenizer.encode(spaces, add_special_tokens=False).ids


def test_shares_are_packed_apart_and_what_they_leave_again(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARE_PIECES", 100)
    rng = random.Random(8)
    docs = [(i, "word " * int(rng.paretovariate(0.8) * 5 % 700)) for i in range(900)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, open string").repartition(4)
    used, least = check(pack_documents(table, vocabulary(), 256).collect(), docs, tokenizer, 256)
    assert used <= least + 1


def test_documents_that_fill_no_sequence(spark, monkeypatch):
    """Nothing fits beside them, and repeated rows without an id are packed each."""
    monkeypatch.setattr(packing, "SHARE_PIECES", 10)
    table = spark.createDataFrame([(None, "word " * 150)] * 60, "doc_id long, text string")
    rows = pack_documents(table, vocabulary(), 256).collect()
    assert len(rows) == 60 == len({r.sequence_id for r in rows})
