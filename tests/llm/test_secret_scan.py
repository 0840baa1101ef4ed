import re
import time

from roadflow.llm.secret_scan import find_spans, scan_secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 9
HEX = "0123456789abcdef" * 2
RANDOM = "Zx9" * 9


def test_patterns():
    assert find_spans(f'Token = "{HEX}" end') == [("assign", 0, 41, HEX), ("hex", 9, 41, HEX)]
    assert find_spans("api-key: abcdefg, API_KEY:abc, apikey='a.b.c.d'") == [("assign", 31, 46, "a.b.c.d")]
    assert find_spans("secret: token =abcdefg") == []  # the failing match uses up its words
    assert find_spans(f"é {KEY}x AKIA12") == [("access", 2, 24, KEY)]
    assert find_spans(f"{RANDOM} {'z' * 40} {'Ab' * 20}") == [("random", 0, 27, RANDOM)]


def test_texts_are_scanned_whole_and_owners_counted(spark):
    filler = "ſecret toKen words " * 20000
    rows = [
        (1, f"{filler}{RANDOM} x", "a"),
        (2, f"see {KEY} and\n{KEY}", "a"),
        (3, f"see {KEY}", "b"),
        (4, f"password={HEX[:9]}", None),
        (5, None, "c"),
        (6, "", "c"),
        (4, f"password={HEX[:9]}", None),
        (None, "nothing", "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = {(r.doc_id, s.kind, s.start, s.end, s.owners, s.repositories, s.live) for r in scan_secrets(docs).collect() for s in r.spans}
    assert got == {
        (1, "random", len(filler), len(filler) + 27, 1, 1, True),
        (2, "access", 4, 26, 2, 2, True),
        (2, "access", 31, 53, 2, 2, True),
        (3, "access", 4, 26, 2, 2, True),
        (4, "assign", 0, 18, 1, 1, True),
    }
    assert scan_secrets(docs).count() == len(rows)


def test_prefilter_loses_nothing(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    want = {(r.doc_id, k, s, e) for r in docs.select("doc_id", "text").collect() for k, s, e, _ in find_spans(r.text)}
    assert {(r.doc_id, s.kind, s.start, s.end) for r in scan_secrets(docs).collect() for s in r.spans} == want
    assert re.search("assign", str(want))
    assert scan_secrets(docs.limit(0)).count() == 0


def test_copies_of_a_text_dont_make_its_key_an_example(spark):
    rows = [(i, f"key {RANDOM} of one service", f"source {i}") for i in range(20)]
    rows += [(100 + i, f"manual {i} shows {KEY}", f"source {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spans = {s.kind: s for r in scan_secrets(docs).collect() for s in r.spans}
    assert (spans["random"].owners, spans["random"].repositories, spans["random"].live) == (1, 20, True)
    assert (spans["access"].owners, spans["access"].repositories, spans["access"].live) == (20, 20, False)


def test_many_strings_in_one_text_take_little_time():
    text = " ".join(f"Zx{i:09}AbCdEfGhIjKlMn" for i in range(50_000))
    start = time.time()
    assert len(find_spans(text)) == 50_000
    assert time.time() - start < 10
