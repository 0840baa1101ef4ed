import random
import re

import pytest

from roadflow.llm import minhash_dedup
from roadflow.llm.minhash_dedup import group_near_duplicates


def expected(rows, percent=85, n=3):
    """Compare all pairs of full sets."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        size = min(n, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    near = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if near(sets[i], sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None]
    out = []
    for (doc_id, _), own, g in zip(rows, sets, group):
        least = min(ids(g), default=None)
        out.append((doc_id, len(own), least, doc_id == least))
    return sorted(out, key=str)


def result(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(3)
    return sorted((tuple(r) for r in group_near_duplicates(docs).collect()), key=str)


def variants(rng, start, base, count, changes):
    out = []
    for i in range(count):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        out.append((start + i, " ".join(words)))
    return out


@pytest.mark.parametrize("block", [7, 500])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_MEMBERS", block)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = variants(rng, 0, [word() for _ in range(150)], 40, 6)  # many pairs near the threshold
    rows += variants(rng, 100, [word() for _ in range(60)], 25, 3)
    rows += [(200 + i, " ".join(word() for _ in range(50))) for i in range(20)]
    rows += [(300, "A b c"), (301, "a  B c"), (302, "a b"), (303, "A\tB"), (304, ""), (305, None), (306, " \n"), (307, rows[0][1])]
    rows += [(308, "É b c"), (309, "é b c"), (310, "word " * 50_000)]
    assert result(spark, rows) == expected(rows)


def test_a_chain_is_one_group(spark):
    """Neighbours are near, both ends are not."""
    words = [f"w{i}" for i in range(260)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(40)]
    assert result(spark, rows) == expected(rows)
    assert {r[2] for r in result(spark, rows)} == {0}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (5, "a b c d"), (7, "x y z"), (7, "x y z"), (None, "p q r"), (None, None)]
    assert result(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert result(spark, []) == []
