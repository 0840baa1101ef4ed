import random

from roadflow.llm import ngram_join
from roadflow.llm.components import connected_components
from roadflow.llm.ngram_join import link_similar
from roadflow.operators import components
from roadflow.session import reliable_checkpoint


def expected(rows, threshold=0.8, n=5):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        size = min(n, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else None)
    near = lambda a, b: a and b and len(a & b) >= threshold * len(a | b) - 1e-9
    linked = {i: {j for j in range(len(rows)) if j != i and near(sets[i], sets[j])} for i in range(len(rows))}
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((rows[i][0], min(rows[j][0] for j in seen), len(linked[i])))
    return sorted(out)


def variants(rng, start, base, count, changes):
    out = []
    for i in range(count):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        out.append((start + i, " ".join(words)))
    return out


def result(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((r.doc_id, r.class_id, r.links) for r in link_similar(docs).collect())


def test_links_of_copies_variants_and_odd_texts(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = variants(rng, 0, [word() for _ in range(120)], 40, 4)
    rows += variants(rng, 100, [word() for _ in range(60)], 20, 3)
    rows += [(200 + i, " ".join(word() for _ in range(50))) for i in range(30)]
    rows += [(300, "a b c"), (301, "a  b c"), (302, "a b"), (303, ""), (304, None), (305, ""), (306, rows[0][1]), (307, rows[0][1])]
    monkeypatch.setattr(ngram_join, "CELL_TEXTS", 7)  # groups are cut into several parts
    assert result(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    assert ngram_join.least_matches(0.8, 128) < 0.65 * 128
    assert ngram_join.least_matches(0.8, 128) > 0.5 * 128


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("x", "y")], "a string, b string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{f"{i:03}": "000" for i in range(61)}, "x": "x", "y": "x"}


def test_documents_without_id_are_linked(spark):
    words = [f"w{i}" for i in range(100)]
    near = lambda i: " ".join([*words[:i], "new", *words[i + 1 :]])
    rows = [(None, near(0)), (None, near(99)), (None, near(99)), (7, " ".join(words)), (None, "a b c d e f"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = link_similar(docs).collect()
    assert sorted((r.class_id or 0, r.links) for r in got) == [(0, 1), (0, 1), (7, 3), (7, 3), (7, 3), (7, 3)]
    unnamed = link_similar(docs.where("doc_id is null")).collect()
    assert sorted(r.links for r in unnamed) == [1, 1, 2, 2, 2] and len({r.class_key for r in unnamed}) == 2


def test_few_links_take_few_tasks(spark, monkeypatch):
    # or else each step leaves files for every shuffle partition
    conf = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    stored = []
    keep = lambda df: stored.append(reliable_checkpoint(df)) or stored[-1]
    monkeypatch.setattr(components, "reliable_checkpoint", keep)
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        got = connected_components(spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(31)]
    assert [df.rdd.getNumPartitions() for df in stored[1:]] == [1] * (len(stored) - 1)
