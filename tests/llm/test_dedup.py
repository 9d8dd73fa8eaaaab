"""Deduplication operators against brute force on small rows made up by the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.conftest import duck, rows_of
from tierline.llm import embedding_dedup
from tierline.llm.components import connected_components
from tierline.llm.embedding_dedup import link_embeddings
from tierline.llm.exact_dedup import EXACT_DUPLICATES_SQL, deduplicate_exact, exact_duplicates
from tierline.llm.passage_dedup import drop_repeated_passages
from tierline.llm.simhash_dedup import group_near_duplicates

DOC = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, None), (904, "word"), (905, "WORD")]


def groups_of(nodes, links):
    """Smallest node that each can reach, by plain relaxation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(5, 5), (300, 5), (None, 7)]
    links += [(r.randint(400, 600), r.randint(400, 600)) for _ in range(90)]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups_of({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_exact_dedup_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        assert rows_of(exact_duplicates(spark, folder).collect()) == rows_of(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_exact_dedup_of_odd_rows(spark):
    docs = spark.createDataFrame([(*d, "x") for d in ODD], DOC + ", keep_id string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate_exact(docs).collect()}
    assert got[900] == (903, 3, False) and got[903] == (903, 3, True) and got[904] == (905, 2, False)
    assert deduplicate_exact(docs.limit(0)).isEmpty()


def test_simhash_groups_equal_brute_force(spark):
    r = random.Random(2)
    base = [" ".join(r.choice(["ape", "bee", "cat", "Dog", "eel", "fox"]) for _ in range(150)) for _ in range(20)]
    docs = [(i, r.choice(base) + r.choice(["", " end", " The end", "  "])) for i in range(150)] + ODD
    prints = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    least = groups_of(prints, links)
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in group_near_duplicates(spark.createDataFrame(docs, DOC)).collect()}
    assert got == {i: (f"{prints[i]:016x}", least[i]) for i in prints}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(r, line, vocabulary, times):
    line = list(line)
    for _ in range(times):
        at = r.randrange(len(line))
        line[at : at + r.randint(0, 1)] = r.choice([[], [r.choice(vocabulary)], [r.choice(vocabulary)]])
        line = line or [r.choice(vocabulary)]
    return line


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(3)
    passages = [" ".join(r.choice("abcdefgh") for _ in range(60)) for _ in range(4)]

    def part():
        return r.choice([r.choice(passages)[: r.randint(20, 119)], "x " * r.randint(1, 50), "a b " * r.randint(1, 30), "é\n"])

    docs = [(i, " ".join(part() for _ in range(r.randint(0, 6)))) for i in range(150)] + ODD
    seen, want = set(), {}
    for i, text in sorted(docs):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            removed.update(range(start, start + 20) if window in seen else ())
            seen.add(window)
        want[i] = len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed)
    got = drop_repeated_passages(spark.createDataFrame(docs, DOC)).collect()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept_text) for x in got} == want


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 64)
    vectors = [np.float32(np.random.RandomState(i % 200).randn(6)).tolist() for i in range(900)]
    vectors[5:9] = [None, [0.0] * 6, [float("nan")] * 6, [None] * 6]
    good = [i for i in range(900) if not 5 <= i < 9]
    rows = np.array([vectors[i] for i in good], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.9
    links = [(good[a], good[b]) for a, b in zip(*np.nonzero(near)) if a < b]
    least = groups_of(range(900), links)
    count = dict(zip(good, near.sum(axis=1) - 1))
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in link_embeddings(df).collect()}
    assert got == {i: (count.get(i, 0), least[i], least[i] == i) for i in range(900)}
    assert link_embeddings(df.limit(0)).isEmpty()


def test_equal_vectors_meet_by_their_hash(spark):
    vectors = [[0.0, 1.0], [-0.0, 1.0], None, [1.0, 0.0], None, [0.0, 1.0, 0.0], [0.0, 1.0], [], [None, 1.0], [1.0, -0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)) + [(3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    linked = link_embeddings(df)
    got = sorted((x.vec_id, x.n_links, x.component_id) for x in linked.collect())
    alone = [(i, 0, i) for i in (2, 4, 5, 7, 8)]
    assert got == sorted([(i, 2, 0) for i in (0, 1, 6)] + [(i, 2, 3) for i in (3, 3, 9)] + alone)
    joins = re.findall(r"Join LeftOuter, \(\(?(\w+)#", linked._jdf.queryExecution().optimizedPlan().toString())
    assert joins[0] == "hash"


def test_vectors_that_share_an_id_are_one_node(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [-1.0, 0.0]), (None, [-1.0, 0.0])]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((x.vec_id or 0, x.component_id) for x in got) == [(0, 3), (1, 1), (1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize("dense", [0, 16])
def test_pairs_of_a_large_group_come_in_pieces(monkeypatch, dense):
    monkeypatch.setattr(embedding_dedup, "PAIRS", 1000)
    monkeypatch.setattr(embedding_dedup, "DENSE", dense)
    rows = np.random.default_rng(3).standard_normal((300, 70))
    rows[:200] = 1 + rows[:200] / 3
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pieces = list(embedding_dedup.near_pairs(rows, rows, embedding_dedup.principal_axes(rows), 0.9))
    assert max(len(p) for p, _ in pieces) <= 1000
    found = [pair for p, q in pieces for pair in zip(p.tolist(), q.tolist())]
    assert sorted(found) == [(i, j) for i, j in np.argwhere(rows @ rows.T >= 0.9).tolist()]
    assert len(found) > 10_000
