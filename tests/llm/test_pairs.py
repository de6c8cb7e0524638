"""Operators on pairs against brute force, on small rows with odd cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from ordermart.llm import embedding_dedup
from ordermart.llm.components import connected_components
from ordermart.llm.decontaminate import find_passages
from ordermart.llm.embedding_dedup import link_vectors
from ordermart.llm.jaccard_join import jaccard_components


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def near_copies(rng, size):
    words = [f"w{k}" for k in range(60)]
    texts = []
    while len(texts) < size:
        base = [rng.choice(words) for _ in range(rng.randint(1, 80))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts[:size]


def test_jaccard_groups_equal_brute_force(spark):
    texts = [*near_copies(random.Random(1), 150), None, "", " \t\n", "One two", "one TWO", "x " * 5000]
    docs = dict(enumerate(texts))
    sets = {i: shingle_set(t) for i, t in docs.items()}
    alike = [(a, b) for a, b in combinations(docs, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(docs, alike)
    frame = spark.createDataFrame([(i, t, i) for i, t in docs.items()] + [(None, "no id", 0), (0, texts[0], 0)], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in docs}


def test_jaccard_of_no_documents(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (1, 0)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}


def test_passages_are_found_where_they_are(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(30)]
    edited = [*item[:29], "changed"]
    fill = lambda n: [word() for _ in range(n)]
    texts = [" ".join(fill(40) + item + fill(9)), " ".join(fill(3) + edited), " ".join(fill(200)), " ".join(fill(50) + item[:12]), None, "", " ".join(item).upper() + "!", "yes no", "I say yes no to it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "Yes, no."), (5, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word, r.n_words) for r in find_passages(docs, bench).collect()}
    assert got == {(0, 5): (1.0, 40, 30), (1, 5): (0.926, 2, 30), (6, 5): (1.0, 0, 30), (7, 8): (1.0, 0, 2)}
    assert find_passages(docs, bench.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=8) * 0.18], i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(4)] + [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, rows[0][1], None), (304, [], 0), (305, [1.0, 2.0], 0)]
    good = {i: (np.array(v) / np.linalg.norm(v), c) for i, v, c in rows if i < 300}
    links = [(a, b) for a, b in combinations(good, 2) if good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    want, ids = groups([r[0] for r in rows], links), [r[0] for r in rows]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (sum(i in x for x in links), want[i], want[i] == i) for i in ids}


def test_vectors_are_sent_once_per_block_and_linked_across_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16))
    x[1500:] = x[:1500] + rng.normal(size=(1500, 16)) * 0.25
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 16 * 600)
    written, store = {}, embedding_dedup.stored
    monkeypatch.setattr(embedding_dedup, "stored", lambda frame, name: written.setdefault(name, store(frame, name)))
    got = {r.vec_id: r.n_links for r in link_vectors(docs).collect()}
    assert got == dict(enumerate((linked.sum(1) - 1).tolist())) and sum(got.values()) > 1000
    assert written["cells"].count() == len(x)


def test_cells_out_of_reach_are_not_compared():
    rng = np.random.default_rng(7)
    centres = np.eye(3)
    x = np.repeat(centres, 50, axis=0) + rng.normal(size=(150, 3)) * 0.05
    cells, angles = embedding_dedup.home_cells(x / np.linalg.norm(x, axis=1, keepdims=True), centres)
    assert cells.tolist() == [0] * 50 + [1] * 50 + [2] * 50
    radii = np.array([angles[:50].max() + angles[50:100].max(), 1.3])
    assert embedding_dedup.in_reach(centres[[0, 0]], centres[[1, 1]], radii, 0.93).tolist() == [False, True]


def test_word_blocks_do_not_depend_on_their_size():
    from ordermart.llm.tokens import Words, text_blocks

    texts = pa.array(["a b", None, "", "ab", "Ärger  im\tHaus ", "c"])
    hashes = [np.concatenate([Words(d, o).hashes for _, _, d, o in text_blocks(texts, n)]).tolist() for n in (1, 7, 1000)]
    assert hashes[0] == hashes[1] == hashes[2] and len(hashes[0]) == 7
