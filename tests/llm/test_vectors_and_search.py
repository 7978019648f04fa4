"""Mining, searching and deduplicating against plain computations over odd rows."""

from __future__ import annotations

import glob
import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import blocks, cover_tree, embedding_duplicates, hard_negatives, lexical_search
from ledgerflow.session import work_root
from tests.llm.samples import frame, odd_texts, prose

VECTORS = "vec_id long, embedding array<float>, label int, id string, key long, code string, width int"
NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    """A table whose other columns have names that operators may use themselves."""
    return spark.createDataFrame([(i, v, label, "a", 1, "b", 2) for i, v, label in rows], VECTORS)


def sample_vectors(seed: int, n: int, labels: int = 3) -> list[tuple]:
    """Groups of near copies, exact copies and scaled ones among random vectors of six components."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, 6))
    rows = [(centres[rng.integers(len(centres))] + rng.normal(size=6) * rng.choice([0, 0.05, 0.2, 1])) * rng.choice([1, 1, 3]) for _ in range(n)]
    return [(i, [float(np.float32(x)) for x in row], int(rng.integers(labels))) for i, row in enumerate(rows)]


ODD_VECTORS = [
    (9001, None, 1), (9002, [1.0] * 6, None), (9003, [0.0] * 6, 1), (9004, [NAN] * 6, 1), (9005, [1.0, INF] * 3, 1),
    (9006, [None, 1.0, 1.0, 1.0, 1.0, 1.0], 1), (None, [1.0] * 6, 1), (9007, [], 1), (9008, [1.0, 2.0], 1), (9009, [2.0, 4.0], 1),
    (9010, [1.0] * 6, 2), (9010, [1.0] * 6, 2),
]


def whole(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def expected_negatives(rows: list[tuple], every: int) -> Counter:
    rows = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if i is not None and label is not None and whole(v)}
    out = Counter()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = [(sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for high, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [row for row in scored if row[2] != label and 50 * high <= 100 * row[0] <= 95 * high]
            for rank, (low, negative, _) in enumerate(fitting[:3], 1):
                out[anchor, positive, rank, negative, high, low] += 1
    return out


@pytest.mark.parametrize("block, anchors", [(4096, 1024), (50, 3)])
def test_hard_negatives_match_a_full_sort(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 2)
    monkeypatch.setattr(blocks, "PARTS_AT_ONCE", 5)
    rows = sample_vectors(1, 400) + [(i * 10, [0.0] * 6, 1) for i in range(41, 43)] + ODD_VECTORS
    found = hard_negatives.mine(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    expected = expected_negatives(rows, 10)
    assert len(expected) > 300
    assert Counter(tuple(row) for row in found.collect()) == expected


def test_reading_stops_before_the_end_of_sorted_lists():
    """On vectors along one direction, few of the rows are read."""
    rng = np.random.default_rng(2)
    data = (np.abs(rng.normal(size=(5000, 1))) * 1000 * np.ones((1, 4))).astype("i8")
    block = hard_negatives._Block(np.arange(5000), np.zeros(5000, "i8"), data)
    seen = []
    products = block.products
    block.products = lambda rows, anchors: seen.append(len(rows)) or products(rows, anchors)
    wide = np.array([[-(2**62)]]), np.array([[2**62]])
    best = block.best(np.ones((1, 4), "i8"), np.array([-1]), np.array([0]), True, *wide, 3)
    assert sorted(best[0, 0] // 5000) == sorted(data.sum(1))[-3:]
    assert sum(seen) < 200


def links_expected(rows: list[tuple]) -> Counter:
    def comparable(vector, label) -> bool:
        return label is not None and whole(vector) and any(vector)

    unit = [np.array(v) / np.linalg.norm(v) if i is not None and comparable(v, label) else None for i, v, label in rows]
    near = [
        [k != j and u is not None and w is not None and len(u) == len(w) and rows[k][2] == rows[j][2] and u @ w >= 0.98 for j, w in enumerate(unit)]
        for k, u in enumerate(unit)
    ]
    component = [i for i, *_ in rows]
    changed = True
    while changed:
        changed = False
        for k, line in enumerate(near):
            low = min([component[j] for j, linked in enumerate(line) if linked] + [component[k]], default=None) if any(line) else component[k]
            changed, component[k] = changed or low != component[k], low
    return Counter((i, sum(line), root, i == root) for (i, *_), line, root in zip(rows, near, component))


@pytest.mark.parametrize("block", [8192, 12])
def test_near_duplicate_embeddings_match_all_pairs(spark, monkeypatch, block):
    """Small blocks split the cells, and narrow ones are linked whole."""
    monkeypatch.setattr(cover_tree, "DIRECT", 20)
    monkeypatch.setattr(cover_tree, "STEP", 0)
    rng = np.random.default_rng(3)
    tight = [(5000 + i, [float(np.float32(x)) for x in np.ones(6) + rng.normal(size=6) * 0.001], 1) for i in range(120)]
    rows = sample_vectors(4, 300) + tight + ODD_VECTORS
    found = embedding_duplicates.near_duplicates(vectors(spark, rows), block=block)
    assert Counter(tuple(row) for row in found.collect()) == links_expected(rows)


def test_cover_trees_find_all_links():
    rng = np.random.default_rng(5)
    for spread in (0.001, 0.05, 0.12, 1):
        data = np.concatenate([1 + spread * rng.normal(size=(600, 16)), rng.normal(size=(400, 16))])
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        copies = rng.integers(1, 4, 1000)
        links = cover_tree.Links(data, copies, 0.98)
        tree = links.tree(rng.permutation(1000))
        links.join(tree, tree)
        close = data @ data.T >= 0.98
        np.fill_diagonal(close, False)
        assert (links.counts == close @ copies).all()
        assert (links.roots() == cover_tree.roots(*np.nonzero(close), 1000)).all()


def expected_ranks(docs: list[tuple], queries: list[tuple], k: int) -> Counter:
    def terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))

    held = [(i, terms(text)) for i, text in docs]
    n_docs, n_words = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    found_in = Counter(word for _, t in held for word in t)
    out = Counter()
    for item, text in set(queries):
        scored = []
        for i, t in held:
            m = 100 - 25 + 25 * t.total() * n_docs // n_words
            weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[w] + 1))) for w in terms(text)}
            score = sum(n * weights[w] * (10**9 * t[w] // (1000 * t[w] + 12 * m)) for w, n in terms(text).items() if w in t)
            if score > 0 and i is not None:
                scored.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
            out[item, rank, i, -score] += 1
    return out


@pytest.mark.parametrize("block, queries_at_once", [(16_384, 500), (7, 2)])
def test_ranked_search_matches_scores_of_all_documents(spark, monkeypatch, block, queries_at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "QUERIES", queries_at_once)
    monkeypatch.setattr(lexical_search, "FIRST_VISIT", 1)
    docs = odd_texts() + [(100 + n, prose(n, 5 + 7 * (n % 40))) for n in range(200)]
    asked = [(n, prose(n, 12) + " KA ka Ka") for n in range(8)] + [(8, None), (9, ""), (10, "nowhere"), (11, "ka"), (11, "ka"), (11, "LO 12345"), (None, "mi")]
    found = lexical_search.search_documents(frame(spark, docs).repartition(3), frame(spark, asked).withColumnRenamed("doc_id", "item_id"), 6)
    assert Counter(tuple(row) for row in found.collect()) == expected_ranks(docs, asked, 6)


def test_a_stored_index_is_read_a_few_blocks_at_a_time(spark):
    """Made-up texts of 1 MB without common words fill several blocks in one task."""
    words = F.transform(F.sequence(F.lit(1), F.lit(60_000)), lambda n: F.hex(F.xxhash64("id", n)))
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    indexes = f"{work_root(spark)}/text-index-*".removeprefix("file:")
    before = set(glob.glob(indexes))
    queries = frame(spark, [(1, "nowhere")]).withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search_documents(docs, queries).collect() == []
    (folder,) = set(glob.glob(indexes)) - before
    (stored,) = [pq.ParquetFile(file).metadata for file in glob.glob(f"{folder}/*.parquet")]
    assert stored.num_rows >= 5
    assert max(stored.row_group(n).num_rows for n in range(stored.num_row_groups)) <= 2


def test_empty_tables(spark):
    none, texts = vectors(spark, []), frame(spark, [])
    assert hard_negatives.mine(none, F.lit(True)).collect() == []
    assert embedding_duplicates.near_duplicates(none).collect() == []
    queries = frame(spark, [(1, "ka")]).withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search_documents(texts, queries).collect() == []
    assert lexical_search.search_documents(frame(spark, odd_texts()), queries.limit(0)).collect() == []
