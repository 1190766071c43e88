"""Clusters and links of vectors and divergence of sources against plain Python."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revcast.io import read_table
from revcast.llm import centroids, near_vectors, source_divergence

#: Made up for the test: vectors that can't be measured.
UNUSABLE = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("-inf")]]


def plain_clusters(vectors):
    points = {vec_id: tuple(math.floor(1024 * x) for x in vector) for vec_id, vector in vectors}
    order = sorted(points, key=lambda vec_id: hashlib.sha256(f"3:{vec_id}".encode()).hexdigest())
    middles = [points[vec_id] for vec_id in order[:8]]

    def nearest(point):
        return min((sum((x - y) ** 2 for x, y in zip(point, middle, strict=True)), number) for number, middle in enumerate(middles))

    for _ in range(10):
        members = defaultdict(list)
        for point in points.values():
            members[nearest(point)[1]].append(point)
        middles = [tuple(sum(xs) // len(xs) for xs in zip(*members[i], strict=True)) if members[i] else middle for i, middle in enumerate(middles)]
    placed = {vec_id: nearest(point) for vec_id, point in points.items()}
    inertia = Counter()
    for distance, number in placed.values():
        inertia[number] += distance
    digests = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in middles]
    return {vec_id: (number, distance, inertia[number], sum(inertia.values()), digests[number]) for vec_id, (distance, number) in placed.items()}


def test_clusters_match_plain_search(spark, small_folder):
    rng = random.Random(4)
    real = [(row["vec_id"], row["embedding"]) for row in read_table(spark, small_folder, "embeddings").collect()]
    made = [(10_000 + i, [rng.choice([-1.0, 0.0, 0.5, 3.0])] * 64 if i % 3 else [rng.gauss(0, 10) for _ in range(64)]) for i in range(60)]
    odd = [(20_000 + i, vector) for i, vector in enumerate(UNUSABLE)]
    for vectors in (real, made, made[:5], [(i, [1.0] * 64) for i in range(20)]):
        table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
        single = [(row["vec_id"], row["embedding"]) for row in table.where("vec_id < 20000").collect()]
        found = {row[0]: tuple(row)[1:] for row in centroids.cluster_vectors(table.selectExpr("*", "1 as steps", "2 as cluster")).collect()}
        assert found == plain_clusters(single)
    assert centroids.cluster_vectors(spark.createDataFrame(odd, "vec_id bigint, embedding array<float>")).count() == 0


def test_nearest_centroid_is_exact_for_many_centroids():
    rng = np.random.default_rng(1)
    points = rng.integers(-3000, 3000, (50, 16)) + rng.integers(-3000, 3000, (50, 1))
    points = np.concatenate([points, points[:10]])
    vectors = rng.integers(-3000, 3000, (500, 16)) + rng.integers(-3000, 3000, (500, 1))
    distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
    chosen, best = centroids.Centroids([tuple(point) for point in points]).nearest(vectors)
    assert (chosen == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
    with pytest.raises(ValueError):
        centroids.Centroids([(1, 2), (centroids.MAX_STEPS, 0)])


def check_vector_links(spark, rows, **sizes):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as node", "2 as copies", "'x' as label")
    found = Counter(tuple(row) for row in near_vectors.link_vectors(table, **sizes).collect())
    usable = [(i, np.array(v, np.float32).astype(float)) for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(np.float32(v))]
    root, links = list(range(len(rows))), Counter()
    for (i, a), (j, b) in itertools.combinations(usable, 2):
        if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
            links[i] += 1
            links[j] += 1
            old, new = root[j], root[i]
            root = [new if r == old else r for r in root]
    least = defaultdict(list)
    for (vec_id, _), r in zip(rows, root, strict=True):
        least[r].extend([] if vec_id is None else [vec_id])
    expected = [(vec_id, links[i], min(least[root[i]], default=None)) for i, (vec_id, _) in enumerate(rows)]
    assert found == Counter((vec_id, n, component, vec_id == component) for vec_id, n, component in expected)


def test_links_of_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(12, 24))
    near = [middles[min(i % 17, 11)] + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.3]) for i in range(400)]
    rows = [(i, vector.tolist()) for i, vector in enumerate([*near, *near[:20], *(3e-20 * x for x in near[20:30]), *rng.normal(size=(30, 2)), *rng.normal(size=(9, 3))])]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [None] * 24), (904, [float("inf")] * 24), (None, near[0].tolist()), (5, near[100].tolist()), (5, near[5].tolist())]
    check_vector_links(spark, rows + odd)
    check_vector_links(spark, rows + odd, cell_vectors=40)
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_one_group_of_near_vectors_is_cut_into_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (1 + rng.normal(size=16) * 0.17).tolist()) for i in range(300)] + [(1000 + i, [1.0] * 16) for i in range(200)]
    check_vector_links(spark, rows, cell_vectors=30)


def test_pivots_spare_most_cells_of_grouped_vectors(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(40, 64))
    rows = [(i, 1, 64, (middles[i % 40] + rng.normal(size=64) * 0.05).tolist()) for i in range(2000)]
    nodes = spark.createDataFrame(rows, "node bigint, copies bigint, length int, embedding array<double>")
    cells = near_vectors.Cells([(i, 64, middle.tolist()) for i, middle in enumerate(middles)])
    placed = near_vectors.place(nodes, cells, near_vectors._cell_sizes(nodes, cells), math.acos(0.95))
    assert placed.count() == 2000


def plain_audit(rows, least, top):
    documents, counts = defaultdict(Counter), {}
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda x: x[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
    result = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        groups = {source: count for (of, source), count in counts.items() if of == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        price = lambda p, q: (p - q) ** 2 // (p + q)
        p, whole = {source: shares(count) for source, count in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            pairs = [(other, sum(price(p[source][t], p[other][t]) for t in kept)) for other in groups if other != source]
            terms = [(t, price(p[source][t], whole[t])) for t in kept if count[t] and p[source][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return result


def test_source_audit_matches_plain_counts(spark, mid_folder, monkeypatch):
    real = [tuple(row) for row in read_table(spark, mid_folder, "documents").select("lang", "source", "text").collect()]
    odd = [(None, None, "Été ÉTÉ a`b{c}d\x7fe 😀x"), (None, "s", None), ("xx", "a", "1 2 3"), ("xx", None, ""), ("xx", "b", None), ("en", "silent", "123")] + [("yy", "z", "one two")] * 12
    for slice_terms, block_sources in ((source_divergence.SLICE_TERMS, source_divergence.BLOCK_SOURCES), (100, 3)):
        monkeypatch.setattr(source_divergence, "SLICE_TERMS", slice_terms)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block_sources)
        table = spark.createDataFrame(real + odd, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n", "3 as total")
        found = [tuple(row) for row in source_divergence.audit_sources(table).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_audit(real + odd, 10, 10)
    assert source_divergence.audit_sources(table.limit(0)).count() == 0


def test_shares_of_counts_beyond_a_billion():
    for count, total, vocabulary in ((0, 0, 1), (10**13, 10**14, 10**6), (7 * 10**12 + 3, 9 * 10**12 + 1, 12345)):
        assert source_divergence.share(count, total, vocabulary) == 1 + 10**9 * (count + 2) // (total + 2 * vocabulary)
