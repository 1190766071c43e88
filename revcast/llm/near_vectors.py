"""Joining vectors with themselves on cosine similarity, exactly.

On the unit sphere a least similarity is a greatest distance, so this is a range join.
Pivots partition the vectors: each belongs to the cell of its nearest pivot.  By the
triangle inequality a vector can have a partner in another cell only if that cell's pivot
is at most twice the range farther than its own, and at most the range farther than the
cell's outermost vector.  Copies of it go to such cells, of two cells always to the lower
one, and then every cell is joined by itself.

A cell that holds many vectors is cut into blocks, and each pair of blocks is a task, so a
large group of near copies spreads over the cluster.  Equal vectors are compared once.
The result is a row for each vector, never one for each pair.

The more directions vectors spread over, the less a pivot tells: vectors without any
structure go to most cells, and the work then grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm.components import connected_components

MIN_COSINE = 0.95
#: Different vectors of a cell, on average, and at most of a block.
CELL_VECTORS = 8192
#: Most pivots; every task holds them all.
MAX_PIVOTS = 4096
#: Rows of a block that are compared at once.
ROWS_AT_ONCE = 512
#: Angle added to the range, so that rounding loses no link.
_SLACK = 1e-6


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as unit vectors in double precision."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # so that no square is too large or too small
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


class Cells:
    """Cells around pivots; vectors of each length have their own."""

    def __init__(self, pivots: list[tuple[int, int, list[float]]]):
        """``pivots`` holds the number, the length and the components of each."""
        self._of_length = {}
        for length in {length for _, length, _ in pivots}:
            mine = [(number, vector) for number, size, vector in pivots if size == length]
            self._of_length[length] = np.array([number for number, _ in mine]), unit_vectors(pa.array([vector for _, vector in mine]))

    def angles(self, length: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the cells for this length, and the angle between each vector and each pivot."""
        if length not in self._of_length:  # no vector of this rare length became a pivot: one cell takes all
            return np.array([-length]), np.zeros((len(vectors), 1))
        numbers, pivots = self._of_length[length]
        return numbers, np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def _cell_sizes(nodes: DataFrame, cells: Cells) -> dict[int, tuple[int, float]]:
    """Vectors and outermost angle of each cell."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                numbers, angles = cells.angles(length, unit_vectors(part.column("embedding")))
                home, angle = angles.argmin(axis=1), angles.min(axis=1)
                for cell in np.unique(home):
                    inside = home == cell
                    yield pa.RecordBatch.from_pylist([{"cell": int(numbers[cell]), "members": int(inside.sum()), "reach": float(angle[inside].max())}])

    found = nodes.mapInArrow(measure, "cell bigint, members bigint, reach double").groupBy("cell").agg(F.sum("members").alias("members"), F.max("reach").alias("reach"))
    return {row["cell"]: (row["members"], row["reach"]) for row in found.collect()}


def place(nodes: DataFrame, cells: Cells, sizes: dict[int, tuple[int, float]], reach: float) -> DataFrame:
    """Each vector in its own cell, and as a visitor in lower cells that may hold a partner: cell, visitor, node, copies, embedding."""
    limit = reach + _SLACK

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                numbers, angles = cells.angles(length, unit_vectors(part.column("embedding")))
                home, outermost = angles.argmin(axis=1), np.array([sizes.get(number, (0, -np.inf))[1] for number in numbers.tolist()])
                visits = (angles <= angles.min(axis=1, keepdims=True) + 2 * limit) & (angles <= outermost + limit) & (np.arange(len(numbers)) < home[:, None])
                for visitor, (rows, at) in ((False, (np.arange(len(home)), home)), (True, np.nonzero(visits))):
                    columns = [pa.array(numbers[at]), pa.array(np.full(len(rows), visitor))]
                    yield pa.RecordBatch.from_arrays([*columns, *part.select(["node", "copies", "embedding"]).take(pa.array(rows)).columns], ["cell", "visitor", "node", "copies", "embedding"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    return nodes.mapInArrow(spread, f"cell bigint, visitor boolean, node bigint, copies bigint, embedding {kind}")


def _blocks(placed: DataFrame, sizes: DataFrame, block_vectors: int) -> DataFrame:
    """Rows of ``placed`` for every pair of blocks to compare: those of members with each other and with those of visitors."""
    members, visitors = (F.ceil(F.col(name) / block_vectors) for name in ("members", "visitors"))
    cut = placed.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.when(F.col("visitor"), visitors).otherwise(members)))

    def with_each(blocks: Column, first: Callable[[Column], Column], second: Callable[[Column], Column], outside: bool) -> Column:
        numbers = F.filter(F.sequence(F.lit(0).cast("bigint"), blocks), lambda other: other < blocks)
        return F.transform(numbers, lambda other: F.struct(first(other).alias("first"), second(other).alias("second"), F.lit(outside).alias("outside")))

    block = F.col("block")
    among = with_each(members, lambda other: F.least(block, other), lambda other: F.greatest(block, other), False)
    outward = with_each(visitors, lambda other: block, lambda other: other, True)
    inward = with_each(members, lambda other: other, lambda other: block, True)
    pairs = F.explode(F.when(F.col("visitor"), inward).otherwise(F.concat(among, outward)))
    return cut.withColumn("pair", pairs).select("cell", "pair.*", "visitor", "block", "node", "copies", "embedding")


def _least_connected(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node that each row's and each column's node is connected to by ``linked``."""
    while True:
        least = np.minimum(rows, np.where(linked, columns, np.iinfo(np.int64).max).min(axis=1))
        across = np.minimum(columns, np.where(linked, least[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (least == rows).all() and (across == columns).all():
            return rows, columns
        rows, columns = least, across


def compare_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one block or between two: node, a smaller node of its component (or itself) and its number of links."""
    nodes, copies, vectors = table.column("node").to_numpy(), table.column("copies").to_numpy(), unit_vectors(table.column("embedding").combine_chunks())
    side = table.column("visitor" if table.column("outside")[0].as_py() else "block").to_numpy(zero_copy_only=False)
    alone = side.min() == side.max()
    if alone and table.column("outside")[0].as_py():
        return pa.table({"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
    (first,), (second,) = (np.nonzero(side == end) for end in (side.min(), side.max()))
    found = []
    for start in range(0, len(first), ROWS_AT_ONCE):
        rows = first[start : start + ROWS_AT_ONCE]
        linked = vectors[rows] @ vectors[second].T >= cosine
        if alone:
            linked[np.arange(len(rows)), start + np.arange(len(rows))] = False
        with_row, with_column = linked.any(axis=1), linked.any(axis=0)
        rows, columns, linked = rows[with_row], second[with_column], linked[with_row][:, with_column]
        if len(rows):
            roots = _least_connected(linked, nodes[rows], nodes[columns])
            found.append((nodes[rows], roots[0], linked @ copies[columns]))
            found.append((nodes[columns], roots[1], np.zeros(len(columns), np.int64) if alone else copies[rows] @ linked))
    joined = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(["node", "root", "n_links"], joined, strict=True)))


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors at a cosine of ``cosine`` or more, in double precision.
    ``component_id`` is the smallest vec_id that can be reached over links, and the row that has it
    is ``kept``.  Vectors that are null, empty or zero, or hold a null or a number that isn't finite,
    link with nothing, and vectors of different lengths not with each other.  Rows that repeat an id
    are vectors of their own, so they link and are kept alike; a row without an id takes part, but
    never names a component unless no linked one has an id.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "near-vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", key.alias("key"))
    distinct = rows.where("key is not null").groupBy("key").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    distinct.select(F.monotonically_increasing_id().alias("node"), "*", F.size("embedding").alias("length")).write.mode("errorifexists").parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    wanted = min(MAX_PIVOTS, math.ceil(nodes.count() / cell_vectors))
    chosen = nodes.orderBy(F.xxhash64("key"), "node").limit(wanted).select("length", "embedding").collect()
    cells = Cells([(number, row["length"], row["embedding"]) for number, row in enumerate(chosen)])
    sizes = _cell_sizes(nodes, cells)
    placed = place(nodes, cells, sizes, math.acos(cosine))
    counted = placed.groupBy("cell").agg(F.count_if(~F.col("visitor")).alias("members"), F.count_if("visitor").alias("visitors"))
    compared = _blocks(placed, counted, cell_vectors).groupBy("cell", "first", "second", "outside").applyInArrow(lambda table: compare_blocks(table, cosine), "node bigint, root bigint, n_links bigint")
    compared.write.mode("errorifexists").parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    counts = links.groupBy("node").agg(F.sum("n_links").alias("linked"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), f"{folder}/components").toDF("node", "root")
    rooted = nodes.select("node", "key", "copies", "least_id").join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    about = rooted.join(named, "root").select("key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.select("vec_id", "key").join(about, "key", "left")
    result = linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
