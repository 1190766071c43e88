"""A multi-output random forest on Spark.

All outputs share the splits of a tree.  To let all 90 steps choose them, the trees are
fit in groups, each on a random projection of the target vectors.  Its variance is on
average the variance summed over all steps, so over the groups the splits reduce the
error of every step (Joly, Geurts and Wehenkel, Random forests with random projections
of the output space, ECML PKDD 2014).

Spark deals the rows out to sets of trees, a task for each set.  It holds the inputs, the
projected targets and a random number per tree of each row, about 200 bytes, and draws the
bootstrap sample of one tree after the other.  There all nodes of a level are split at
once, at any value, until the leaves are pure.  A tree keeps the numbers
of the sampled rows in each of its leaves, not their target vectors.  A prediction is the mean over
trees of the mean target vector in the leaf that a row reaches.  This is the forest read
as an adaptive weighting of training rows (Meinshausen, Quantile Regression Forests, JMLR
2006), so every predicted step lies between the least and greatest training target of
that step.

Trees consider every feature at each split and use bootstrap samples, as a scikit-learn
style random forest does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from revcast import FEATURES, HORIZON
from revcast.io import cut_lineage

TREES = 300
SEED = 42
MAX_DEPTH = 30
"""Trees mostly end before, when their leaves hold one target."""
GROUPS = 5
"""Groups of trees; each is fit on its own projection of the targets."""
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]).tolist()
"""Shares of the rows that a bootstrap sample draws at most 0, 1, 2, ... times (Poisson distribution)."""
VERSION = 4
"""Raised when the same parameters start to give another forest, so that older ones aren't served."""
BROADCAST_LEAF_BYTES = 256 << 20
"""Largest leaves and targets (estimated bytes) that scoring broadcasts instead of shuffling."""

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, left array<int>, first array<int>, rows array<bigint>, importance array<double>"
)
"""One row per tree.  Node k sends a row right, to ``left[k] + 1``, if its input ``feature[k]`` is above ``threshold[k]``.

A leaf has feature -1, and holds the sampled rows ``rows[first[k]:first[k + 1]]``, each as often as it was drawn.
"""


def grow_tree(x: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int) -> dict[str, np.ndarray]:
    """A regression tree on the rows of ``x``, each drawn ``weight`` times, with the places of the rows in its leaves.

    ``order`` lists the rows of unfinished nodes by node and then, for each input, by value,
    so that running sums give the gain of every possible split of a level.
    """
    order = np.argsort(x, axis=0, kind="stable").T
    columns, y = np.ascontiguousarray(x.T), y - np.average(y, weights=weight)
    weighted, offsets = weight * y, np.arange(x.shape[1])[:, None]
    node = np.zeros(len(x), dtype=np.int64)
    feature, threshold = np.full(2 * len(x), -1), np.zeros(2 * len(x))
    left, nodes, importance = np.zeros(2 * len(x), dtype=np.int64), 1, np.zeros(x.shape[1])
    for _ in range(max_depth):
        at = node[order[0]]
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        ends = np.r_[starts[1:], len(at)] - 1
        of = np.repeat(np.arange(len(starts)), ends - starts + 1)
        label = y[order[0]]
        impure = np.maximum.reduceat(label, starts) > np.minimum.reduceat(label, starts)
        counts, totals = weight.take(order), weighted.take(order)
        count, total = np.add.reduceat(counts[0], starts), np.add.reduceat(totals[0], starts)
        np.cumsum(counts, axis=1, out=counts)
        np.cumsum(totals, axis=1, out=totals)
        counts -= np.r_[0, np.cumsum(count)[:-1]][of]
        totals -= np.r_[0, np.cumsum(total)[:-1]][of]
        values = columns.take(order + offsets * len(x))
        possible = np.zeros(values.shape, dtype=bool)
        possible[:, :-1] = values[:, 1:] > values[:, :-1]
        possible[:, ends] = False
        rest = count[of] - counts
        rest[:, ends] = 1
        score = totals**2 / counts
        score += (total[of] - totals) ** 2 / rest
        score[~possible] = -np.inf
        best = np.maximum.reduceat(score, starts, axis=1)
        chosen, top = best.argmax(axis=0), best.max(axis=0)
        split = impure & (top > -np.inf)
        if not split.any():
            break
        places = np.flatnonzero((score[chosen[of], np.arange(len(at))] == top[of]) & split[of])
        places = places[np.r_[True, np.diff(of[places]) > 0]]
        by, parents = chosen[split], at[starts[split]]
        low, high = values[by, places], values[by, places + 1]
        middle = low + (high - low) / 2
        feature[parents], threshold[parents] = by, np.where(middle < high, middle, low)
        left[parents] = nodes + 2 * np.arange(len(parents))
        np.add.at(importance, by, top[split] - total[split] ** 2 / count[split])
        order = order.compress(split[of], axis=1)
        moved = order[0]
        old = node[moved]
        node[moved] = left[old] + (x[moved, feature[old]] > threshold[old])
        short = np.uint16 if 2 * len(parents) <= 1 << 16 else np.int64  # short integers sort in linear time
        child = (node - nodes).astype(short).take(order)
        order = order.take(np.argsort(child, axis=1, kind="stable") + offsets * len(moved))
        nodes += 2 * len(parents)
    drawn = np.repeat(np.arange(len(x)), weight.astype(int))
    return {
        "feature": feature[:nodes], "threshold": threshold[:nodes], "left": left[:nodes], "rows": drawn[np.argsort(node[drawn], kind="stable")],
        "first": np.r_[0, np.cumsum(np.bincount(node[drawn], minlength=nodes))], "importance": importance / (importance.sum() or 1.0),
    }


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]).reshape(len(column), -1)


def _binned(x: np.ndarray, bins: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each input as the number of its quantile range, and the upper ends of the ranges."""
    ends = [np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower")) for column in x.T]
    return np.stack([np.searchsorted(e, column) for e, column in zip(ends, x.T)], axis=1).astype(float), ends


class Trees:
    """The trees as arrays, for scoring; ``targets`` (row, vector) are left out where the leaves are joined instead."""

    def __init__(self, trees: DataFrame, targets: DataFrame | None = None):
        names = ["feature", "threshold", "left"] + (["first", "rows"] if targets is not None else [])
        table = trees.orderBy("tree").select("tree", *names).toArrow()
        self.numbers = table["tree"].to_pylist()
        self.trees = [{name: table[name][i].values.to_numpy(zero_copy_only=False) for name in names} for i in range(len(table))]
        if targets is not None:
            found = targets.orderBy("row").toArrow()
            row, self.targets = found["row"].to_numpy(), _matrix(found["target"])
            for tree in self.trees:
                tree["rows"] = np.searchsorted(row, tree["rows"]).astype(np.int32)

    @staticmethod
    def _leaf(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
        node, inner = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(inner := inner[tree["feature"][node[inner]] >= 0]):
            at = node[inner]
            node[inner] = tree["left"][at] + (x[inner, tree["feature"][at]] > tree["threshold"][at])
        return node

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` reaches in every tree."""
        return np.stack([self._leaf(tree, x) for tree in self.trees], axis=1)

    def mean_of(self, x: np.ndarray) -> np.ndarray:
        """Mean over trees of the mean target vector in the leaf that each row of ``x`` reaches."""
        total = np.zeros((len(x), self.targets.shape[1]))
        for tree in self.trees:
            leaves, place = np.unique(self._leaf(tree, x), return_inverse=True)
            first, size = tree["first"][leaves], tree["first"][leaves + 1] - tree["first"][leaves]
            starts = np.r_[0, np.cumsum(size)[:-1]]
            rows = tree["rows"][np.arange(size.sum()) + np.repeat(first - starts, size)]
            total += (np.add.reduceat(self.targets[rows], starts, axis=0) / size[:, None])[place]
        return total / len(self.trees)


@dataclass
class VectorForest:
    """A fitted forest: its trees (``TREE_SCHEMA``) and the target vector of each training row (row, target)."""

    trees: DataFrame
    targets: DataFrame
    features: tuple[str, ...] = FEATURES
    outputs: int = HORIZON
    _lookup: object = None

    @property
    def leaves(self) -> DataFrame:
        """Every leaf with the sampled rows that it holds: (tree, leaf, rows)."""
        nodes = self.trees.select("tree", "first", "rows", F.posexplode("feature").alias("leaf", "_by")).where("_by < 0")
        start, end = F.get("first", F.col("leaf")), F.get("first", F.col("leaf") + 1)
        return nodes.select("tree", "leaf", F.slice("rows", start + 1, end - start).alias("rows"))

    @property
    def leaf_rows(self) -> int:
        """Number of leaves of all trees."""
        return self.trees.agg(F.sum(F.size(F.filter("feature", lambda by: by < 0)))).first()[0]

    def lookup(self):
        """Trees and targets broadcast as arrays (built once per model)."""
        if self._lookup is None:
            self._lookup = self.trees.sparkSession.sparkContext.broadcast(Trees(self.trees, self.targets))
        return self._lookup

    def leaf_bytes(self) -> int:
        """Estimated in-memory size of the trees with their leaves and of the targets."""
        size = self.trees.agg(F.sum(28 * F.size("feature") + 8 * F.size("rows")), F.max(F.size("rows"))).first()
        return size[0] + size[1] * 8 * self.outputs

    def save(self, path: str) -> None:
        """Persist trees and targets under ``path``, which must not exist yet."""
        self.trees.write.mode("errorifexists").parquet(f"{path}/trees")
        self.targets.write.mode("errorifexists").parquet(f"{path}/targets")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "VectorForest":
        trees, targets = spark.read.parquet(f"{path}/trees"), spark.read.parquet(f"{path}/targets")
        return VectorForest(trees, targets, FEATURES, targets.select(F.size("target")).first()[0])

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """(feature, position, importance) of every input: its share in the error that a tree's splits take away, averaged over trees."""
        found = self.trees.orderBy("tree").select("importance").collect()
        imp = np.mean([row["importance"] for row in found], axis=0)
        rows = [(name, i, float(imp[i])) for i, name in enumerate(self.features)]
        return spark.createDataFrame(rows, "feature string, position int, importance double")


def _assembled(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with their inputs as the array ``_x``; an error for a missing one."""
    doubles = rows.withColumns({c: F.col(c).cast("double") for c in features})
    found = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error").transform(doubles)
    return found.withColumn("_x", vector_to_array("_x"))


def projections(groups: int, outputs: int, seed: int) -> list[list[float]]:
    """Random weights of the ``outputs`` for each group, the same for the same seed."""
    return np.random.default_rng(seed).normal(size=(groups, outputs)).tolist()


def fit_forest(rows: DataFrame, target: str = "targets", trees: int = TREES, seed: int = SEED,
               max_depth: int = MAX_DEPTH, max_bins: int | None = None,
               features: Sequence[str] = FEATURES, outputs: int = HORIZON, groups: int = GROUPS) -> VectorForest:
    """Fit one forest with shared splits for every element of the ``target`` array.

    ``rows`` holds the feature columns and ``target`` (array<double>, ``outputs``
    elements on every row).  What a tree draws of a row follows from the row itself, and for equal
    rows from their count, so the forest repeats for the same input and seed.  Trees can split
    at each value, or with ``max_bins`` at so many quantiles.  Trees and targets are
    checkpointed so later scoring does not refit anything.
    """
    order = [c for c in ("date", "country") if c in rows.columns]
    inputs = _assembled(rows, features).select(F.xxhash64(*order, "_x", target).alias("_hash"), "_x", F.col(target).alias("target"))
    equal = F.row_number().over(Window.partitionBy("_hash").orderBy("_x", "target"))
    numbered = cut_lineage(inputs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("_hash", equal).alias("_hash"), "_x", "target"))
    groups = min(groups, trees)
    labels = [
        F.aggregate(F.zip_with("target", F.lit(weights), lambda y, weight: y * weight), F.lit(0.0), lambda a, v: a + v)
        for weights in projections(groups, outputs, seed)
    ]
    sets = min(trees, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    dealt = numbered.select("row", "_hash", "_x", F.array(*labels).alias("_labels")).select("*", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("_set"))
    draws = [F.xxhash64("_hash", F.col("_set") + first, F.lit(seed)) for first in range(0, trees, sets)]

    def grow(key, table):
        table, first = table.sort_by("_hash"), key[0].as_py()
        inputs, labels, row = _matrix(table["_x"]), _matrix(table["_labels"]), table["row"].to_numpy()
        chance = (_matrix(table["_draws"]) & ((1 << 53) - 1)) / float(1 << 53)
        grown = []
        for place, number in enumerate(range(first, trees, sets)):
            drawn = np.searchsorted(DRAWS, chance[:, place], side="right")
            sampled = np.flatnonzero(drawn)
            if not len(sampled):
                continue
            x, ends = _binned(inputs[sampled], max_bins) if max_bins else (inputs[sampled], None)
            tree = grow_tree(x, labels[sampled, number * groups // trees], drawn[sampled].astype(float), max_depth)
            if ends:
                tree["threshold"] = np.array([ends[by][int(cut)] if by >= 0 else 0.0 for by, cut in zip(tree["feature"], tree["threshold"])])
            tree["rows"] = row[sampled[tree["rows"]]]
            grown.append({"tree": number} | tree)
        return pa.Table.from_pylist(grown, schema=pa.schema([
            ("tree", pa.int32()), ("feature", pa.list_(pa.int32())), ("threshold", pa.list_(pa.float64())), ("left", pa.list_(pa.int32())),
            ("first", pa.list_(pa.int32())), ("rows", pa.list_(pa.int64())), ("importance", pa.list_(pa.float64())),
        ]))

    placed = dealt.repartitionById(sets, "_set").withColumn("_draws", F.array(*draws))  # hashed, some tasks would get several sets and others none
    grown = cut_lineage(placed.groupBy("_set").applyInArrow(grow, TREE_SCHEMA))
    if grown.isEmpty():
        raise ValueError("a forest needs training rows")
    return VectorForest(grown, numbered.select("row", "target"), tuple(features), outputs)


def predict(forest: VectorForest, rows: DataFrame, keys: Sequence[str], method: str = "auto") -> DataFrame:
    """Mean leaf vector over trees for every row: (*keys, predictions).

    ``keys`` must identify a row.  The training matrix is bounded by the calendar, not by the
    line volume.  When trees and targets are under ``BROADCAST_LEAF_BYTES`` they are broadcast,
    and each task averages its rows' leaf vectors with numpy, batch by batch; above that
    size only the splits are broadcast, the leaves that a row reaches are joined to their
    training rows, and the targets of these are averaged, each by its weight over all trees.
    ``method`` is ``"auto"`` (that choice), ``"broadcast"`` or ``"join"``.
    """
    if method not in ("auto", "broadcast", "join"):
        raise ValueError(f"unknown method {method!r}")
    columns = dict.fromkeys([*keys, *forest.features])  # a key may be a feature too
    data = _assembled(rows.select(*columns), forest.features).select(*[F.col(c) for c in keys], "_x")
    if method == "broadcast" or (method == "auto" and forest.leaf_bytes() <= BROADCAST_LEAF_BYTES):
        return _scored(data, keys, "predictions", DoubleType(), forest.lookup(), Trees.mean_of)
    splits = rows.sparkSession.sparkContext.broadcast(Trees(forest.trees))
    reached = _scored(data, keys, "_leaves", IntegerType(), splits, Trees.leaves_of)
    exploded = reached.select(*keys, F.posexplode("_leaves").alias("_place", "leaf"))
    exploded = exploded.withColumn("tree", F.get(F.lit(splits.value.numbers), F.col("_place")))
    shares = exploded.join(forest.leaves, ["tree", "leaf"]).select(*keys, F.explode("rows").alias("row"), (1 / F.size("rows")).alias("_share"))
    weights = shares.groupBy(*keys, "row").agg(F.sum("_share").alias("_share"))
    mean = Summarizer.mean(array_to_vector("target"), F.col("_share"))
    return weights.join(forest.targets, "row").groupBy(*keys).agg(vector_to_array(mean).alias("predictions"))


def _scored(data: DataFrame, keys: Sequence[str], name: str, kind, trees, score) -> DataFrame:
    """``keys`` and the array ``name`` that ``score`` gives for the inputs of each row with the broadcast ``trees``."""
    key_fields = [f for f in data.schema.fields if f.name in keys]
    schema = StructType([*key_fields, StructField(name, ArrayType(kind))])

    def score_batches(batches):
        for pdf in batches:
            if len(pdf):
                out = pdf[[f.name for f in key_fields]].copy()
                out[name] = list(score(trees.value, np.stack(pdf["_x"].to_numpy())))
                yield out

    return data.mapInPandas(score_batches, schema)


def top_driver(forest: VectorForest | None, spark: SparkSession) -> DataFrame:
    """Name of the most important input, the first in feature order on ties.

    Without a model the summary's default driver is named.
    """
    from revcast.functions.forecast import DEFAULT_DRIVER

    if forest is None:
        return spark.createDataFrame([(DEFAULT_DRIVER,)], "top_driver string")
    imp = forest.feature_importances(spark)
    return imp.agg(
        F.max_by("feature", F.struct(F.col("importance"), -F.col("position"))).alias("top_driver")
    )
