"""Training data binned to one byte per feature, and histogram-based regression trees.

Spark ML's learner needs full-width vectors and re-bins them for every tree, creating a second copy
that spills to disk. Here the rows are binned once and stored in compressed blocks. Each tree level
is one pass that aggregates gradients by node, feature and bin; tasks return only those histograms.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.settings import TreeSettings

# A bin index must fit in one byte.
MAX_BINS = 256

ROWS_PER_BLOCK = 60_000
BLOCKS_PER_FILE = 4

# With more tasks than this, partial histograms are merged on the executors before collecting.
MAX_COLLECTED_SUMS = 16

# Gradients and hessians are quantized to this many bits, so sums are exact in any row order.
GRADIENT_BITS = 20

# Rows are aggregated in chunks of fewer than 2**COUNT_BITS, so that one double can hold both the
# row count and, in its lower bits, the hessian sum.
COUNT_BITS = 16

BatchIterator = Iterator[pa.RecordBatch]

# Maps targets and margins to negative gradients in [-1, 1] and hessians.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# (node, feature, rule), where the rule is the last bin that goes left or a mask of the bins that
# go right. The root is node 0, and split n of a tree creates nodes 2n + 1 and 2n + 2.
Split = tuple[int, int, int | bytes]


@dataclass(frozen=True)
class Bins:
    """Binning scheme, keyed by feature index.

    ``edges`` holds the bin edges of continuous features and ``levels`` the cardinality of
    categorical ones. ``usual`` holds the dominant bin, for features where most rows share one.
    """

    edges: Mapping[int, np.ndarray]
    levels: Mapping[int, int]
    usual: Mapping[int, int]

    @classmethod
    def learn(
        cls, sample: np.ndarray, levels: Mapping[int, int], max_bins: int
    ) -> "Bins":
        """Fit bin edges between a sample's distinct values, using quantiles if it has too many."""
        edges, dominant_bins = {}, {}
        for feature, column in enumerate(sample.T):
            if feature not in levels:
                values, counts = np.unique(column, return_counts=True)
                cuts = np.arange(len(values) - 1)
                if len(values) > max_bins:
                    ranks = np.arange(1, max_bins) * len(column) / max_bins
                    cuts = np.unique(
                        np.searchsorted(counts.cumsum(), ranks).clip(max=cuts[-1])
                    )
                edges[feature] = values[cuts] / 2 + values[cuts + 1] / 2
                column = np.searchsorted(edges[feature], column)
            bin_counts = np.bincount(column.astype(int), minlength=1)
            if bin_counts.max() > 0.7 * len(column):
                dominant_bins[feature] = int(bin_counts.argmax())
        return cls(edges, dict(levels), dominant_bins)

    @property
    def shape(self) -> tuple[int, int]:
        """The number of features and the maximum number of bins per feature."""
        num_bins = [
            *self.levels.values(),
            *(len(edges) + 1 for edges in self.edges.values()),
        ]
        return len(num_bins), max(num_bins)

    def coder(self) -> Callable[[np.ndarray, Sequence[int]], np.ndarray]:
        """Return a function that maps rows to bin indices, given each column's feature index."""
        edges = self.edges

        def encode(values: np.ndarray, feature_indices: Sequence[int]) -> np.ndarray:
            binned = np.empty(values.T.shape, np.uint8)
            for feature, column, out in zip(
                feature_indices, values.T, binned, strict=True
            ):
                out[:] = (
                    np.searchsorted(edges[feature], column)
                    if feature in edges
                    else column
                )
            return np.ascontiguousarray(binned.T)

        return encode


@dataclass(frozen=True)
class BinnedTree:
    """A tree's splits, with each node's row count, gradient sum and hessian sum in ``sums``."""

    splits: Sequence[Split]
    sums: np.ndarray

    @property
    def steps(self) -> np.ndarray:
        """Each node's Newton step."""
        return self.sums[:, 1] / self.sums[:, 2]

    def as_model(self, spark: SparkSession, bins: Bins) -> DecisionTreeRegressionModel:
        """Convert the tree to a Spark ML model, which scores unbinned vectors and can be saved."""
        gateway = spark.sparkContext._gateway
        spark_pkg = gateway.jvm.org.apache.spark
        tree_pkg = spark_pkg.ml.tree
        calculator_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
        leaf_cls = tree_pkg.LeafNode
        internal_cls = tree_pkg.InternalNode
        continuous_cls = tree_pkg.ContinuousSplit
        categorical_cls = tree_pkg.CategoricalSplit
        node_to_split = {split[0]: n for n, split in enumerate(self.splits)}
        steps = self.steps.tolist()

        def to_java_array(values: Sequence[float]) -> object:
            array = gateway.new_array(gateway.jvm.double, len(values))
            for i, value in enumerate(values):
                array[i] = float(value)
            return array

        def build_node(node: int) -> object:
            (count, gradient, hessian), step = self.sums[node], steps[node]
            stats = calculator_cls(
                to_java_array([hessian, gradient, gradient * step]), int(count)
            )
            if node not in node_to_split:
                return leaf_cls(step, 0.0, stats)
            (_, feature, rule), left = (
                self.splits[node_to_split[node]],
                2 * node_to_split[node] + 1,
            )
            if feature in bins.levels:
                left_levels = [
                    level for level in range(bins.levels[feature]) if not rule[level]
                ]
                split = categorical_cls(
                    feature, to_java_array(left_levels), bins.levels[feature]
                )
            else:
                split = continuous_cls(feature, float(bins.edges[feature][rule]))
            children = slice(left, left + 2)
            gain = float(
                (self.sums[children, 1] @ steps[children] - gradient * step) / hessian
            )
            return internal_cls(
                step, 0.0, gain, build_node(left), build_node(left + 1), split, stats
            )

        java_model = spark_pkg.ml.regression.DecisionTreeRegressionModel(
            "tree", build_node(0), bins.shape[0]
        )
        return DecisionTreeRegressionModel(java_model)


@dataclass(frozen=True)
class BinnedRows:
    """Rows stored in ``blocks``, holding binned features and other numeric ``columns``.

    A row's margin is its stored margin (or ``start`` if it has none) plus the steps of the trees
    ``added`` since. All task functions are closures, so executors do not need this package
    installed.
    """

    blocks: DataFrame
    bins: Bins
    columns: StructType
    start: float = 0.0
    added: Sequence[tuple[Sequence[Split], np.ndarray]] = ()

    @classmethod
    def store(cls, rows: DataFrame, bins: Bins, path: str) -> "BinnedRows":
        """Bin the rows and write them to ``path``.

        Rows must not contain nulls. ``features`` is an array of values, or bin indices as bytes.
        """
        columns = rows.drop("features").schema
        encode = bins.coder()
        num_features = bins.shape[0]
        names = [*columns.names, "features"]
        rows_per_block = ROWS_PER_BLOCK

        def bin_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            if pa.types.is_list((features := batch["features"]).type):
                binned = encode(
                    features.flatten().to_numpy().reshape(-1, num_features),
                    range(num_features),
                )
            else:
                binned = np.frombuffer(b"".join(features.to_numpy(False)), np.uint8)
            binned = binned.reshape(-1, num_features).T.copy()
            return [
                *(batch[name].to_numpy(False).copy() for name in names[:-1]),
                binned,
            ]

        def concat_parts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
            return [np.hstack(chunks) for chunks in zip(*parts, strict=True)]

        def build_blocks(batches: BatchIterator) -> Iterator[list[np.ndarray]]:
            parts = []
            for batch in filter(len, batches):
                parts.append(bin_batch(batch))
                if sum(part[-1].shape[1] for part in parts) >= rows_per_block:
                    yield concat_parts(parts)
                    parts = []
            if parts:
                yield concat_parts(parts)

        return cls(_write_blocks(rows, build_blocks, names, path), bins, columns)

    def union(self, other: "BinnedRows") -> "BinnedRows":
        """Return the union with ``other``, which must use the same bins."""
        return replace(self, blocks=self.blocks.union(other.blocks))

    def advanced(
        self, trees: Sequence[BinnedTree], learning_rate: float
    ) -> "BinnedRows":
        """Return a copy with the trees' steps, scaled by the learning rate, added to the margins."""
        return replace(
            self,
            added=[*self.added, *((t.splits, learning_rate * t.steps) for t in trees)],
        )

    def with_stored_margins(self, names: Sequence[str], path: str) -> "BinnedRows":
        """Materialize the margins with the features and named columns, to avoid recomputing them."""
        read_blocks, get_margins, names = (
            self._reader(),
            self._margins(),
            [*names, "features"],
        )

        def append_margins(batches: BatchIterator) -> Iterator[list[np.ndarray]]:
            for block in read_blocks(batches):
                yield [
                    *(block[name] for name in names),
                    *get_margins(block, slice(None), 1),
                ]

        blocks = _write_blocks(
            self._scan(names), append_margins, [*names, "margin"], path
        )
        return replace(self, blocks=blocks, added=())

    def table(
        self, names: Sequence[str], rounds: int = 1, filter_col: str | None = None
    ) -> DataFrame:
        """Return the named columns and a ``margin_<n>`` for each of the last ``rounds`` rounds.

        If ``filter_col`` is given, only rows where it is true are returned.
        """
        read_blocks = self._reader()
        get_margins = self._margins()
        schema = StructType([self.columns[name] for name in names]).toNullable()
        for round_idx in range(rounds):
            schema.add(f"margin_{round_idx}", "double")

        def unpack(batches: BatchIterator) -> BatchIterator:
            for block in read_blocks(batches):
                rows = np.flatnonzero(block[filter_col]) if filter_col else slice(None)
                arrays = [
                    *(block[name][rows] for name in names),
                    *get_margins(block, rows, rounds),
                ]
                yield pa.record_batch(arrays, schema.names)

        return self._scan([*names, filter_col]).mapInArrow(unpack, schema)

    def grow(
        self,
        target_col: str,
        holdout_col: str,
        gradient_fn: GradientFn,
        max_hessian: float,
        settings: TreeSettings,
        seed: int,
    ) -> BinnedTree:
        """Fit a tree level by level to the Newton steps of all rows outside the holdout set.

        Only the smaller child of each split is aggregated; its sibling's histogram is derived by
        subtracting from the parent's.
        """
        gradient_scale = 2.0**-GRADIENT_BITS
        hessian_scale = gradient_scale * 2.0 ** math.ceil(math.log2(max_hessian))

        def quantize_gradients(
            targets: np.ndarray, margins: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            gradient, hessian = gradient_fn(targets, margins)
            return np.rint(gradient / gradient_scale), np.ceil(hessian / hessian_scale)

        def compute_histograms(splits: list[Split], nodes: list[int]) -> np.ndarray:
            quantized = self._histograms(
                target_col, holdout_col, quantize_gradients, splits, nodes
            )
            return quantized * [1, gradient_scale, hessian_scale]

        rng = np.random.default_rng(seed % 2**64)
        num_features = self.bins.shape[0]
        [root_histogram] = compute_histograms([], [0])
        splits, sums, frontier = (
            [],
            [root_histogram[0].sum(axis=0)],
            {0: root_histogram},
        )
        for depth in range(1, settings.max_depth + 1):
            sibling_pairs = []
            for node, histogram in sorted(frontier.items()):
                candidates = rng.permutation(num_features)[
                    : math.ceil(settings.feature_fraction * num_features)
                ]
                if best_split := _find_best_split(
                    histogram, sorted(candidates.tolist()), self.bins, settings
                ):
                    feature, rule, left_sums = best_split
                    splits.append((node, feature, rule))
                    sums += [left_sums, sums[node] - left_sums]
                    children = sorted(
                        [len(sums) - 2, len(sums) - 1], key=lambda n: sums[n][0]
                    )
                    sibling_pairs.append((*children, histogram))
            if not sibling_pairs or depth == settings.max_depth:
                break
            smaller_children = [pair[0] for pair in sibling_pairs]
            histograms = compute_histograms(splits, smaller_children)
            frontier = {}
            for (smaller, larger, parent), histogram in zip(
                sibling_pairs, histograms, strict=True
            ):
                frontier |= {smaller: histogram, larger: parent - histogram}
        return BinnedTree(splits, np.array(sums))

    def _histograms(
        self,
        target_col: str,
        holdout_col: str,
        gradient_fn: GradientFn,
        splits: list[Split],
        nodes: list[int],
    ) -> np.ndarray:
        """Aggregate row counts, gradients and hessians by feature and bin for the given leaves.

        ``gradient_fn`` must return whole numbers. Each row's three statistics are packed into one
        complex number and accumulated together.
        """
        read_blocks = self._reader()
        get_margins = self._margins()
        find_leaves = _make_leaf_finder()
        (num_features, num_bins), dominant_bins = self.bins.shape, self.bins.usual
        shape = (num_features, 3, len(nodes), num_bins)
        num_cells = len(nodes) * num_bins
        chunk_size = 2**COUNT_BITS - 1
        count_unit = 2.0 ** (GRADIENT_BITS + COUNT_BITS)
        node_offsets = np.full(2 * len(splits) + 1, -1)
        node_offsets[nodes] = np.arange(len(nodes)) * num_bins

        def serialize(histogram: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [[pa.compress(histogram.tobytes(), "zstd", True)]], ["sums"]
            )

        def merge_histograms(parts: Iterator[bytes]) -> np.ndarray:
            arrays = (
                np.frombuffer(pa.decompress(p, 8 * math.prod(shape), "zstd"))
                for p in parts
            )
            return sum(arrays, np.zeros(math.prod(shape))).reshape(shape)

        def aggregate_chunk(
            block: dict[str, np.ndarray], offsets: np.ndarray
        ) -> np.ndarray:
            """Return each feature's sums, skipping its dominant bin, followed by leaf totals."""
            gradient, hessian = gradient_fn(
                block[target_col], *get_margins(block, slice(None), 1)
            )
            packed_stats = gradient + 1j * (hessian + count_unit)
            sums = np.zeros((num_features + 1, num_cells), complex)
            for feature, column in enumerate(block["features"]):
                rows = (
                    np.flatnonzero(column != dominant_bins[feature])
                    if feature in dominant_bins
                    else ...
                )
                np.add.at(
                    sums[feature], offsets[rows] + column[rows], packed_stats[rows]
                )
            np.add.at(sums[num_features], offsets, packed_stats)
            counts = np.floor(sums.imag / count_unit)
            return np.stack(
                [counts, sums.real, sums.imag - counts * count_unit], axis=1
            )

        def aggregate_partition(batches: BatchIterator) -> BatchIterator:
            sums = np.zeros((num_features + 1, 3, num_cells))
            for block in read_blocks(batches):
                offsets = node_offsets.take(find_leaves(splits, block["features"]))
                active_rows = np.flatnonzero((offsets >= 0) & ~block[holdout_col])
                for rows in np.split(
                    active_rows, range(chunk_size, len(active_rows), chunk_size)
                ):
                    chunk = {
                        name: values.take(rows, axis=-1)
                        for name, values in block.items()
                    }
                    sums += aggregate_chunk(chunk, offsets[rows])
            histogram = sums[:num_features].reshape(shape)
            leaf_totals = sums[num_features].reshape(shape[1:])
            for feature, bin_idx in dominant_bins.items():
                histogram[feature, :, :, bin_idx] = (
                    leaf_totals - histogram[feature]
                ).sum(axis=2)
            yield serialize(histogram)

        def merge_partials(batches: BatchIterator) -> BatchIterator:
            yield serialize(
                merge_histograms(
                    part.as_buffer() for batch in batches for part in batch["sums"]
                )
            )

        sums_df = self._scan([target_col, holdout_col]).mapInArrow(
            aggregate_partition, "sums binary"
        )
        if self._tasks > MAX_COLLECTED_SUMS:
            sums_df = sums_df.repartition(MAX_COLLECTED_SUMS).mapInArrow(
                merge_partials, "sums binary"
            )
        return merge_histograms(row.sums for row in sums_df.collect()).transpose(
            2, 0, 3, 1
        )

    @property
    def _tasks(self) -> int:
        return self.blocks.sparkSession.sparkContext.defaultParallelism

    def _scan(self, names: Sequence[str | None]) -> DataFrame:
        selected = [
            name
            for name in self.blocks.columns
            if name in (*names, "features", "margin")
        ]
        return self.blocks.selectExpr("row_count", *selected).coalesce(self._tasks)

    def _reader(self) -> Callable[[BatchIterator], Iterator[dict[str, np.ndarray]]]:
        dtypes = {
            f.name: to_arrow_type(f.dataType).to_pandas_dtype() for f in self.columns
        }
        dtypes, num_features = (
            dtypes | {"features": np.uint8, "margin": np.float64},
            self.bins.shape[0],
        )

        def decompress(name: str, data: pa.BinaryScalar, count: int) -> np.ndarray:
            num_bytes = (
                count
                * np.dtype(dtypes[name]).itemsize
                * (num_features if name == "features" else 1)
            )
            values = np.frombuffer(
                pa.decompress(data.as_buffer(), num_bytes, "zstd"), dtypes[name]
            )
            return values.reshape(num_features, count) if name == "features" else values

        def read_blocks(batches: BatchIterator) -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                names = [name for name in batch.column_names if name in dtypes]
                for block_idx, count in enumerate(batch["row_count"].to_pylist()):
                    yield {
                        name: decompress(name, batch[name][block_idx], count)
                        for name in names
                    }

        return read_blocks

    def _margins(self) -> Callable[..., list[np.ndarray]]:
        base_margin = self.start
        added_trees = self.added
        find_leaves = _make_leaf_finder()

        def get_margins(
            block: dict, rows: np.ndarray | slice, rounds: int
        ) -> list[np.ndarray]:
            features = block["features"]
            margins = [
                block.get("margin", np.full(features.shape[1], base_margin))[rows]
            ]
            for splits, steps in added_trees:
                margins = [
                    *margins,
                    margins[-1] + steps.take(find_leaves(splits, features)[rows]),
                ][-rounds:]
            return margins

        return get_margins


def _write_blocks(
    rows: DataFrame,
    build_blocks: Callable[[BatchIterator], Iterator],
    names: Sequence[str],
    path: str,
) -> DataFrame:
    """Compress each block's arrays, write them to Parquet and return the stored blocks.

    Files are kept small because a reader holds a whole file in memory.
    """

    def compress_blocks(batches: BatchIterator) -> BatchIterator:
        for arrays in build_blocks(batches):
            compressed = (
                [pa.compress(array.tobytes(), "zstd", asbytes=True)] for array in arrays
            )
            yield pa.record_batch(
                [[arrays[0].shape[-1]], *compressed], ["row_count", *names]
            )

    blocks = rows.mapInArrow(
        compress_blocks, ", ".join(["row_count long", *(f"{n} binary" for n in names)])
    )
    writer = blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE)
    writer.parquet(path, mode="overwrite", compression="none")
    return rows.sparkSession.read.schema(blocks.schema).parquet(path)


def _make_leaf_finder() -> Callable[[Sequence[Split], np.ndarray], np.ndarray]:
    def find_leaves(splits: Sequence[Split], features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(features.shape[1], np.min_scalar_type(2 * len(splits)))
        for i, (node, feature, rule) in enumerate(splits):
            column = features[feature]
            goes_right = (
                column.tobytes().translate(rule)
                if isinstance(rule, bytes)
                else column > rule
            )
            delta = np.frombuffer(goes_right, np.uint8) + np.array(
                [2 * i + 1 - node], nodes.dtype
            )
            nodes += (nodes == node).view(np.uint8) * delta
        return nodes

    return find_leaves


def _find_best_split(
    histogram: np.ndarray, features: Sequence[int], bins: Bins, settings: TreeSettings
) -> tuple[int, int | bytes, np.ndarray] | None:
    """Find the split that most reduces the weighted squared error.

    Returns the feature, the rule and the left child's sums, or None if no valid split has a
    positive gain. For a categorical feature, the best subset of levels is a prefix of the levels
    sorted by Newton step.
    """
    sums = histogram[features]
    is_categorical = np.isin(features, list(bins.levels))
    with np.errstate(divide="ignore", invalid="ignore"):
        steps = np.where(is_categorical[:, None], sums[..., 1] / sums[..., 2], 0)
        order = np.argsort(steps, axis=1, kind="stable")
        left = np.take_along_axis(sums, order[..., None], axis=1).cumsum(axis=1)
        right = left[:, -1:] - left
        step_diff = left[..., 1] / left[..., 2] - right[..., 1] / right[..., 2]
    is_valid = np.minimum(left[..., 0], right[..., 0]) >= max(settings.min_leaf_rows, 1)
    gains = np.where(is_valid, left[..., 2] * right[..., 2] * step_diff**2, 0)
    best_idx, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[best_idx, split_bin] <= 0:
        return None
    goes_right = ~np.isin(np.arange(MAX_BINS), order[best_idx, : split_bin + 1])
    return (
        features[best_idx],
        goes_right.tobytes() if is_categorical[best_idx] else split_bin,
        left[best_idx, split_bin],
    )
