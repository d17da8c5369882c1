"""Compress vectors to short codes with product quantisation, using exact integer arithmetic.

Each task groups its vectors into pages. Within a page, the points of each subspace (part) are sorted along a Hilbert
curve and split into flat blocks that store their bounding box and sum. A centroid (codebook entry) is pruned for a
block if its minimum distance to the box exceeds the smallest maximum distance of any centroid, or if the centroid with
that smallest maximum is closer even at the corner most favourable to the candidate. Only the remaining candidates are
compared with the points, and a block with a single candidate is aggregated from its precomputed sum.

A page holds every subspace of its vectors, so vectors are never shuffled: each k-means iteration shuffles only one
partial sum per task and centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    conv,
    flatten,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    substring,
    transform,
)

from lapsecast.functions.literals import typed_literal
from lapsecast.llm.arrays import (
    make_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from lapsecast.llm.hilbert import hilbert_order
from lapsecast.llm.tasks import map_batches
from lapsecast.llm.vector_search import is_finite_vector
from lapsecast.session import checkpoint_frame
from lapsecast.storage.files import HadoopFileSystem

# Number of point-to-centroid component differences held in memory at once.
_DIFFERENCES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class PageSizeConfig:
    """Vector components per page and points per block. These sizes bound memory use and do not affect results."""

    components: int = 2**20
    block: int = 32


class Blocks(NamedTuple):
    """One subspace of a page: `points` in Hilbert order, their source `rows`, and each block's bounding box and sum."""

    points: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, size: int) -> "Blocks":
        rows = hilbert_order(points)
        block_starts = np.arange(0, len(points), size)
        points = points[rows]
        return cls(
            points,
            rows,
            *(
                ufunc.reduceat(points, block_starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            ),
        )

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Return a per-block mask of the centroids that could be nearest to one of its points, including ties."""
        min_dist, max_dist = np.zeros((2, len(self.low), len(entries)), np.int64)
        for low, high, centroid_coords in zip(self.low.T, self.high.T, entries.T):
            below = low[:, None] - centroid_coords
            above = centroid_coords - high[:, None]
            min_dist += np.maximum(np.maximum(below, above), 0) ** 2
            max_dist += np.minimum(below, above) ** 2
        margin = np.zeros_like(min_dist)
        for low, high, centroid_coords, best_coords in zip(
            self.low.T, self.high.T, entries.T, entries[max_dist.argmin(axis=1)].T
        ):
            corner = np.where(
                centroid_coords > best_coords[:, None], high[:, None], low[:, None]
            )
            margin += (corner - centroid_coords) ** 2 - (
                corner - best_coords[:, None]
            ) ** 2
        return (min_dist <= max_dist.min(axis=1, keepdims=True)) & (margin <= 0)

    def nearest(
        self, entries: np.ndarray, candidate_mask: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield point positions, nearest centroid ids and squared distances for the blocks that have candidates.

        Blocks with the same number of candidates are batched into one dense computation. Candidates are in ascending
        order, so ties go to the lowest centroid id.
        """
        candidate_counts = candidate_mask.sum(axis=1)
        for n_candidates in np.unique(candidate_counts[candidate_counts > 0]):
            block_ids = np.flatnonzero(candidate_counts == n_candidates)
            for chunk in np.array_split(
                block_ids,
                math.ceil(
                    len(block_ids) * size * n_candidates / _DIFFERENCES_PER_CHUNK
                ),
            ):
                candidate_ids = np.nonzero(candidate_mask[chunk])[1].reshape(
                    len(chunk), n_candidates
                )
                positions = chunk[:, None] * size + np.arange(size)
                distances = np.zeros((len(chunk), size, n_candidates), np.int64)
                for point_coords, centroid_coords in zip(self.points.T, entries.T):
                    distances += (
                        point_coords.take(positions, mode="clip")[:, :, None]
                        - centroid_coords[candidate_ids][:, None]
                    ) ** 2
                in_bounds = positions < len(self.points)
                nearest_ids = np.take_along_axis(
                    candidate_ids, distances.argmin(axis=2), 1
                )
                yield positions[in_bounds], nearest_ids[in_bounds], distances.min(
                    axis=2
                )[in_bounds]


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return make_list_array(np.array([0, len(values)]), values)


def _paginate(
    batches: Iterator[pa.RecordBatch], parts: int, width: int, size: PageSizeConfig
) -> Iterator[pa.RecordBatch]:
    def build_page(rows: pa.RecordBatch) -> pa.RecordBatch:
        lengths = rows["vector"].value_lengths().to_numpy()
        padded = np.zeros((len(rows), parts * width), np.int64)
        padded[
            offsets_to_segment_ids(counts_to_offsets(lengths)),
            concat_ranges(0, lengths),
        ] = (
            rows["vector"].flatten().to_numpy()
        )
        fields = zip(
            *[Blocks.of(points, size.block) for points in np.hsplit(padded, parts)]
        )
        block_columns = {
            name: _to_single_list_array(np.stack(field).ravel())
            for name, field in zip(Blocks._fields, fields)
        }
        return pa.record_batch(
            {"carried": _to_single_list_array(rows["carried"]), **block_columns}
        )

    pending = []
    rows_per_page = max(size.components // (parts * width), 1)
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        full_page_rows = len(rows) // rows_per_page * rows_per_page
        yield from (
            build_page(rows.slice(start, rows_per_page))
            for start in range(0, full_page_rows, rows_per_page)
        )
        pending = [rows[full_page_rows:]]
    yield from map(build_page, filter(len, pending))


def _unpack_pages(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[tuple[dict, list[Blocks]]]:
    parts, _, width = codebooks.shape
    for batch in batches:
        for page in batch.to_struct_array():
            shapes = {
                name: (parts, -1) if name == "rows" else (parts, -1, width)
                for name in Blocks._fields
            }
            fields = [
                page[name].values.to_numpy().reshape(shape)
                for name, shape in shapes.items()
            ]
            yield page, [Blocks(*subspace_fields) for subspace_fields in zip(*fields)]


def _compute_cluster_sums(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `total` and `count` of each centroid's assigned points, per codebook component (flat index `cell`)."""
    totals = np.zeros_like(codebooks)
    counts = np.zeros(codebooks.shape[:2], np.int64)
    for _, subspaces in _unpack_pages(batches, codebooks):
        for blocks, centroids, total, count in zip(
            subspaces, codebooks, totals, counts
        ):
            candidate_mask = blocks.shortlists(centroids)
            single_candidate_blocks = np.flatnonzero(candidate_mask.sum(axis=1) == 1)
            centroid_ids = candidate_mask[single_candidate_blocks].argmax(axis=1)
            np.add.at(total, centroid_ids, blocks.sums[single_candidate_blocks])
            np.add.at(
                count,
                centroid_ids,
                np.minimum(len(blocks.points) - single_candidate_blocks * size, size),
            )
            candidate_mask[single_candidate_blocks] = False
            for positions, nearest_ids, _ in blocks.nearest(
                centroids, candidate_mask, size
            ):
                np.add.at(total, nearest_ids, blocks.points[positions])
                np.add.at(count, nearest_ids, 1)
    cells = {
        "cell": np.arange(totals.size),
        "total": totals.ravel(),
        "count": counts.repeat(codebooks.shape[2]),
    }
    yield pa.record_batch(cells).filter(cells["count"] > 0)


def _encode_pages(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    for page, subspaces in _unpack_pages(batches, codebooks):
        passthrough = page["carried"].values
        codes = np.empty((len(passthrough), len(subspaces)), np.uint8)
        errors = np.zeros(len(passthrough), np.int64)
        for blocks, centroids, subspace_codes in zip(subspaces, codebooks, codes.T):
            for positions, nearest_ids, distances in blocks.nearest(
                centroids, blocks.shortlists(centroids), size
            ):
                subspace_codes[blocks.rows[positions]] = nearest_ids
                errors[blocks.rows[positions]] += distances
        packed = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(len(subspaces)), len(codes), [None, pa.py_buffer(codes)]
        )
        yield pa.record_batch(
            {"carried": passthrough, "code": packed.cast(pa.binary()), "error": errors}
        )


class ProductQuantizer:
    """Trains codebooks for and encodes `vectors`, which has the columns `vec_id` and `embedding`.

    The constructor checkpoints the vectors as pages in the shared directory.

    Each component x is quantised to floor(`scale` * x). Rows whose vector is null or has a null or non-finite
    component are dropped. Vectors, including empty ones, are zero-padded to the longest length (at least
    `min_length`), rounded up to a multiple of `parts`. Rows are not deduplicated. A component large enough to overflow
    squared distances raises a ValueError that reports its `vec_id`.

    Codebooks are integer arrays of shape (parts, entries, components per part). Codebooks with mismatched subspace
    dimensions are rejected, as are empty ones if there are vectors to assign.
    """

    def __init__(
        self,
        vectors: DataFrame,
        parts: int = 16,
        scale: int = 256,
        page_size: PageSizeConfig = PageSizeConfig(),
        min_length: int = 1,
    ):
        self._parts = parts
        self._scale = scale
        self._block = page_size.block
        self._kept = vectors.filter(is_finite_vector(col("embedding")))
        max_abs = (
            greatest(
                array_max("embedding"), -array_min("embedding").cast("double"), lit(0.0)
            )
            * scale
        )
        stats = self._kept.agg(
            F.max(F.size("embedding")), F.max(max_abs), max_by("vec_id", max_abs)
        ).first()
        self._has_vectors = stats[0] is not None
        self._width = math.ceil(max(stats[0] or 1, min_length) / parts)
        if 2 * ((stats[1] or 0) + 1) > math.sqrt(2**62 / (parts * self._width)):
            raise ValueError(
                f"The vector with vec_id {stats[2]} is too large for exact distances at scale {scale}"
            )

        self._vector = transform(
            "embedding", lambda component: floor(component.cast("double") * scale)
        )
        scaled_df = self._kept.select(
            struct("*").dropFields("embedding").alias("carried"),
            self._vector.alias("vector"),
        )
        block_schema = ", ".join(f"{name} array<long>" for name in Blocks._fields)
        self._carried_type = (
            f"struct<{scaled_df.schema['carried'].dataType.toNullable().toDDL()}>"
        )
        paginate = partial(_paginate, parts=parts, width=self._width, size=page_size)
        self._pages = checkpoint_frame(
            map_batches(
                scaled_df,
                paginate,
                f"carried array<{self._carried_type}>, {block_schema}",
            )
        )

    def _fitting(self, codebooks: np.ndarray) -> np.ndarray:
        parts, entries, width = codebooks.shape
        if (parts, width) != (self._parts, self._width):
            expected = f"{self._parts} parts of {self._width} components"
            raise ValueError(
                f"The vectors need codebooks for {expected}, not for {parts} of {width}"
            )
        if self._has_vectors and not 1 <= entries <= 256:
            raise ValueError(f"A codebook needs 1 to 256 entries, not {entries}")
        return codebooks

    def initial_codebooks(self, entries: int = 64) -> np.ndarray:
        """Seed the codebooks from the `entries` vectors with the lowest ids, or from all vectors if there are fewer.
        Null ids sort last, and ties are broken by vector value."""
        if not 1 <= entries <= 256:
            raise ValueError(
                f"A code has one byte per part, so it cannot name {entries} entries"
            )
        scaled_df = self._kept.select("vec_id", self._vector.alias("vector"))
        seeds = [
            row["vector"]
            for row in scaled_df.orderBy(asc_nulls_last("vec_id"), "vector").take(
                entries
            )
        ]
        padded = np.array(
            [seed + [0] * (self._parts * self._width - len(seed)) for seed in seeds],
            np.int64,
        )
        return (
            padded.reshape(len(seeds), self._parts, self._width)
            .transpose(1, 0, 2)
            .copy()
        )

    def refined(self, codebooks: np.ndarray) -> np.ndarray:
        """Run one k-means iteration: set each centroid to its cluster's floored mean, unless the cluster is empty."""
        compute_sums = partial(
            _compute_cluster_sums, codebooks=self._fitting(codebooks), size=self._block
        )
        partial_sums = map_batches(
            self._pages.drop("carried"),
            compute_sums,
            "cell long, total long, count long",
        )
        cluster_sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
            .toArrow()
        )
        updated = codebooks.copy()
        updated.flat[cluster_sums["cell"].to_numpy()] = (
            cluster_sums["total"].to_numpy() // cluster_sums["count"].to_numpy()
        )
        return updated

    def train(self, entries: int = 64, rounds: int = 2) -> np.ndarray:
        """Fit codebooks to all vectors with `rounds` k-means iterations."""
        codebooks = self.initial_codebooks(entries)
        for _ in range(rounds):
            codebooks = self.refined(codebooks)
        return codebooks

    def encode(self, codebooks: np.ndarray) -> DataFrame:
        """Replace each row's `embedding` with its `code` (one byte per subspace) and total squared `error`.

        Existing `code` and `error` columns are overwritten. Distance ties go to the lowest centroid id.
        """
        encode = partial(
            _encode_pages, codebooks=self._fitting(codebooks), size=self._block
        )
        encoded_df = map_batches(
            self._pages,
            encode,
            f"carried {self._carried_type}, code binary, error long",
        )
        row = (
            col("carried")
            .withField("code", col("code"))
            .withField("error", col("error"))
        )
        return encoded_df.select(row.alias("row")).select("row.*")


def save_codebooks(
    spark: SparkSession, path: str, codebooks: np.ndarray, scale: int = 256
) -> None:
    """Write the codebooks and their training scale to a new JSON file."""
    payload = {
        "scale": scale,
        "shape": codebooks.shape,
        "components": codebooks.ravel().tolist(),
    }
    HadoopFileSystem(spark, path).write_json(path, payload)


def load_codebooks(spark: SparkSession, path: str) -> tuple[np.ndarray, int]:
    """Read the codebooks and scale written by `save_codebooks`."""
    payload = HadoopFileSystem(spark, path).read_json(path)
    return (
        np.array(payload["components"], np.int64).reshape(payload["shape"]),
        payload["scale"],
    )


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, scale: int = 256
) -> DataFrame:
    """Encode new vectors with trained codebooks, as in `ProductQuantizer.encode`. Each code is independent of the
    other input vectors. A vector longer than the codebooks cover raises an error."""
    parts, _, width = codebooks.shape
    return ProductQuantizer(vectors, parts, scale, min_length=parts * width).encode(
        codebooks
    )


def decode_vectors(
    encoded_df: DataFrame, codebooks: np.ndarray, scale: int = 256
) -> DataFrame:
    """Add or replace `embedding` with the concatenated centroids that each `code` refers to, or null for a null code."""
    codebooks_literal = typed_literal(
        (codebooks / scale).tolist(), "array<array<array<double>>>"
    )

    def lookup_centroid(codebook: Column, part_index: Column) -> Column:
        return codebook[
            conv(F.hex(substring("code", part_index + 1, 1)), 16, 10).cast("int")
        ]

    return encoded_df.withColumn(
        "embedding", flatten(transform(codebooks_literal, lookup_centroid))
    )
