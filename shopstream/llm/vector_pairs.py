"""Near-duplicate vectors: all pairs with a cosine of 0.9 or more, and the groups they form.

Unit vectors with that cosine have a squared distance of at most 0.2. A rotation fixed by a seed
spreads it evenly, and the rotated vectors are cut into ``BLOCKS`` blocks. By the pigeonhole principle at
least one block has no more than its share of the distance. So vectors are compared block by block in single
precision, and pairs that a block admits are verified on the whole vectors in double precision.

Vectors that are equal stand for one. The different ones are stored once, packed into rows of thousands that lie
close to each other on the first rotated coordinate. Each such row is joined with itself and those within reach on that
coordinate, straight from the stored table. So disk use grows with the input, not with the number of pairs,
and each pair of rows may go to another task. They give numbers of links and an edge for each vector, never the pairs.

All pairs are found, not just most, whatever the data. The price is that time grows with the square of the number of
different vectors, at a rate that falls with how much the first coordinate tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.storage import read, stored

COSINE = 0.9
BLOCKS = 2
SEED = 5
PACKED = 8192  # at most so many vectors in a row
PACKED_BYTES = 4 << 20
STEP = 1024  # vectors compared with as many others at once


_rotations: dict[int, np.ndarray] = {}


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for a size."""
    if size not in _rotations:
        _rotations[size] = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]
    return _rotations[size]


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 .. size - 1 and edges (a, b), the smallest node that each one reaches."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows of ``vectors``, none of them zero, at length 1 in double precision."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places and values of the vectors that hold only finite numbers and not just zeros."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        good = np.isfinite(values).all(1) & values.any(1)
        yield at[good], values[good]


class Side:
    """Unit vectors and the blocks of their rotated coordinates, so that a product with ``facing`` blocks gives squared distances."""

    def __init__(self, vectors: np.ndarray):
        self.units = units(vectors)
        turned = (self.units @ rotation(vectors.shape[1])).astype(np.float32)
        one = np.ones((len(turned), 1), np.float32)
        self.blocks, self.facing = [], []
        for block in np.array_split(turned, BLOCKS, axis=1):
            square = (block**2).sum(1, keepdims=True)
            self.blocks.append(np.hstack([-2 * block, square, one]))
            self.facing.append(np.hstack([block, one, square]).T.copy())


def pairs_of(own: Side, other: Side, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``own`` and ``other`` with at least ``cosine``; of a side with itself, each pair once."""
    size = own.units.shape[1]
    shares = [2 * (1 - cosine) * (len(b) - 2) / size + 1e-5 for b in own.facing]  # more than rounding in single precision
    for i in range(0, len(own.units), STEP):
        for j in range(i if own is other else 0, len(other.units), STEP):
            near = np.zeros(0, bool)
            for left, right, share in zip(own.blocks, other.facing, shares):
                admitted = left[i : i + STEP] @ right[:, j : j + STEP] <= share
                near = near | admitted if near.size else admitted
            flat = np.flatnonzero(near)
            if not len(flat):
                continue
            a, b = np.divmod(flat, near.shape[1])
            x, y = own.units[i : i + STEP], other.units[j : j + STEP]
            # Whole products cost less than single ones where many pairs are close.
            cosines = (x @ y.T).ravel()[flat] if len(flat) > near.size // 64 else np.einsum("ij,ij->i", x[a], y[b])
            good = cosines >= cosine
            if own is other and i == j:
                good &= a < b
            if good.any():
                yield a[good] + i, b[good] + j


def links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with at least ``cosine``; ``component_id`` is the smallest id that links
    lead to, and ``kept`` holds for the vector that has it. Vectors that are null, zero or hold nulls, infinities or
    NaN link with nothing, nor do vectors of different lengths.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    number = np.float32 if single else np.float64

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A key that equal unit vectors share, the first rotated coordinate, and the values as bytes."""
        for batch in batches:
            key, data = np.full(batch.num_rows, None), np.full(batch.num_rows, None)
            size, place = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for at, values in usable(batch.column("embedding")):
                unit = units(values)
                key[at] = [hashlib.sha256(u).digest() for u in unit]
                data[at] = [v.tobytes() for v in values]
                size[at], place[at] = values.shape[1], unit @ rotation(values.shape[1])[:, 0]
            columns = [batch.column("vec_id"), pa.array(key, pa.binary()), pa.array(size), pa.array(place), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "key", "size", "place", "data"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = batch.column("size").to_numpy(), batch.column("place").to_numpy()
            rows = []
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                most = min(PACKED, max(STEP, PACKED_BYTES // (8 * int(size))))
                for part in np.array_split(at, -(-len(at) // most)):
                    ids, copies, data = (batch.column(c).take(pa.array(part)) for c in ("first", "copies", "data"))
                    rows.append((size, places[part].min(), places[part].max(), ids.to_numpy().tobytes(), copies.to_numpy().tobytes(), b"".join(data.to_pylist())))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["size", "low", "high", "ids", "copies", "data"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            for n in range(batch.num_rows):
                value = {c: batch.column(c)[n] for c in batch.schema.names}
                array = lambda name, kind: np.frombuffer(value[name].as_buffer(), kind)
                chunk, size = value["chunk"].as_py(), value["size"].as_py()
                if chunk != last:
                    last, own = chunk, Side(array("data", number).reshape(-1, size))
                same = chunk == value["other_chunk"].as_py()
                other = own if same else Side(array("other_data", number).reshape(-1, size))
                ids, copies = (array(c, np.int64) if same else np.concatenate([array(c, np.int64), array(f"other_{c}", np.int64)]) for c in ("ids", "copies"))
                shift = 0 if same else len(own.units)
                count, edges = np.zeros(len(ids), np.int64), []
                for i, j in pairs_of(own, other, cosine):
                    j = j + shift
                    count += (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
                    nodes, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
                    edges.append((nodes, nodes[roots(len(nodes), *np.split(ends, 2))]))
                if edges:
                    reached = roots(len(ids), *(np.concatenate(e) for e in zip(*edges)))
                    some = count > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[reached[some]]), pa.array(count[some])], names=["first", "reached", "links"])

    typed = vectors.selectExpr("CAST(vec_id AS LONG) AS vec_id", f"CAST(embedding AS ARRAY<{'FLOAT' if single else 'DOUBLE'}>) AS embedding")
    identified = typed.mapInArrow(identify, "vec_id long, key binary, size int, place double, data binary")
    keys = stored(identified.select("vec_id", "key"))
    vector = F.min_by(F.struct("size", "place", "data"), "vec_id").alias("vector")
    different = identified.where("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), vector)
    packed = different.select("first", "copies", "vector.*").sortWithinPartitions("size", "place").mapInArrow(pack, "size int, low double, high double, ids binary, copies binary, data binary")
    packed = stored(packed.withColumn("chunk", F.monotonically_increasing_id()))

    other = packed.select(*(F.col(c).alias(f"other_{c}") for c in packed.columns))
    reach = float(np.sqrt(2 * (1 - cosine))) + 1e-6
    close = F.expr(f"size = other_size AND chunk <= other_chunk AND low <= other_high + {reach} AND other_low <= high + {reach}")
    pairs = packed.join(other.hint("shuffle_replicate_nl"), close)  # read from the table, never shuffled
    pairs = pairs.select("chunk", "size", "ids", "copies", "data", "other_chunk", "other_ids", "other_copies", "other_data")
    linked = stored(pairs.mapInArrow(compare, "first long, reached long, links long"))

    groups = components(linked.select(F.col("first").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "first")
    counts = linked.groupBy("first").agg(F.sum("links").alias("links"))
    firsts = keys.where("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(groups, "first", "left").join(counts, "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    linked_to = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    return keys.join(firsts, "key", "left").select("vec_id", linked_to.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embeddings_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return links(read(spark, folder, "embeddings"))
