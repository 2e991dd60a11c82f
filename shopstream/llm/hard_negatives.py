"""Hard negatives: for an anchor and a vector of its label, vectors of other labels that score nearly as high.

Vectors are rounded to whole numbers, and a score is the exact inner product of two of them. All rows are
scored against all anchors by the method of the Four Russians. For every eight dimensions of an anchor, a table
holds the sums of all 256 subsets of its numbers. A row is kept as bit planes, one byte for the
same eight dimensions, and each byte is an index into the table: looked up, shifted and added over planes
and groups, the entries give the score without a multiplication.

Anchors and rows travel as blocks of packed bytes, so a task gets one block of each and works within fixed memory.
Scoring runs twice, first within labels for each anchor's positives, then for the negatives below them. A block
passes on a few rows for each anchor, and the best over all blocks are picked by a ranking that cuts before its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
ROWS = 4096  # in a block
ANCHORS = 256
STEP = 512  # rows scored at once


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[g, s, a]: the sum of anchor a's numbers in dimensions 8 * g .. 8 * g + 7 that are set in the byte s."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), np.int64)
    padded[:, : anchors.shape[1]] = anchors
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return np.einsum("sd,agd->gsa", subsets, padded.reshape(len(anchors), groups, 8))


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """[b, g, n]: bit b of row n's numbers in dimensions 8 * g .. 8 * g + 7, the last plane being the sign."""
    bits = int(max(numbers.max(initial=0), -1 - numbers.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((numbers >> b) & 1 == 1, axis=1).T for b in range(bits)])


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of the rows in ``planes`` with the anchors in ``tables``, one line for each row."""
    n = planes.shape[2]
    most = int(np.abs(tables).max(initial=0)) * len(tables) << len(planes)
    tables = tables.astype(np.int32) if most < 2**31 else tables
    total, entry = np.zeros((n, tables.shape[2]), tables.dtype), np.empty((n, tables.shape[2]), tables.dtype)
    for b in reversed(range(len(planes))):
        total += total
        for table, byte in zip(tables, planes[b]):
            np.take(table, byte, axis=0, out=entry, mode="clip")
            total += entry
        if b == len(planes) - 1:  # the sign counts negative
            np.negative(total, out=total)
    return total


def _matrix(lists: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    offsets = lists.offsets.to_numpy()[:-1][rows]
    return lists.values.to_numpy(zero_copy_only=False)[offsets[:, None] + np.arange(size)]


def _blocks(most: int, fields: Callable[[pa.RecordBatch, np.ndarray, int], tuple], names: list[str]) -> Callable:
    """A function for ``mapInArrow`` that puts up to ``most`` rows with vectors of one length into a row of bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            sizes = np.diff(batch.column("numbers").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                rows = rows[np.argsort(batch.column("vec_id").to_numpy()[rows])]
                for at in range(0, len(rows), most):
                    values = (size, *fields(batch, rows[at : at + most], size))
                    yield pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if isinstance(v, int) else pa.binary()) for v in values], names=names)

        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= 4 * most:
                yield from packed(waiting)
                waiting, n = [], 0
        if n:
            yield from packed(waiting)

    return run


def _row_block(batch: pa.RecordBatch, rows: np.ndarray, size: int) -> tuple:
    planes = bit_planes(_matrix(batch.column("numbers"), rows, size))
    return (len(planes), *(batch.column(c).to_numpy()[rows].tobytes() for c in ("vec_id", "label")), planes.tobytes())


def _anchor_block(batch: pa.RecordBatch, rows: np.ndarray, size: int) -> tuple:
    return (*(batch.column(c).to_numpy()[rows].tobytes() for c in ("vec_id", "label")), _matrix(batch.column("numbers"), rows, size).tobytes(), *(
        _padded(batch.column(c), rows).tobytes() for c in ("positives", "positive_scores")
    ))


def _padded(lists: pa.Array, rows: np.ndarray) -> np.ndarray:
    """The lists as lines of equal length, the last element of each being repeated."""
    sizes = np.diff(lists.offsets.to_numpy())[rows]
    if not sizes.max(initial=0):
        return np.zeros((len(rows), 0), np.int64)
    at = lists.offsets.to_numpy()[:-1][rows, None] + np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
    return lists.values.to_numpy()[at]


ROW_BLOCK = ["size", "bits", "ids", "labels", "planes"]
ANCHOR_BLOCK = ["a_size", "a_ids", "a_labels", "a_numbers", "a_positives", "a_scores"]


def _scored(rows: DataFrame, anchors: DataFrame, pick: Callable[..., Iterator[tuple]], names: list[str]) -> DataFrame:
    """What ``pick`` finds in each pair of a block of ``rows`` and a block of ``anchors``, as columns of integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                pair = {c: batch.column(c)[n].as_py() for c in ROW_BLOCK + ANCHOR_BLOCK}
                if pair["size"] != pair["a_size"]:
                    continue
                ids, labels, a_ids, a_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
                planes = np.frombuffer(pair["planes"], np.uint8).reshape(pair["bits"], -1, len(ids))
                tables = subset_sums(np.frombuffer(pair["a_numbers"], np.int64).reshape(len(a_ids), -1))
                positives = [np.frombuffer(pair[c], np.int64).reshape(len(a_ids), -1) for c in ("a_positives", "a_scores")]
                for columns in pick(ids, labels, planes, a_ids, a_labels, tables, *positives):
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    # The stated anchors against all rows, block by block: the smaller side is broadcast while its measured size is small.
    return rows.crossJoin(anchors).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _same_label(most: int) -> Callable[..., Iterator[tuple]]:
    """For each anchor the ``most`` best other rows of its label: anchor_id, positive_id, positive_score."""

    def pick(ids, labels, planes, a_ids, a_labels, tables, *_) -> Iterator[tuple]:
        for label in np.intersect1d(labels, a_labels):
            rows, anchors = np.flatnonzero(labels == label), np.flatnonzero(a_labels == label)
            found = np.concatenate([scores(planes[:, :, rows[at : at + STEP]], tables[:, :, anchors]) for at in range(0, len(rows), STEP)])
            # One more than needed, as the anchor itself may be among them; rows are in order of their ids.
            best = np.argsort(-found.astype(np.int64), axis=0, kind="stable")[: most + 1]
            anchor = np.broadcast_to(np.arange(len(anchors)), best.shape)
            other = ids[rows[best]] != a_ids[anchors[anchor]]
            yield a_ids[anchors[anchor[other]]], ids[rows[best[other]]], found[best[other], anchor[other]]

    return pick


def _other_labels(most: int, least_percent: int) -> Callable[..., Iterator[tuple]]:
    """For each anchor and positive the ``most`` best rows of other labels within the bounds."""

    def pick(ids, labels, planes, a_ids, a_labels, tables, positives, positive_scores) -> Iterator[tuple]:
        high, low = positive_scores.max(1), -(-least_percent * positive_scores.min(1) // 100)
        found = []
        for at in range(0, len(ids), STEP):
            part = scores(planes[:, :, at : at + STEP], tables)
            row, anchor = np.nonzero((part >= low) & (part <= high) & (labels[at : at + STEP, None] != a_labels))
            found.append((anchor, part[row, anchor].astype(np.int64), row + at))
        anchor, score, row = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        if not len(row):
            return
        # Sorted by anchor and falling score: what fits a positive begins at its own score.
        ends = np.searchsorted(anchor, np.arange(len(a_ids) + 1))
        for n in range(positives.shape[1]):
            new = np.flatnonzero((positives[:, n] != positives[:, n - 1]) | (n == 0))
            limit = positive_scores[new, n]
            first = np.array([a + np.searchsorted(-score[a:b], -p) for a, b, p in zip(ends[new], ends[new + 1], limit)], np.int64)
            at = first[:, None] + np.arange(most)
            fits = at < ends[new + 1][:, None]
            at = np.minimum(at, len(row) - 1)
            fits &= 100 * score[at] >= least_percent * limit[:, None]
            which = np.broadcast_to(new[:, None], at.shape)[fits]
            at = at[fits]
            yield a_ids[which], positives[which, n], ids[row[at]], positive_scores[which, n], score[at]

    return pick


def _best(rows: DataFrame, group: list[str], score: str, id_: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest score, and their rank; ties go to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), F.asc(id_))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Anchors are the rows for which ``is_anchor`` (a condition on vec_id) holds. Each component x counts as
    floor(``scale`` * x); scores must fit 64 bits. An anchor's positives are its best ``positives`` other rows of the same
    label. For each, the best ``negatives`` rows of other labels are returned that score at most as high as the positive
    and at least ``least_percent`` of it. Ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null or not finite, take no part. Of rows with
    the same id one counts, that with the largest label, then vector. Vectors of different lengths never meet.
    """
    x = F.col("embedding")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & finite)
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "embedding")).alias("v"))
        .select("vec_id", "v.label", F.transform("v.embedding", lambda v: F.floor(v * scale)).alias("numbers"))
    )
    rows = stored(rows)
    blocks = stored(rows.mapInArrow(_blocks(ROWS, _row_block, ROW_BLOCK), "size int, bits int, ids binary, labels binary, planes binary"))

    def anchor_blocks(anchors: DataFrame) -> DataFrame:
        types = "a_size int, a_ids binary, a_labels binary, a_numbers binary, a_positives binary, a_scores binary"
        return stored(anchors.mapInArrow(_blocks(ANCHORS, _anchor_block, ANCHOR_BLOCK), types))

    anchors = rows.where(is_anchor)
    nothing = F.array().cast("array<long>")
    same = _scored(blocks, anchor_blocks(anchors.withColumns({"positives": nothing, "positive_scores": nothing})), _same_label(positives), ["anchor_id", "positive_id", "positive_score"])
    best = _best(same, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    with_positives = anchors.join(best, "vec_id").select("vec_id", "label", "numbers", F.col("p.positive_id").alias("positives"), F.col("p.positive_score").alias("positive_scores"))
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    other = _scored(blocks, anchor_blocks(with_positives), _other_labels(negatives, least_percent), names)
    return _best(other, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
