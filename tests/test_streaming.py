"""Streams over several micro-batches, stopped and resumed, end where the batch
jobs over the same messages end."""

import bisect
import collections
import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from shopstream.operators import words as word_ops
from tests.compare import norm

MESSAGE_TABLES = ("candidate_msgs", "order_msgs", "cart_msgs", "text_lines")
WAREHOUSE = ("goods", "goods_groups", "catentries", "catentry_groups", "member_history")
PARTS = 4


def _split_source(src: str, dst: str, upto: int) -> None:
    """Write each message table as PARTS files in arrival (seq) order; keep parts < upto.

    Made up for the test: times in parts 1 and 2 are moved five hours on, so that the rows of
    part 3 arrive five hours late, as do the first rows of part 0, which part 2 delivers again.
    """
    for t in MESSAGE_TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
        seqs = table["seq"].to_pylist()
        # Copies that stand side by side stay in one part, so that they keep equal times.
        cuts = [bisect.bisect_left(seqs, seqs[i * len(seqs) // PARTS]) for i in range(PARTS)] + [len(seqs)]
        out = f"{dst}/{t}.parquet"
        os.makedirs(out, exist_ok=True)
        for i in range(min(upto, PARTS)):
            part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
            if i in (1, 2):
                later = pc.add(part["ts"], pa.scalar(dt.timedelta(hours=5), pa.duration("us")))
                part = part.set_column(part.schema.get_field_index("ts"), part.schema.field("ts"), later)
            if i == 2:
                part = pa.concat_tables([part, table.slice(0, 5)])
            pq.write_table(part, f"{out}/part-{i:05d}.parquet")


@pytest.fixture
def source(data_dir):
    src = f"{data_dir}/odd"
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for t in WAREHOUSE:
        shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    _split_source(src, dst, 2)
    return src, dst


def bag(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_only_windows_with_new_counts_are_given_and_none_are_joined(spark):
    panes = spark.createDataFrame([(10, "a", 2, 0), (12, "a", 1, 1), (10, "b", 1, 0)], "p long, word string, n long, new long")
    windows = word_ops.window_counts(panes, "6 seconds", "2 seconds", changed="new")
    starts = {(r.word, int(r.window_start.timestamp()) // 2): r["count"] for r in windows.collect()}
    assert starts == {("a", 10): 3, ("a", 11): 1, ("a", 12): 1}
    assert "Join" not in windows._jdf.queryExecution().optimizedPlan().toString()
