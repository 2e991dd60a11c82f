"""Per-key state updates for ``applyInPandasWithState``.

Rows reach a state function unordered and possibly in several pandas chunks,
and a redelivered message may reach it twice; each function merges by
``seq`` or by exact group, so a copy or a replayed batch changes nothing.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

# Functions of this module run in Python workers: ship them by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S, L = T.StringType(), T.LongType()

# --- recent cart items --------------------------------------------------------

RECENT_STATE = T.StructType([T.StructField("seqs", T.ArrayType(L)), T.StructField("items", T.ArrayType(S))])
RECENT_OUTPUT = T.StructType(
    [T.StructField("visitor_id", S), T.StructField("items", T.ArrayType(S)), T.StructField("last_seq", L)]
)


def recent_items_update(n: int):
    """Keep a visitor's newest ``n`` (seq, product) pairs; emit the visitor."""

    def update(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        latest: dict[int, str] = {}
        if state.exists:
            seqs, items = state.get
            latest.update(zip((int(x) for x in seqs), items))
        for pdf in chunks:
            latest.update(zip(pdf["seq"].tolist(), pdf["gds_cd"].tolist()))
            latest = dict(heapq.nlargest(n, latest.items()))  # a visitor's batch may be large
        top = list(latest.items())
        seqs = [q for q, _ in top]
        items = [g for _, g in top]
        state.update((seqs, items))
        yield pd.DataFrame({"visitor_id": [key[0]], "items": [items], "last_seq": [seqs[0]]})

    return update
