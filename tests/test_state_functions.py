"""The streaming state function merges out-of-order, repeated and chunked input."""

import pandas as pd

from shopstream.streaming import state_functions as sf


class FakeState:
    """Stands in for Spark's group state in unit tests."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def run(fn, key, chunks, state):
    return pd.concat(list(fn(key, iter(chunks), state)), ignore_index=True)


def test_recent_items_merges_copies_and_batches():
    update = sf.recent_items_update(3)
    state = FakeState()
    out = run(update, ("v",), [pd.DataFrame({"seq": [1, 2], "gds_cd": ["a", "b"]})], state)
    assert out["items"][0] == ["b", "a"]
    # a copy of seq 2 and a late arrival with a larger seq, split over two chunks
    out = run(update, ("v",), [pd.DataFrame({"seq": [2], "gds_cd": ["b"]}), pd.DataFrame({"seq": [5, 3], "gds_cd": ["e", "c"]})], state)
    assert out["items"][0] == ["e", "c", "b"] and out["last_seq"][0] == 5
    assert state.value == ([5, 3, 2], ["e", "c", "b"])
