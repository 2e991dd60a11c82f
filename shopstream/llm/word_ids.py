"""Token ids of many texts at once, each different word being tokenized once.

For tokenizers that never join a word to the white space after it. A word here has
the white space in front of it, as such tokenizers want it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shopstream.llm.word_hashes import SPACE_BYTES, Words


class WordIds:
    """``learn`` gives the ids of new words as little-endian 32-bit numbers; up to ``most`` words are kept.

    ``spaces`` are the bytes before which a word ends.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], most: int, spaces: tuple[int, ...] = SPACE_BYTES):
        self.learn, self.most, self.spaces = learn, most, spaces
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins and the last ends."""
        words = Words(texts, self.spaces)
        bounds = np.unique(np.concatenate([words.text_at, words.ends]))
        _, first, which = np.unique(words.span_hashes(bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        data = words.data.tobytes()
        different = [data[a:b] for a, b in zip(bounds[first].tolist(), bounds[first + 1].tolist())]
        new = [word for word in different if word not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known, new = {}, different
        self.known.update(zip(new, self.learn([word.decode() for word in new])))
        ids = [self.known[word] for word in different]
        sizes = np.array([len(x) for x in ids], np.int64) // 4
        begins = np.cumsum(sizes) - sizes
        placed = np.concatenate([[0], np.cumsum(sizes[which])]).astype(np.int64)
        source = np.arange(placed[-1]) + np.repeat(begins[which] - placed[:-1], sizes[which])
        return np.frombuffer(b"".join(ids), "<u4")[source], placed[np.searchsorted(bounds, words.text_at)]
