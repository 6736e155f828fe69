"""Documents in blocks: texts as word numbers, and each distinct word of the block once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext

# A block ends with the document that brings it to so many characters.
BLOCK_CHARS = 10_000_000


def word_blocks(batches: Iterator[pa.RecordBatch], split: Callable[[str], list]) -> Iterator[tuple[int, pd.DataFrame, list[np.ndarray], list]]:
    """Number of the block, its rows without ``text``, their texts as word numbers, and the words by number."""
    block = TaskContext.get().partitionId() << 24
    rows, texts, chars = [], [], 0
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    for batch in batches:
        others = batch.drop_columns(["text"]).to_pylist()
        for row, text in zip(others, batch["text"]):
            words = split(text := text.as_py() or "")
            rows.append(row)
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield block, pd.DataFrame(rows), texts, list(numbers)
                block, rows, texts, chars = block + 1, [], [], 0
                numbers.clear()
    if rows:
        yield block, pd.DataFrame(rows), texts, list(numbers)
