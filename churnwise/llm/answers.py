"""Documents meet what was found out about them elsewhere, without a row for every finding.

Tasks that own a part of the n-grams or windows answer many documents at once. An answer is
one row for each part of the documents, packed into arrays; the documents of a part and all
answers for it then meet in one task, answers first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parts_of(marks: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that each 64-bit ``mark`` belongs to."""
    return np.mod(marks, parts)


def meet(docs: DataFrame, answers: DataFrame, parts: int, gather: Callable[[list[pa.RecordBatch]], object],
         use: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """Apply ``use(gather(answers), docs)`` to each part.

    ``docs`` has a column ``mark`` and ``answers`` the columns ``part`` and ``bucket``, in
    whose order ``gather`` gets them.
    """
    rows = docs.withColumn("part", F.pmod("mark", F.lit(parts)).cast("int")).withColumn("turn", F.lit(1)).unionByName(
        answers.withColumn("turn", F.lit(0)), allowMissingColumns=True)

    def run(batches):
        found, state = [], None
        for batch in batches:
            first = int(np.searchsorted(batch["turn"].to_numpy(), 1))
            if first:
                found.append(batch.slice(0, first))
            if first < len(batch):
                if found is not None:
                    state, found = gather(found), None
                yield from use(state, batch.slice(first))

    return rows.repartitionById(parts, "part").sortWithinPartitions("turn", "bucket").mapInArrow(run, schema)
