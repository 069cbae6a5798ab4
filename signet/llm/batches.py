"""Arrow batches of texts, cut to a size that a task can hold many copies of."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
#: Rows of a narrow table that may be copied to every executor: 16 MB of ids.
SENT_ROWS = 2_000_000
#: Size of the bitmap of an ``IdFilter``: 32 MB.
FILTER_BITS = 1 << 28


def sent_if_small(ids: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has at most ``most`` rows.

    Larger tables are left to an ordinary join, which shuffles both sides.
    """
    return F.broadcast(ids) if ids.count() <= most else ids


class IdFilter:
    """A hashed bitmap of ids, to leave out most other rows before a join shuffles them.

    The bitmap is sent to every executor and has at most ``FILTER_BITS`` bits,
    however many ids there are. With more ids it lets more other rows pass.
    """

    def __init__(self, ids: DataFrame):
        place = self._place(F.col(ids.columns[0]))
        self.bits = F.broadcast(ids.select(
            F.shiftright(place, 15).alias("filter_part"), F.pmod(place, F.lit(1 << 15)).alias("bit")
        ).groupBy("filter_part").agg(F.bitmap_construct_agg("bit").alias("filter_bits")))

    @staticmethod
    def _place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(FILTER_BITS))

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        place = self._place(rows[key])
        byte = F.substring(self.bits["filter_bits"], F.pmod(F.shiftright(place, 3), F.lit(1 << 12)).cast("int") + 1, 1)
        bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(place, F.lit(8)).cast("int"))
        return rows.join(self.bits, (F.shiftright(place, 15) == self.bits["filter_part"]) & (bit == 1), how)

    def likely(self, rows: DataFrame, key: str) -> DataFrame:
        """All rows whose ``key`` is among the ids, and few others."""
        return self._join(rows, key, "left_semi")

    def surely_not(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows that :meth:`likely` leaves out, nulls among them."""
        return self._join(rows, key, "left_anti")


def text_slices(
    batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        group = np.cumsum(length.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
