"""A membership filter of bounded size that thins a large table before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter: 16 MB.
MOST_BITS = 1 << 27
SEEDS = (1, 2)


class KeyFilter:
    """Tells rows whose key is surely not among `keys` from those where it may be.

    Two bits per key go into a bitmap of 16 bits per key, up to `MOST_BITS`, which
    is broadcast.  Past about a hundred million keys it lets more other rows
    through, so an exact join must follow in any case.  Null may always be a key.
    """

    def __init__(self, keys: DataFrame, column: str):
        self.column = column
        self.bits = 1 << min(max(10, (16 * keys.count()).bit_length()), MOST_BITS.bit_length() - 1)
        words = (
            keys.select(F.explode(F.array(*self._places())).alias("bit"))
            .groupBy(F.shiftright("bit", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self.bits // 32, np.uint32)
        bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def _places(self) -> list:
        return [F.pmod(F.xxhash64(self.column, F.lit(seed)), F.lit(self.bits)) for seed in SEEDS]

    def likely(self, df: DataFrame) -> DataFrame:
        """Rows whose key may be among the keys."""
        return self._split(df, True)

    def unlisted(self, df: DataFrame) -> DataFrame:
        """All other rows: their key is surely not among the keys."""
        return self._split(df, False)

    def _split(self, df: DataFrame, wanted: bool) -> DataFrame:
        names, column, shared = df.columns, self.column, self.shared

        def run(batches):
            for batch in batches:
                found = np.ones(batch.num_rows, bool)
                for seed in SEEDS:
                    at = batch.column(f"_bit{seed}").to_numpy()
                    found &= (shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)
                found |= batch.column(column).is_null().to_numpy(zero_copy_only=False)
                if (found == wanted).any():
                    yield batch.select(names).filter(pa.array(found == wanted))

        marked = df.select("*", *[place.alias(f"_bit{seed}") for seed, place in zip(SEEDS, self._places(), strict=True)])
        return marked.mapInArrow(run, df.schema)
