"""Master keys that a mistyped tax id may have meant.

Comparing every submitted id with every key isn't needed.  Two ids that differ by one
wrong, missing, added or swapped digit become equal when each loses one digit at most.
So both sides are joined on what is left of them without one digit, leading zeros
aside, and only these few candidates are compared exactly.  At most about 150 keys share
such a rest, whatever the size of the master.  Every key has up to 15 rests, which the
planner's size estimate leaves out: both sides are merged, so that the driver never
gathers them for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlab.functions.keys import KEY_WIDTH


def _rests(digits: str) -> Column:
    """The digits, and the digits without each one of them, all without leading zeros."""
    return F.explode(F.array_distinct(F.expr(
        f"transform(sequence(0, length({digits})), i -> ltrim('0', "
        f"if(i = 0, {digits}, concat(left({digits}, i - 1), substring({digits}, i + 1)))))"
    )))


def one_slip(written: str, submitted: str) -> Column:
    """Whether one digit replaced, left out or added, or two neighbours swapped, make `submitted` of `written`."""
    swapped = (
        f"length({written}) = length({submitted}) AND exists(sequence(1, length({written})), i -> {submitted} = "
        f"concat(left({written}, i - 1), substring({written}, i + 1, 1), substring({written}, i, 1), substring({written}, i + 2)))"
    )
    return F.expr(f"{written} != {submitted} AND (levenshtein({written}, {submitted}, 1) = 1 OR {swapped})")


def suggest_keys(requests: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Suggest keys for every `submitted_id` of `requests` that names no business.

    Keys may be written with all, some or none of their leading zeros.  Returns
    `submitted_id`, `suggested_key`, the number of keys suggested for that id
    (`n_suggestions`) and of rows with it (`n_rows`).  Empty ids get no suggestion.
    """
    ids = requests.where("submitted_id != ''").groupBy("submitted_id", "tax_key").agg(F.count("*").alias("n_rows"))
    # An id without a key stays; a longer one than a key and one more digit can't be one slip away.
    unmatched = ids.join(master_keys.hint("merge"), "tax_key", "left_anti").where(F.length("submitted_id") <= KEY_WIDTH + 1)
    rests = master_keys.select(F.col("tax_key").alias("suggested_key"), _rests("tax_key").alias("rest"))
    candidates = (
        unmatched.select("submitted_id", "n_rows", _rests("submitted_id").alias("rest"))
        .join(rests.hint("merge"), "rest")
        .select("submitted_id", "n_rows", "suggested_key").distinct()
    )
    least = F.greatest(F.length(F.ltrim("suggested_key", F.lit("0"))), F.lit(1))
    spellings = candidates.withColumn("size", F.explode(F.expr("sequence(length(submitted_id) - 1, length(submitted_id) + 1)")))
    found = (
        spellings.where((F.col("size") >= least) & (F.col("size") <= KEY_WIDTH))
        .withColumn("written", F.expr("right(suggested_key, size)"))
        .where(one_slip("written", "submitted_id")).select("submitted_id", "n_rows", "suggested_key").distinct()
    )
    return found.groupBy("submitted_id", "n_rows").agg(F.collect_set("suggested_key").alias("keys")).select(
        "submitted_id", F.explode("keys").alias("suggested_key"), F.size("keys").cast("long").alias("n_suggestions"), "n_rows")
