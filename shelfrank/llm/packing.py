"""Batches of documents of similar length, with the least padding for a given number of buckets.

Documents in a batch are padded to one length.  The lengths to pad to are
chosen by dynamic programming over the histogram of all lengths; documents of
a bucket then fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfrank.llm.text import saved

BUCKETS = 8
BATCH_TOKENS = 65_536
#: Rows that one task numbers at a time.
SHARD_ROWS = 20_000
#: Longer lengths share a step of the histogram when they differ by less than one part in this.
EXACT = 256


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The padded lengths, at most ``buckets``, that need the fewest padding tokens.

    ``lengths`` are distinct and ascending; the last one is always a boundary.
    """
    if not lengths:
        return []
    size = np.array(lengths, np.float64)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    # Padding up to a boundary plus the tokens themselves: the tokens are the same for every choice.
    best = size * rows[1:]
    splits = []
    for _ in range(min(buckets, len(lengths)) - 1):
        before, best, split = best, best.copy(), np.full(len(lengths), -1)
        for end in range(1, len(lengths)):
            cost = before[:end] + size[end] * (rows[end + 1] - rows[1:end + 1])
            if cost[at := int(cost.argmin())] < best[end]:
                best[end], split[end] = cost[at], at
        splits.append(split)
    end, chosen = len(lengths) - 1, [lengths[-1]]
    for split in reversed(splits):
        if split[end] >= 0:
            end = int(split[end])
            chosen.append(lengths[end])
    return chosen[::-1]


def word_tokens(text: Column) -> Column:
    """A length without a tokenizer: words between white space, and one for the end of the text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint") + 1


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, carry: tuple[str, ...] = ()) -> DataFrame:
    """The batch of every document: (doc_id, n_tokens, padded_to, batch, slot).

    ``length`` gives a document's tokens (default: ``word_tokens``); null
    counts as 0.  A batch is named by (padded_to, batch) and holds at most
    ``batch_tokens // padded_to`` documents, or a single longer one; only the
    last batch of a bucket may be short.  Each padded length is the length of a
    document; the choice is the best one up to the histogram's steps.  Every row
    of ``docs`` gets a slot, repeated rows and null ids too.  The columns ``carry``
    come along after doc_id, such as the text itself; it is never cut.
    """
    tokens = F.coalesce(word_tokens(F.col("text")) if length is None else length.cast("bigint"), F.lit(0))
    rows = saved(docs.select("doc_id", *carry, tokens.alias("n_tokens"), F.xxhash64("doc_id", "text").alias("row_key")))
    step = F.greatest(F.lit(1), F.expr(f"shiftleft(1L, greatest(0, length(bin(n_tokens)) - {EXACT.bit_length()}))"))
    rounded = (F.ceil(F.col("n_tokens") / step) * step).cast("bigint")
    steps = rows.groupBy(rounded.alias("step")).agg(F.max("n_tokens"), F.count("*")).drop("step")
    histogram = sorted(map(tuple, steps.collect()))
    bounds = best_boundaries([size for size, _ in histogram], [n for _, n in histogram], buckets)
    shards = 1 + sum(n for _, n in histogram) // SHARD_ROWS

    padded = [F.when(F.col("n_tokens") <= bound, F.lit(bound)) for bound in bounds] or [F.lit(None)]
    rows = rows.select("*", F.coalesce(*padded).cast("bigint").alias("padded_to"),
                       F.pmod("row_key", F.lit(shards)).alias("shard"))
    # A bucket may hold most rows: tasks number its shards apart, after the rows of the shards before.
    before = Window.partitionBy("padded_to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("padded_to", "shard").count().select(
        "padded_to", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("padded_to", "shard").orderBy("row_key", "n_tokens")
    place = F.col("offset") + F.row_number().over(own) - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))))
    return (rows.join(offsets, ["padded_to", "shard"]).withColumns({"place": place, "fits": fits})
            .select("doc_id", *carry, "n_tokens", "padded_to", F.floor(F.col("place") / F.col("fits")).alias("batch"),
                    F.pmod("place", "fits").alias("slot")))
