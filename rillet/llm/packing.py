"""Length buckets that waste the least padding, and batches of a fixed token budget.

Documents of one batch are padded to the upper bound of their bucket. Dynamic
programming over the histogram of all lengths finds the bounds with the least padding
in total. Documents are then dealt to batches by a hash, so a batch mixes sources.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.token_counts import default_tokenizer, token_count
from rillet.sources.shared_tables import SharedTables

BUCKETS = 16
BATCH_TOKENS = 32_768
#: Lengths up to this are told apart exactly; beyond, to this many steps for each doubling.
#: So the histogram has some tens of thousands of cells at most, whatever the corpus.
EXACT_LENGTHS = 4096
#: Documents that one task puts in order, about.
DEAL = 20_000


def token_length(text: Column | str, tokenizer: str | None = None) -> Column:
    """Tokens of a text and one end mark; null counts as empty. ``tokenizer`` is a file as for token counts."""
    return token_count(text, tokenizer or default_tokenizer()) + 1


def length_cell(length: Column) -> Column:
    """The length rounded up to a cell of the histogram."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(length - 0.5)) - F.lit(EXACT_LENGTHS.bit_length() - 2)))
    return F.when(length <= EXACT_LENGTHS, length).otherwise((F.ceil(length / step) * step).cast("long"))


def best_bounds(cells: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padded length in total.

    ``cells`` are distinct lengths in ascending order with their counts. With k buckets,
    the cost up to length j is the least over i < j of the cost of i with k - 1 buckets
    plus length(j) times the documents between; for rising lengths the best i never
    falls, so the lower hull of these lines gives each step in linear time.
    """
    if not cells:
        return []
    below = [0]
    for _, count in cells:
        below.append(below[-1] + count)
    cost = [0] + [cells[j][0] * below[j + 1] for j in range(len(cells))]
    choices = [[0] * len(cost)]
    for _ in range(min(buckets, len(cells)) - 1):
        hull: deque[int] = deque()
        new, choice = [0], [0]

        def value(i: int, length: int) -> int:
            return cost[i] - length * below[i]

        for j, (length, _) in enumerate(cells, 1):
            i = j - 1
            while len(hull) > 1:
                a, b = hull[-2], hull[-1]
                if (cost[b] - cost[a]) * (below[i] - below[b]) < (cost[i] - cost[b]) * (below[b] - below[a]):
                    break
                hull.pop()
            hull.append(i)
            while len(hull) > 1 and value(hull[1], length) <= value(hull[0], length):
                hull.popleft()
            new.append(value(hull[0], length) + length * below[j])
            choice.append(hull[0])
        cost = new
        choices.append(choice)
    bounds, j = [], len(cells)
    for choice in reversed(choices):
        if j:
            bounds.append(cells[j - 1][0])
            j = choice[j]
    return bounds[::-1]


def pack(documents: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every document's bucket and batch.

    ``length`` is a column of ``documents`` of at least 1; other columns than ``doc_id``
    are ignored. Returns ``doc_id, n_tokens, bucket, padded_tokens, batch, place``: batches
    are numbered within their bucket, places within their batch. A batch holds as many
    documents as fit into ``batch_tokens`` with padding; a longer document is a batch of
    its own. Only the last batch of a bucket can have room left. Repeated rows and rows
    without an id are packed like others. Only ids and lengths are shuffled.
    """
    rows = documents.select("doc_id", length.alias("n_tokens"), F.xxhash64("doc_id", *[c for c in ("text",) if c in documents.columns]).alias("order"))
    # Texts are read once, for this table; all that follows needs lengths alone.
    rows = SharedTables(documents.sparkSession, "packing").write(rows, "lengths").withColumn("cell", length_cell(F.col("n_tokens")))
    cells = sorted((r.cell, r["count"]) for r in rows.groupBy("cell").count().collect())
    bounds = best_bounds(cells, buckets)
    parts = max(1, -(-sum(n for _, n in cells) // DEAL))
    bucket = sum((F.when(F.col("cell") > b, 1).otherwise(0) for b in bounds[:-1]), F.lit(0))
    rows = rows.withColumn("bucket", bucket).withColumn("part", F.pmod("order", F.lit(parts)))
    ahead = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("bucket", "part").count().select("bucket", "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    placed = rows.withColumn("rank", F.row_number().over(Window.partitionBy("bucket", "part").orderBy("order", "doc_id", "n_tokens")) - 1)
    padded = F.element_at(F.array(*map(F.lit, bounds or [1])), F.col("bucket") + 1).cast("long")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    index = F.col("start") + F.col("rank")
    return (
        placed.join(starts, ["bucket", "part"]).withColumn("padded_tokens", padded)
        .select("doc_id", "n_tokens", "bucket", "padded_tokens", F.floor(index / room).alias("batch"), (index % room).alias("place"))
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets and batches for all ``documents`` by their number of tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), token_length("text"))
