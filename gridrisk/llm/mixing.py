"""Mix the sources of a corpus to flatter weights by repeating documents of the smaller ones.

A source's weight is its share of all tokens to the power of an exponent (a temperature), scaled to sum to
one.  The exponent is found by bisection: the largest at which the weights reach the target entropy, but
none that would repeat a source more often than allowed.  The largest source is read once, so that every
document appears, and the others as often as their weights ask for.

The mixed order is cut into blocks with an equal budget of tokens.  Each source passes through the
blocks in a permuted order at an even pace, so that every block holds the target weights, and rows are permuted
again within their block.

All work is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.running import running_totals
from gridrisk.session import discard, materialize

#: Share of the highest possible entropy that the weights should reach.
TARGET_ENTROPY = 0.97
MAX_EPOCHS = 2.0
BLOCK_TOKENS = 1 << 20
#: Words, single digits and runs of other signs: close to the tokens of common vocabularies.
TOKEN = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def token_count(text: Column) -> Column:
    """Estimated tokens of a text, and one for its end."""
    return (F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(TOKEN)) + 1).cast("long")


def temperature(sources: DataFrame, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS) -> float:
    """The exponent, from 0 to 1, for a written table with the ``tokens`` of each source.

    Entropy falls as the exponent grows.  Each pass over the table tries 16 exponents and keeps the interval in
    which the target is met.
    """
    n, total, most, least = sources.agg(F.count("*"), F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if n < 2 or most == least:
        return 1.0
    low, high = max(0.0, 1 - math.log(max_epochs) / math.log(most / least)), 1.0
    for _ in range(4):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        raw = [F.pow(F.col("tokens") / total, F.lit(power)) for power in tried]
        sums = sources.agg(*[F.sum(x) for x in raw], *[F.sum(x * F.log(x)) for x in raw]).first()
        entropy = [math.log(z) - s / z for z, s in zip(sums[:17], sums[17:], strict=True)]
        met = [k for k, h in enumerate(entropy) if h >= target_entropy * math.log(n)]
        if not met or met[-1] == 16:
            return tried[met[-1] if met else 0]
        low, high = tried[met[-1]], tried[met[-1] + 1]
    return low


def source_weights(sources: DataFrame, power: float) -> DataFrame:
    """``source, tokens, share, weight, epochs`` for the exponent ``power``."""
    total, z, most = sources.agg(F.sum("tokens"), F.sum(F.pow("tokens", F.lit(power))), F.max("tokens")).first()
    tokens = F.col("tokens")
    return sources.select("source", "tokens", (tokens / total).alias("share"),
                          (F.pow(tokens, F.lit(power)) / z).alias("weight"),
                          F.pow(F.lit(float(most or 1)) / tokens, F.lit(1 - power)).alias("epochs"))


def mixed_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each reading of each document, in blocks that hold the target weights.

    ``doc_id, source, text_hash`` name the document, ``n_tokens`` its estimated tokens, ``epoch`` the reading (from
    0), ``weight`` its source's target; read blocks in the order of ``block``, and rows in that of ``place``.

    Every document is read at least once.  Rows without a source form one source, null texts
    count one token, repeated rows are documents of their own, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.xxhash64(text).alias("text_hash"), token_count(F.col(text_col)).alias("n_tokens")))
    sources = materialize(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    weights = source_weights(sources, temperature(sources, target_entropy, max_epochs))
    blocks = max(1, math.ceil(weights.agg(F.sum(F.col("epochs") * F.col("tokens"))).first()[0] or 1) // block_tokens)
    weights = materialize(weights.withColumnRenamed("source", "own"))
    discard(sources)
    placed = running_totals(rows, "source", ["doc_id", "text_hash"], F.col("n_tokens"), "before")
    joined = placed.join(weights, F.col("source").eqNullSafe(F.col("own")))
    # Reading k of a document begins after k whole readings of its source and what precedes it in this one.
    readings = F.ceil(F.col("epochs") - F.col("before") / F.col("tokens")).cast("int")
    copies = joined.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(readings, F.lit(1)) - 1)))
    pace = (F.col("epoch") + F.col("before") / F.col("tokens")) / F.col("epochs")
    block = F.least(F.floor(pace * blocks), F.lit(blocks - 1)).cast("long")
    return copies.select("doc_id", "source", "text_hash", "n_tokens", "epoch", "weight", block.alias("block"),
                         F.xxhash64("doc_id", "text_hash", "epoch").alias("place"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` in the order of the mixture, each row as often as it is read; columns stay as they are.

    Written files hold the blocks one after the other, so the readings of a document lie far apart.  Repeated rows share
    their places.
    """
    order = mixed_order(docs, id_col, text_col, source_col, target_entropy, max_epochs, block_tokens)
    places = order.groupBy(F.col("doc_id").alias("_read_id"), F.col("text_hash").alias("_read_hash"), F.col("source").alias("_read_source"),
                           "epoch").agg(F.min(F.struct("block", "place")).alias("_at"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    joined = docs.withColumn("_own_hash", F.xxhash64(text)).join(
        places, (F.col("_own_hash") == F.col("_read_hash")) & F.col(id_col).eqNullSafe(F.col("_read_id"))
        & F.col(source_col).cast("string").eqNullSafe(F.col("_read_source")))
    return joined.repartitionByRange("_at").sortWithinPartitions("_at").select(*docs.columns)
