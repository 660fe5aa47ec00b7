"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's repetition
rate. The number comes from the document's own hash, through the inverse of the Poisson
distribution, so every run on every cluster draws the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.operators.ingest import size_checked_broadcast

# Sources weigh as their sizes to this power, which lifts small sources and lowers large ones.
SIZE_EXPONENT = 0.7

# A larger mean is drawn as a sum of independent draws with means up to this.
_MEAN_PER_DRAW = 8.0
_MOST_PER_DRAW = 60


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def flattened_weights(documents: DataFrame, exponent: float = SIZE_EXPONENT) -> DataFrame:
    """Target weights ``source``, ``weight`` that grow with a source's characters to the given power."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return documents.groupBy("source").agg(F.pow(size, F.lit(exponent)).alias("weight"))


def repetition_rates(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """How often each source's documents repeat, on average, for its share of characters to reach its weight.

    The corpus keeps its size. A source without a weight, or with one that is not positive, has rate 0.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    weights = weights.groupBy(F.col("source").alias("named")).agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").fillna(0.0, ["weight"])
    totals = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    scale = float(totals["all_size"] or 0) / float(totals["all_weight"] or 1)
    return both.select("source", (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 and so on."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("total"), F.array(first).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["total"] + p
        return F.struct(p.alias("p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_PER_DRAW)), start, add, lambda state: state["steps"])


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The corpus with its sources mixed to the given weights, in a random global order.

    ``documents`` has ``doc_id``, ``source`` and ``text``, and all its columns are returned;
    ``weights`` has ``source`` and ``weight``. Rows repeat as whole rows. A null source is a source
    of its own. Rows with equal ids and texts draw the same number.
    """
    rate, draws, steps, place = (free_name(documents, n) for n in ("rate", "draws", "steps", "place"))
    named = free_name(documents, "mixed_source")
    rates = repetition_rates(documents, weights).select(
        F.col("source").alias(named), F.greatest(F.ceil(F.col("rate") / _MEAN_PER_DRAW), F.lit(1)).alias(draws), F.col("rate").alias(rate)
    )
    rates = rates.where(F.col(rate) > 0).withColumn(steps, _cumulative(F.col(rate) / F.col(draws)))
    own = F.xxhash64(F.lit(seed), "doc_id", "text")

    def draw(number: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(own, number), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col(steps), lambda step: step <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col(draws).cast("int")), F.lit(0), lambda total, number: total + draw(number))
    joined = documents.join(size_checked_broadcast(rates), documents["source"].eqNullSafe(F.col(named)))
    counted = joined.withColumn(draws, times).where(F.col(draws) > 0)
    copies = counted.withColumn(place, F.explode(F.sequence(F.lit(1), F.col(draws))))
    mixed = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", place))
    return mixed.select(*documents.columns, place).repartition(place).sortWithinPartitions(place).drop(place)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's documents with their sources' sizes flattened."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(documents, flattened_weights(documents))
