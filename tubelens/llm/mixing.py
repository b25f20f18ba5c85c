"""Mix sources to target weights: capped water-filling and seeded repetition.

Every source has a weight and shares a budget of words by weight.  No source
may be repeated more than ``max_epochs`` times, so targets above that stop
there and the excess goes to the other sources by weight, until none is above.

A source then takes every document a whole number of times; what is missing to
its target is taken once more from its documents in a seeded random order, and
the last document of that order is taken in part.  Each source so meets its
target to the word.  The order is cut into buckets by hash, so a source that
owns a third of all rows is spread over ``BUCKETS`` groups.

Rows: a null text has size 0 and takes 0 words; a null source is a source of
its own, ordered last; repeated rows each take their own share; an empty table
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelens.llm.text import space_separated

BUCKETS = 1024


def cyclic_weights(weights: tuple[float, ...] = (3.0, 1.0, 2.0)):
    """Weights handed out in turn to the sources in code-point order, null last."""
    values = F.array(*[F.lit(float(w)) for w in weights])
    return lambda rank: F.get(values, (rank - 1) % len(weights))


def source_targets(totals: DataFrame, weight, budget_share: float, max_epochs: float) -> DataFrame:
    """``totals`` (source, source_size: one row per source) with each source's target.

    Sources fill up in the order of cap over weight.  With the sources before
    it full, a source gets ``level * weight``; the first one that stays below
    its cap sets the level for all that follow.
    """
    everything = Window.partitionBy()
    ranked = totals.withColumn("_weight", weight(F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last()))))
    ranked = ranked.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    left = budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("_level", left / weights)
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    # Behind the first one that fits, levels only get lower.
    level = F.max(F.when(fits, F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weight=None, budget_share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) plus ``_size``, ``_source_size``, ``_target`` and ``_taken``.

    ``_taken`` is the number of words the mix takes from the document, repeats
    counted.  ``weight`` maps a source's rank to its weight.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.withColumns({
        "_size": space_separated(F.col("text")),
        "_order": order,
        "_bucket": F.pmod(F.shiftright(order, 40), F.lit(BUCKETS)).cast("int"),
    })
    buckets = (sized.groupBy("source", "_bucket").agg(F.sum("_size").alias("_bucket_size")))
    # At most BUCKETS rows a source from here on.
    totals = buckets.groupBy("source").agg(F.sum("_bucket_size").alias("source_size"))
    targets = source_targets(totals, weight or cyclic_weights(), budget_share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (buckets.withColumn("_before", F.coalesce(F.sum("_bucket_size").over(earlier), F.lit(0)))
            .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
            .select(F.col("source").alias("_plan_source"), F.col("_bucket").alias("_plan_bucket"),
                    F.col("_before"), F.col("source_size").alias("_source_size"),
                    F.col("target").alias("_target")))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_plan_source"))
                        & (F.col("_bucket") == F.col("_plan_bucket")))
    whole = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size"))).otherwise(0)
    rest = F.round("_target").cast("long") - whole * F.col("_source_size")
    in_order = (Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "_size")
                .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.col("_before") + F.coalesce(F.sum("_size").over(in_order), F.lit(0))
    partly = F.greatest(F.lit(0), F.least(F.col("_size"), rest - reached))
    return (joined.withColumn("_taken", (whole * F.col("_size") + partly).cast("long"))
            .drop("_order", "_bucket", "_plan_source", "_plan_bucket", "_before"))


def first_words(text: Column, count: Column) -> Column:
    """The beginning of ``text`` that holds ``count`` words, with the space between them."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, numbered by ``repetition`` from 1.

    Documents that have a column of that name already keep it, without the number.
    Copies are whole but for the one document a source takes in part, whose
    last copy ends with the last word taken.
    """
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    taken = mixed.where((F.col("_size") > 0) & (F.col("_taken") > 0))
    rows = taken.withColumn("_nth", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("_taken") - (F.col("_nth") - 1) * F.col("_size")
    if "repetition" not in mixed.columns:
        rows = rows.withColumn("repetition", F.col("_nth"))
    return (rows.withColumn("text", F.when(left < F.col("_size"), first_words(F.col("text"), left))
                            .otherwise(F.col("text")))
            .drop("_size", "_source_size", "_target", "_taken", "_nth"))
