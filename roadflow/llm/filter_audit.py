"""What each filter of a cleaning job removes, for every order in which the filters can run.

Which filters a document fails doesn't depend on their order, so all documents of a part with
the same set of failed filters (a mask) behave alike and are counted once.  A recursive query
then walks through all orders: it extends each prefix by every filter that the prefix lacks,
carries the bits of the filters applied so far, and joins the masks to them, so that each level
gives that step's outcome for each mask.  There are at most 32 masks for five filters, so the
walk is equally small for any number of documents and parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

FILTERS = "ABCDE"
SEPARATORS = r"[ \t-\r]+"

#: Every prefix of an order of the filters with each mask: what its last filter does to the mask.
WALK_SQL = """
WITH RECURSIVE walk(prefix, step, letter, bit, applied, mask) AS (
  SELECT '', 0, '', 0, 0, mask FROM {masks}
  UNION ALL
  SELECT prefix || f.letter, step + 1, f.letter, f.bit, w.applied | w.bit, w.mask
  FROM walk w JOIN {unused} f ON w.applied | w.bit = f.applied
)
SELECT prefix, step, letter, mask,
       mask & (applied | bit) = 0 AS kept,
       mask & applied = 0 AND mask & bit != 0 AS removed,
       mask & applied != 0 AND mask & bit != 0 AS redundant,
       mask = bit AS only
FROM walk WHERE step > 0
"""


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SEPARATORS), lambda w: w != "")
    count = F.size(words)
    failed = [
        count < 200,
        100 * F.size(F.array_distinct(words)) < 50 * count,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(failed)]
    return sum(bits[1:], bits[0])


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, mask, docs, good, toxic.

    A document fails E if a smaller doc_id has the same text.  Copies of one text are counted
    by part first, so the text's first document is found among one row for each part.  Without
    a doc_id a document neither fails E nor makes others fail.  ``labels`` that repeat a doc_id
    count together: good or toxic if any row says so.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("text_key"), text_failures(F.col("text")).alias("mask")
    )
    counts = lambda n: [F.sum(n).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    marked = rows.join(broadcast_if_small(marks), "doc_id", "left").fillna(0, ["good", "toxic"])
    by_id = marked.groupBy("text_key", "mask", "part", "doc_id").agg(*counts(F.lit(1)))
    named = F.col("doc_id").isNotNull()
    per_part = by_id.groupBy("text_key", "mask", "part", named.alias("named")).agg(
        F.min(F.struct("doc_id", "docs", "good", "toxic")).alias("first"), *counts("docs")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("text_key", "named"))
    # rows that pass E: those without a doc_id, or those of the text's first document
    passing = lambda c: (
        F.when(~F.col("named"), F.col(c)).when(F.col("first.doc_id") == least, F.col(f"first.{c}")).otherwise(F.lit(0))
    )
    columns = ("docs", "good", "toxic")
    split = per_part.withColumns({f"{c}_passing": passing(c) for c in columns})
    first = F.struct("mask", *(F.col(f"{c}_passing").alias(c) for c in columns))
    copies = F.struct((F.col("mask") + F.lit(1 << 4)).alias("mask"), *((F.col(c) - F.col(f"{c}_passing")).alias(c) for c in columns))
    cells = split.select("part", F.inline(F.array(first, copies))).where("docs > 0")
    return cells.groupBy("part", "mask").agg(*counts("docs"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each step of every order of the filters A to E, per part of the documents.

    ``docs`` needs doc_id, text and source, whose values are the parts (null: an empty string);
    ``labels`` needs doc_id, quality and toxic.  Returns part, filter_order, step and, for the
    filter at that step: kept, removed, redundant (fails, but was removed earlier), unique_fails
    (fails no other filter), good_lost and toxic_lost (labelled ones among the removed) and
    shapley (removed by the filter, summed over all orders).  An empty table gives no rows.
    """
    spark = docs.sparkSession
    cells = reliable_checkpoint(failure_masks(docs, labels))
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    unused = [(applied, f, bit) for applied in range(1 << len(FILTERS)) for f, bit in bits.items() if not applied & bit]
    unused = spark.createDataFrame(unused, "applied int, letter string, bit int")
    outcomes = reliable_checkpoint(spark.sql(WALK_SQL, masks=cells.select("mask").distinct(), unused=unused))
    count = lambda when, n="docs": F.coalesce(F.sum(F.when(F.col(when), F.col(n))), F.lit(0)).cast("long")
    steps = cells.join(broadcast_if_small(outcomes), "mask").groupBy("part", "prefix", "step", "letter").agg(
        count("kept").alias("kept"),
        count("removed").alias("removed"),
        count("redundant").alias("redundant"),
        count("only").alias("unique_fails"),
        count("removed", "good").alias("good_lost"),
        count("removed", "toxic").alias("toxic_lost"),
    )
    orders = outcomes.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    orders = orders.withColumn("prefix", F.expr("left(filter_order, step)"))
    full = steps.join(broadcast_if_small(orders), ["prefix", "step"])
    over_orders = F.sum("removed").over(Window.partitionBy("part", "letter"))  # 120 rows
    return full.withColumn("shapley", over_orders).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
