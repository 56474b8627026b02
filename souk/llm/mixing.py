"""Mix sources to target weights by capped water-filling.

Each source asks for a share of the mix in proportion to its weight, but may be
repeated at most `max_epochs` times. What a capped source cannot give is shared
among the others by weight, until no target is above its cap. Documents are then
taken whole as often as the target holds their source whole, and a seeded order
of the source decides which of them are taken once more; the one at the border
is taken in part, so that a source's words meet its target exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(df: DataFrame, source_col: str, weights: tuple[float, ...]) -> DataFrame:
    """One row per source (null last, in code point order) with weights that repeat in a cycle."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())  # holds one row per source, not the documents
    place = F.row_number().over(order) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (df.select(source_col).distinct()
            .withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))))


def fill_targets(sizes: DataFrame, max_epochs: float, total: Column | None = None) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight), one per source.

    Sources are visited from the one that meets its cap first. A source is
    capped when its cap is at most its weighted share of what the capped ones
    before it left over. A source without words gets 0.
    """
    by_cap = Window.orderBy(F.col("_cap") / F.col("weight"), "_cap", "weight")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) if total is None else total
    step = (sizes.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_left", budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            .withColumn("_weights", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("_rate", F.col("_left") / F.col("_weights"))
            .withColumn("_free", F.col("_cap") > F.col("weight") * F.col("_rate")))
    rate = F.min_by(F.when(F.col("_free"), F.col("_rate")), F.when(F.col("_free"), F.col("_cap") / F.col("weight")))
    return (step.withColumn("_level", rate.over(everything))
            .withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * F.col("_level")), F.col("_cap")))
            .drop("_cap", "_left", "_weights", "_rate", "_free", "_level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, *, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", max_epochs: float = 3.0,
                cycle: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 7) -> DataFrame:
    """Append size, source_size, target and taken (words of the document that the mix takes).

    `weights` holds one row per source (`source_col`, weight); without it the
    weights of `cycle` repeat over the sources in code point order. Documents
    without a source form a source of their own. Empty texts take nothing, and
    an empty table gives an empty result. Equal rows are separate documents.
    Input columns named like the appended ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = docs.withColumn("size", word_count(F.col(text_col)))
    # the place of a document in its source's seeded order, from 0 to 1
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sources = sized.groupBy(source_col).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    weights = cyclic_weights(docs, source_col, cycle) if weights is None else weights.select(source_col, "weight")
    matched = sources.alias("s").join(weights.alias("w"), F.col(f"s.{source_col}").eqNullSafe(F.col(f"w.{source_col}")))
    targets = fill_targets(matched.select(F.col(f"s.{source_col}").alias("_source"), "source_size", "_rows", "weight"),
                           max_epochs).drop("weight")
    keyed = (sized.join(targets, F.col(source_col).eqNullSafe(F.col("_source")))
             .withColumn("_draw", draw)
             .withColumn("_bucket", F.floor(F.col("_draw") * F.ceil(F.col("_rows") / ROWS_PER_BUCKET))))
    # words of earlier buckets, then of earlier documents in the same bucket: no source sits in one task
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
               .select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
                       F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_draw", id_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    extra = F.round(F.col("target")) - F.col("_whole") * F.col("source_size") - F.col("_before")
    return (keyed.join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_before", F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .withColumn("_whole", whole)
            .withColumn("taken", (F.col("_whole") * F.col("size")
                                  + F.greatest(F.lit(0), F.least(F.col("size"), extra))).cast("long"))
            .select(*docs.columns, "size", "source_size", "target", "taken"))
