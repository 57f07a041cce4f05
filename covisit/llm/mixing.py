"""Mixing sources to target shares, in DataFrame operations only.

Every document gets a hash-random key. Within a source, documents sorted by key
are taken until the source's budget of words is reached; budgets above the
source's size repeat it in whole epochs first. The place of the cut comes from
prefix sums over key ranges, so no task ever sees a whole source, and one cut
key per source is all that the documents are compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


def sized_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 0) -> DataFrame:
    """(id, source, size, key) per document: size is the number of words (null
    text: 0), key a random non-negative long that depends on seed, id and text."""
    return documents.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        mixing_key(id_col, text_col, seed).alias("key"))


def mixing_key(id_col: str, text_col: str, seed: int):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 2)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                   share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Budget of words for each source.

    ``sizes`` has one row (source, source_size) per source. Sources in code
    point order, null last, take the weights in turn. ``share`` times all words
    is split by weight; no source gets more than ``max_epochs`` times its size,
    and what it can't take goes to the others by weight, until none is above."""
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    everything = Window.partitionBy()
    # Sources that hit their limit are the first ones by limit per weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(
            F.col("weight") * F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"),
                                                                  F.col("level")))).over(everything)["level"]))
        .select("source", "source_size", "target"))


def source_cuts(sized: DataFrame, targets: DataFrame, rows_per_range: int = 10_000) -> DataFrame:
    """For each source: whole epochs, and the largest key of the part taken once
    more (null: none). The part ends at the document whose middle is nearest
    before the budget, so a source misses its target by half a document at most."""
    ranges = max(1, -(-sized.count() // rows_per_range))
    width = (1 << 62) // ranges + 1
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_range = F.expr(f"key div {width}L")
    # Prefix sums over the ranges of a source, one row per range.
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))))
    last = (starts.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
                   | (F.col("range") == 0) & (F.col("rest") <= 0))
            .groupBy("of").agg(F.min(F.struct("range", "before", "rest")).alias("cut"))
            .select("of", "cut.*"))
    # Only the documents of the one range that holds the cut are sorted.
    rows = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    keys = (sized.withColumn("in_range", in_range)
            .join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_range") == F.col("range")))
            .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(rows), F.lit(0)))
            .groupBy("of", "range", "rest")
            .agg(F.max(F.when(F.col("at") + F.col("size") / 2 < F.col("rest"), F.col("key"))).alias("within")))
    cuts = keys.select("of", F.when(F.col("rest") > 0, F.coalesce(
        "within", F.col("range") * F.lit(width) - 1)).alias("last_key"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of_source"), "source_size", "target",
                    F.col("epochs").alias("whole_epochs"), "last_key"))


def times_taken():
    """How often the mix holds a document, given its key and its source's cut."""
    return F.col("whole_epochs") + F.coalesce((F.col("key") <= F.col("last_key")).cast("int"), F.lit(0))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """One small stored row per source: size, target and where to cut."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return stored(source_cuts(sized, source_targets(sizes, weights, share, max_epochs)), "mixing-plan")


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                  max_epochs: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mixed documents: every input column, a row for each time that a
    document is taken.

    Null texts have no words and null sources form one source, the last. Rows
    that are equal in id and text are taken or left together. Columns named
    like those used here keep their values. An empty table gives none."""
    sized = stored(sized_documents(documents, id_col, text_col, source_col, seed), "mixing-sizes")
    plan = mixing_plan(sized, weights, share, max_epochs)
    whole = documents.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"),
                             mixing_key(id_col, text_col, seed).alias("key"))
    return (whole.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("times", times_taken()).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all documents takes: sources weigh
    3, 1, 2 in turn and share 150% of all words, at most twice each source."""
    sized = stored(sized_documents(read_table(spark, data_dir, "documents")), "mixing-sizes")
    return (sized.join(mixing_plan(sized), F.col("source").eqNullSafe(F.col("of_source")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken"), "source", times_taken().alias("epochs")))
