"""Mixing sources to target token weights by entropy balancing.

Wanted are document rates as close to one as possible, in relative entropy,
under which each source yields its target of tokens. They have the form
``exp(tilt * size)``, no rate above ``MOST``, with one tilt per source that
solves the convex dual. Newton's method finds all tilts at once; each step is
one aggregation over the counts of documents by source and size, which say all
that the dual needs. The rates are then rounded to whole copies so that the
tokens of every small batch of documents come out near their sum of rates.

All of it is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import free_name, keep, match_rows, new_folder, text_key

MOST = 2.0
#: Documents that are rounded together.
BATCH = 256
WORDS = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Words of a text, cut at ASCII white space; a null text has none."""
    # one separator for every run of white space, then one word more than separators inside
    runs = F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.when(runs == "", F.lit(0)).otherwise(F.size(F.split(runs, " +"))).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Token targets by source: ``sizes`` has ``source`` and ``source_size``.

    The sources in code-point order, null last, take ``weights`` in turn, and
    share ``share`` times all tokens by weight. No target exceeds ``MOST`` times
    its source's size; what a source can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
               .withColumn("most", MOST * F.col("source_size"))
               .withColumn("all_sizes", F.sum("source_size").over(Window.partitionBy())))
    # the sources that reach their limit are those with the least room for their weight
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.greatest(F.lit(0.0), share * F.col("all_sizes") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    level = rest / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    limited = weighed.withColumn("level", level)
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
                 ).over(Window.partitionBy())["level"]
    return limited.withColumn("free", free).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("free") * F.col("weight"), "most")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.exp(F.least(tilt * size, F.lit(math.log(MOST))))


def solve_tilts(histogram: DataFrame, targets: DataFrame, folder: str, tolerance: float = 1e-6,
                most_steps: int = 60) -> DataFrame:
    """``targets`` with each source's ``tilt``.

    ``histogram`` has ``source``, ``size`` and ``n``, the number of documents of
    that size. A Newton step that leaves the interval known to hold the
    solution is replaced by the interval's middle.
    """
    sized = histogram.where("size > 0")
    span = sized.groupBy("source").agg(F.min("size").alias("least"), F.max("size").alias("largest"))
    # at the lower end a source yields almost nothing, at the upper all its documents MOST times
    high = math.log(MOST) / F.col("least")
    full = F.col("target") >= (1 - tolerance) * MOST * F.col("source_size")
    state = keep(targets.join(span, targets.source.eqNullSafe(span.source), "left").select(
        targets.source, "source_size", "target", F.when(full, high).otherwise(0.0).alias("tilt"),
        (-60.0 / F.col("least")).alias("low"), high.alias("high"),
        F.lit(None).cast("double").alias("miss")), folder, "tilts-0")
    for step in range(1, most_steps + 1):
        size, rate = F.col("h.size"), _rate(F.col("s.tilt"), F.col("h.size"))
        sums = (sized.alias("h").join(state.alias("s"), F.expr("h.source <=> s.source")).groupBy(F.col("h.source").alias("source"))
                .agg(F.sum(F.col("n") * size * rate).alias("tokens"),
                     F.sum(F.when(rate < MOST, F.col("n") * size * size * rate).otherwise(0.0)).alias("slope")))
        over = F.col("tokens") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        # Newton on the logarithm of the tokens, which is closer to a line than the tokens are
        newton = F.col("tilt") + F.when(F.col("slope") > 0, F.ln(F.col("target") / F.col("tokens")) * F.col("tokens") / F.col("slope"))
        ok = (newton > low) & (newton < high)
        miss = F.abs(F.col("tokens") / F.col("target") - 1)
        moved = F.when(miss <= tolerance, F.col("tilt")).when(ok, newton).otherwise((low + high) / 2)
        state = keep(state.alias("s").join(sums.alias("t"), F.expr("s.source <=> t.source"), "left").select(
            "s.source", "source_size", "target", F.coalesce(moved, F.lit(0.0)).alias("tilt"), low.alias("low"), high.alias("high"),
            F.coalesce(miss, F.lit(0.0)).alias("miss")), folder, f"tilts-{step}")
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= tolerance:
            break
    else:
        raise ValueError(f"some source still misses its target after {most_steps} steps")
    return state.select("source", "source_size", "target", "tilt")


def round_rates(sized: DataFrame, by: list[str]) -> DataFrame:
    """``sized`` (``size``, ``rate``, ``order``) with whole ``copies``, in batches ``by``.

    In each batch the largest documents come first. Each gets the copies just
    below or just above its rate, whichever leaves the tokens taken so far
    nearer to what the rates give.
    """
    rows = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("minus"), "order", "rate", "row")))

    def take(state, x):
        # the smallest excess is at most half a document, and each later one is no larger
        whole = F.floor(x["rate"])
        size = -x["minus"]
        owed = state["owed"] + (x["rate"] - whole) * size
        more = ((owed * 2 >= size) & (x["rate"] > whole)).cast("long")
        return F.struct((owed - more * size).alias("owed"),
                        F.concat(state["copies"], F.array(whole + more)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("copies"))
    return (sized.groupBy(*by).agg(rows.alias("rows"))
            .withColumn("copies", F.aggregate("rows", start, take, lambda s: s["copies"]))
            .select(F.explode(F.arrays_zip("rows", "copies")).alias("x"))
            .select("x.rows.row.*", F.col("x.copies").alias("copies")))


def mix_sources(docs: DataFrame, weights: list[float], share: float, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key`` (a hash of the text),
    ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    A null text has no words; such documents have rate one and stay. A null
    source is a source like any other. Rows that repeat an id and a text are
    rounded one by one. The result depends on the rows and ``seed`` alone.
    """
    folder = new_folder(docs.sparkSession, "mixing")
    rows = keep(docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                            F.col(source_col).alias("source"), n_words(text_col).alias("size")), folder, "sizes")
    histogram = keep(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), folder, "histogram")
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    totals = keep(totals, folder, "totals")
    tilts = solve_tilts(histogram, source_targets(totals.select("source", "source_size"), weights, share), folder)
    per_source = tilts.alias("t").join(totals.alias("n"), F.expr("t.source <=> n.source")).select(
        "t.source", "t.source_size", "target", "tilt", F.ceil(F.col("n_docs") / BATCH).alias("batches"))
    # rows that repeat are numbered, so that they spread over the batches
    numbered = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("times")).withColumn("number", F.explode(F.sequence(F.lit(1), F.col("times"))))
    order = F.xxhash64(F.lit(seed), "id", "text_key", "number")
    placed = numbered.alias("r").join(per_source.alias("p"), F.expr("r.source <=> p.source")).select(
        "id", "text_key", "r.source", "size", "source_size", "target", _rate(F.col("tilt"), F.col("size")).alias("rate"),
        order.alias("order"), F.pmod(order, F.col("batches")).alias("batch"))
    row = F.struct("id", "text_key", "source", "size", "source_size", "target", "rate")
    return round_rates(placed.select("source", "batch", "size", "rate", "order", row.alias("row")), ["source", "batch"])


def take_mix(docs: DataFrame, weights: list[float], share: float, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Rows that repeat an id
    and a text share their copies evenly, rounded."""
    found = mix_sources(docs, weights, share, id_col, text_col, source_col, seed)
    copies = free_name(docs.columns, "copies_")
    times = found.groupBy("id", "text_key").agg(F.round(F.avg("copies")).cast("int").alias(copies)).where(F.col(copies) > 0)
    repeated = match_rows(docs, times, "inner", id_col, text_col)
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
