"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf: the SHA-256 of its fields. The leaves of a group, in order,
are hashed in runs of 16, the results again, and so on until one digest
stands for the group; the groups' digests are hashed the same way into one for
the dataset.

Nodes are labelled with the interval of leaf ranks that they cover, so the tree
needs no pointers. Whatever covers a node contains its interval; intervals of
one level are equally long, so a containment join can go by the level and the
start divided by that length. The siblings of a node are what
its parent covers outside the node's own interval.

Ranks come from a sort across the cluster, not from a window over a group, so
a group may hold any share of the rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import keep, new_folder

#: A node covers up to 2^BITS nodes of the level below.
BITS = 4
STEPS = "array<struct<level: int, left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values, each with its length in front, so that no
    two rows join to the same text; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def rank_rows(rows: DataFrame, tree: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``rank``, from 0 by ``order`` in each ``tree`` (nulls first),
    and ``leaves``, the number of that tree's rows.

    Last counts the place of a row in the input, so that even rows that are
    equal throughout are spread over the tasks of the sort."""
    place, part = F.monotonically_increasing_id(), F.shiftright("place", 33)
    keys = [tree, *order, "place"]
    rows_at = keep(rows.withColumn("place", place), folder, "unsorted")
    placed = keep(rows_at.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place), folder, "sorted")
    # one row per tree and task of the sort
    parts = placed.groupBy(F.col(tree).alias("t"), part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("t")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("t", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("leaves"))
    ranked = (placed.join(parts, placed[tree].eqNullSafe(parts["t"]) & (part == parts["part"]))
              .select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "leaves"))
    return keep(ranked, folder, "ranked")


def build_nodes(leaves: DataFrame, folder: str) -> DataFrame:
    """The nodes above ``leaves`` (``tree``, ``rank``, ``leaves``, ``digest``): ``tree``,
    ``level``, ``low`` and ``high`` (the ranks covered, end exclusive), ``leaves``,
    ``digest`` and ``children``, each with its interval and digest. The node
    above the only leaf of a tree is that leaf itself."""
    nodes = leaves.select("tree", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "leaves", "digest")
    found = None
    for level in count(1):
        runs = nodes.groupBy("tree", F.shiftright("low", BITS * level).alias("run"), "leaves").agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        joined = digest(F.array_join("children.digest", ""))
        nodes = keep(runs.select("tree", F.lit(level).alias("level"), F.get("children", F.lit(0))["low"].alias("low"),
                                 F.element_at("children", -1)["high"].alias("high"), "leaves",
                                 F.when(F.col("leaves") == 1, F.get("children", F.lit(0))["digest"]).otherwise(joined).alias("digest"), "children"),
                     folder, f"level-{level}")
        found = found.union(nodes) if found else nodes
        nodes = nodes.where(F.col("leaves") > 1 << BITS * level)  # the other trees have reached their top
        if nodes.isEmpty():
            return found


def outside(children: Column, low: Column) -> list[Column]:
    """The digests of the children whose intervals lie before and after rank ``low``."""
    def joined(test, name):
        return F.array_join(F.transform(F.filter(children, test), lambda c: c["digest"]), "").alias(name)
    return [joined(lambda c: c["high"] <= low, "left"), joined(lambda c: c["low"] > low, "right")]


def attach_ancestors(nodes: DataFrame) -> DataFrame:
    """Each lowest node as ``tree``, ``run``, ``children``, with ``higher``, the
    siblings of its ancestors from the bottom up, and ``top``, the digest of its tree."""
    lowest, above = nodes.where("level = 1"), nodes.where("level > 1")
    levels = nodes.agg(F.max("level")).first()[0] or 1
    covered = lowest.select("tree", F.col("low").alias("rank"), F.explode(F.sequence(F.lit(2), F.lit(max(2, levels)))).alias("at"))
    bucket = "shiftright({}, " + f"{BITS} * {{}})"
    contains = (covered["tree"].eqNullSafe(above["tree"]) & (covered["at"] == above["level"])
                & (F.expr(bucket.format("rank", "at")) == F.expr(bucket.format("low", "level")))
                & (above["low"] <= covered["rank"]) & (covered["rank"] < above["high"]))
    # the child of an ancestor that covers the rank is the ancestor one level below, or the lowest node itself
    step = F.struct("level", *outside(F.col("children"), F.col("rank")))
    higher = covered.join(above, contains).groupBy(covered["tree"].alias("t"), "rank").agg(F.sort_array(F.collect_list(step)).alias("higher"))
    tops = nodes.where("low = 0 and high = leaves").groupBy(F.col("tree").alias("t")).agg(F.max_by("digest", "level").alias("top"))
    found = lowest.join(higher, lowest["tree"].eqNullSafe(higher["t"]) & (lowest["low"] == higher["rank"]), "left").drop("t")
    return (found.join(tops, found["tree"].eqNullSafe(tops["t"]))
            .select("tree", F.shiftright("low", BITS).alias("run"), "children", F.coalesce("higher", F.array().cast(STEPS)).alias("higher"), "top"))


def steps_from(rank: Column) -> Column:
    """The siblings of the leaf ``rank`` and of its ancestors, given its lowest node's ``children`` and ``higher``."""
    first = F.array(F.struct(F.lit(1).alias("level"), *outside(F.col("children"), rank)))
    return F.when(F.col("leaves") == 1, F.col("higher")).otherwise(F.concat(first, "higher"))


def fold(leaf: Column, steps: Column) -> Column:
    """The digest at the top that follows from a leaf and its siblings."""
    return F.aggregate(steps, leaf, lambda below, s: digest(s["left"], below, s["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def merkle_manifest(rows: DataFrame, leaf_col: str, id_col: str, group_col: str) -> DataFrame:
    """``rows``, whose digests are in ``leaf_col``, with ``subroot`` (their group's
    digest), ``root`` (the dataset's) and ``steps``, the siblings on the way from
    the leaf to the root as ``level``, ``left`` and ``right``.

    Groups are ordered by their UTF-8 bytes, leaves by id and then digest, nulls
    first in both. Rows that repeat are leaves of their own; columns that bear
    the new names are replaced; no rows give no rows."""
    folder = new_folder(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(group_col).cast("string").alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row"))
    leaves = rank_rows(leaves, "tree", ["id", "digest"], f"{folder}/rows")
    paths = keep(attach_ancestors(build_nodes(leaves, f"{folder}/rows")), folder, "paths")

    groups = paths.where("run = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    groups = rank_rows(groups, "tree", ["group"], f"{folder}/groups")
    upper = attach_ancestors(build_nodes(groups, f"{folder}/groups"))
    upper = groups.join(upper.drop("tree"), F.shiftright("rank", BITS) == upper["run"]).select("group", F.col("top").alias("root"), steps_from(F.col("rank")).alias("upper"))

    paths = paths.join(keep(upper, folder, "group-paths"), F.col("tree").eqNullSafe(F.col("group"))).select(
        F.col("tree").alias("t"), "run", "children", F.concat("higher", "upper").alias("higher"), F.col("top").alias("subroot"), "root")
    found = leaves.join(paths, leaves["tree"].eqNullSafe(paths["t"]) & (F.shiftright("rank", BITS) == paths["run"]))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "steps")]
    return found.select(*kept, "subroot", "root", steps_from(F.col("rank")).alias("steps"))
