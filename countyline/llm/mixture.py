"""Choose documents so that sources appear in a training set by target weights.

Sources form a tree, for example domain, language, source.  A token budget flows from the root to
the leaves by the nodes' weights.  A node can take at most its own tokens times the number of
epochs allowed; what it can't take goes to its siblings first, and to other branches only once the
whole branch is full.  Each leaf then repeats its documents for whole epochs and adds a prefix of
one more epoch, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyline.session import materialize

WORD = "[^ \\t\\n\\x0B\\f\\r]+"
# The seeded order is cut into this many ranges, so that a running sum needs rows of one only.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _weight(weights: Mapping[str, float], node: Column, unnamed: float) -> Column:
    out = F.lit(float(unnamed) if weights else 1.0)
    for name, weight in weights.items():
        out = F.when(node == name, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column, max_epochs: float, unnamed_weight: float = 1.0) -> DataFrame:
    """Add ``budget`` to one row per leaf with its ``levels`` and its ``size`` in tokens.

    Among siblings with weights w and room c, each gets least(c, w * level), where the level makes
    the gifts add up to the parent's budget.  In order of c / w, it is the largest of
    (budget - room of those before) / (weights from here on).
    """
    weight_of = {level: _weight(weights.get(level, {}), F.col(level), unnamed_weight) for level in levels}
    # What lies under a node without weight can't be used, so it is no room for the nodes above either.
    usable = F.least(F.lit(1.0), *weight_of.values()) > 0
    out = leaves.withColumn("room", F.when(usable, F.col("size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0)))
    for depth in range(len(levels)):
        node = list(levels[: depth + 1])
        parent = node[:-1]
        nodes = out.groupBy(*node).agg(F.sum("room").alias("room"), F.first("budget").alias("given")) if depth else out.groupBy(*node).agg(F.sum("room").alias("room")).withColumn("given", budget)
        nodes = nodes.withColumn("weight", weight_of[levels[depth]]).filter("weight > 0")
        by_room = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), levels[depth])
        before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("given") - before) / after)
        most = F.max("level").over(Window.partitionBy(*parent))
        nodes = nodes.select(*[F.col(c).alias(f"node_{c}") for c in node], F.greatest(F.lit(0.0), F.least("room", F.col("weight") * most)).alias("new_budget"))
        same = [F.col(c).eqNullSafe(F.col(f"node_{c}")) for c in node]
        out = out.join(nodes, same).select(*levels, "size", "room", F.col("new_budget").alias("budget"))
    return out.drop("room")


def _place(row_id: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch's order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, row_id), 1)


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[str, Mapping[str, float]], total_tokens: int | None = None, max_epochs: float = 4.0, seed: int = 0, id_column: str = "doc_id", unnamed_weight: float = 1.0) -> DataFrame:
    """Add to every chosen document how often it is used: (``row``, levels, ``copies``).

    ``levels`` names the tree's levels from the top, each with the column that gives a row's node;
    ``weights`` gives for each level the weights of its nodes: all weigh the same where none is named,
    ``unnamed_weight`` goes to others than the named ones, and 0 leaves a node out.  ``total_tokens`` is the budget, by default all tokens there are.  ``row`` holds the
    whole input row, so clashing column names do no harm.

    A null level is a node of its own.  Rows that repeat an id share one place in the order and are
    taken or left together; a row without tokens is taken with its neighbours; an empty table gives
    no rows.
    """
    names = list(levels)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), *[c.alias(n) for n, c in levels.items()])
    sizes = materialize(docs.select(F.col(id_column).alias("id"), tokens.alias("tokens"), *[c.alias(n) for n, c in levels.items()]), "mixture-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("size"))
    # One number for the whole table, taken to the driver.
    total = total_tokens if total_tokens is not None else sizes.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(leaves, names, weights, F.lit(float(total)), max_epochs, unnamed_weight)
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size") + F.lit(1e-9))).otherwise(F.lit(0))
    leaves = leaves.withColumn("epochs", whole.cast("long")).withColumn("rest", F.greatest(F.lit(0), F.floor(F.col("budget") - F.col("epochs") * F.col("size") + F.lit(1e-6)).cast("long")))
    leaves = materialize(leaves.select(*[F.col(n).alias(f"leaf_{n}") for n in names], "epochs", "rest"), "mixture-leaves")
    leaf = [f"leaf_{n}" for n in names]
    same = [F.col(n).eqNullSafe(F.col(f"leaf_{n}")) for n in names]

    placed = sizes.join(leaves, same).withColumn("place", _place(F.col("id"), F.col("epochs"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    ranges = placed.groupBy(*leaf, "rest", "range").agg(F.sum("tokens").alias("tokens"))
    through = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("range"))
    ranges = ranges.withColumn("through", through).filter(F.col("through") > F.col("rest"))
    last = ranges.groupBy(*leaf).agg(F.min_by(F.struct("range", (F.col("rest") - F.col("through") + F.col("tokens")).alias("left")), "range").alias("cut"))
    last = last.select(*[F.col(c).alias(f"cut_{c}") for c in leaf], "cut.*").withColumnRenamed("range", "cut_range")
    inside = placed.join(last, [F.col(c).eqNullSafe(F.col(f"cut_{c}")) for c in leaf] + [F.col("range") == F.col("cut_range")])
    running = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    fits = inside.withColumn("running", running).groupBy(*leaf).agg(F.max(F.when(F.col("running") <= F.col("left"), F.col("place"))).alias("fit"), F.first("cut_range").alias("cut_range"))
    # Leaves whose whole epoch fits the rest have no cut.
    before = F.shiftleft(F.col("cut_range"), 63 - RANGE_BITS) - 1
    fits = fits.select(*[F.col(c).alias(f"fit_{c}") for c in leaf], F.coalesce("fit", before).alias("until"))
    chosen = leaves.join(fits, [F.col(c).eqNullSafe(F.col(f"fit_{c}")) for c in leaf], "left")
    chosen = materialize(chosen.select(*leaf, "epochs", "rest", F.coalesce("until", F.when(F.col("rest") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-1))).alias("until")), "mixture-cuts")

    more = (_place(F.col("id"), F.col("epochs"), seed) <= F.col("until")).cast("long")
    out = rows.join(chosen, same).withColumn("copies", F.col("epochs") + more)
    return out.filter("copies > 0").select("row", *names, "copies")
