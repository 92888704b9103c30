"""Bill-of-material lines as a graph: which parts contain which, through all levels.

A line says that its parent contains its child.  Lines may form loops, levels
may be many, and one part may be used by very many lines.  Every step is a
join and an aggregate whose result is stored, so no part's lines are gathered
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.operators.compaction import latest_by_key
from changefold.operators.profile import changed_keys_since
from changefold.records import evaluated_once
from changefold.session import stored

PART_TOPIC = "raw.plm.part"
LINE_TOPICS = tuple(f"raw.plm.bom_line_{x}" for x in "abcd")


def current_lines(records: DataFrame, topics: tuple[str, ...] = LINE_TOPICS) -> DataFrame:
    """Current lines: ``topic, key, parent_id, child_id, qty, doc``; an end that is no integer is NULL."""
    rows = latest_by_key(records.filter(F.col("topic").isin(*topics)))
    fields = D.as_map(F.col("doc"))
    ends = F.struct(D.integer(fields, "parent_id").alias("parent_id"), D.integer(fields, "child_id").alias("child_id"),
                    D.number(fields, "qty").alias("qty"))
    return evaluated_once(rows, "line", ends).select("topic", "key", "line.*", "doc")


def bom_lines(records: DataFrame, topics: tuple[str, ...] = LINE_TOPICS) -> DataFrame:
    """Current lines whose ends are both integers."""
    return current_lines(records, topics).filter(F.col("parent_id").isNotNull() & F.col("child_id").isNotNull())


def part_id(key: str = "key"):
    """The id that a key stands for: only its plain decimal text does."""
    number = F.col(key).try_cast("bigint")
    return F.when(number.cast("string") == F.col(key), number)


def containing_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Every part that contains one of ``parts`` at any depth: ``part_id, levels``.

    ``levels`` is the least number of lines from it down to one of them.  The
    search goes up one level at a time from the parts found last; a part found
    once is not searched from again, which ends it on loops.
    """
    edges = stored(lines.select("parent_id", "child_id").distinct(), "bom-lines")
    found, last, level = None, parts.select("part_id").distinct(), 0
    while True:
        level += 1
        up = edges.join(last, F.col("child_id") == F.col("part_id")).select(F.col("parent_id").alias("part_id")).distinct()
        if found is not None:
            up = up.join(found, "part_id", "left_anti")
        new = stored(up.withColumn("levels", F.lit(level)), "bom-levels")
        found = new if found is None else found.unionByName(new)
        if new.isEmpty():
            return found
        last = new.select("part_id")


def bom_change_impact(records: DataFrame, marks: DataFrame, group_id: str = "index-sync") -> DataFrame:
    """Assemblies touched by the part changes that a consumer group has not read yet."""
    changes = changed_keys_since(records.filter(F.col("topic") == PART_TOPIC), marks, group_id)
    parts = changes.filter(F.col("change") != "unchanged").select(part_id().alias("part_id"))
    return containing_parts(bom_lines(records), parts.filter(F.col("part_id").isNotNull()))


def _solved(equations: DataFrame) -> DataFrame:
    """Solve ``part = constant + sum of factor * child`` for all parts at once.

    Rows are ``part, child, factor, missing``; the row without child holds the
    constant.  In each round every child with at most one open child of its own
    is replaced by its equation.  No equation grows by this, chains halve, and
    the lowest open parts are always solved: once a round solves none, the
    parts still open lead into loops.
    """
    equations, before = stored(equations, "bom-weights"), None
    while True:
        counts = equations.filter(F.col("child").isNotNull()).groupBy("part").count()
        n_open = counts.count()
        if n_open in (0, before):
            return equations
        before = n_open
        wide = counts.filter(F.col("count") > 1).select(F.col("part").alias("child"), F.lit(True).alias("wide"))
        rows = equations.join(wide, "child", "left")
        stays = F.col("child").isNull() | F.col("wide").isNotNull()
        below = equations.select(F.col("part").alias("child"), F.col("child").alias("next"), F.col("factor").alias("times"),
                                 F.col("missing").alias("lacks"))
        replaced = rows.filter(~stays).join(below, "child").select(
            "part", F.col("next").alias("child"), (F.col("factor") * F.col("times")).alias("factor"),
            (F.col("missing") | F.col("lacks")).alias("missing"))
        rows = rows.filter(stays).select("part", "child", "factor", "missing").unionByName(replaced)
        equations = stored(rows.groupBy("part", "child").agg(F.sum("factor").alias("factor"), F.max("missing").alias("missing")),
                           "bom-weights")


def bom_weight_rollup(records: DataFrame) -> DataFrame:
    """Total weight of every assembly: ``part_id, state, total_weight``.

    ``loop``: a part below it, or itself, contains itself; ``incomplete``: a
    quantity or the weight of a bottom part is missing below it; else
    ``complete``, with the weight.
    """
    lines = stored(bom_lines(records).select("parent_id", "child_id", "qty"), "bom-lines")
    parents = lines.select(F.col("parent_id").alias("part")).distinct()
    bottom = lines.select(F.col("child_id").alias("part")).distinct().join(parents, "part", "left_anti")
    weights = latest_by_key(records.filter(F.col("topic") == PART_TOPIC)).select(
        part_id().alias("part"), D.number(D.as_map(F.col("doc")), "weight").alias("weight"))
    bottom = bottom.join(weights, "part", "left")
    constant = lambda df, weight, missing: df.select("part", F.lit(None).cast("bigint").alias("child"), weight.alias("factor"), missing.alias("missing"))
    terms = lines.groupBy(F.col("parent_id").alias("part"), F.col("child_id").alias("child")).agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("factor"), F.max(F.col("qty").isNull()).alias("missing"))
    solved = _solved(terms.unionByName(constant(parents, F.lit(0.0), F.lit(False)))
                     .unionByName(constant(bottom, F.coalesce("weight", F.lit(0.0)), F.col("weight").isNull())))
    state = (F.when(F.max(F.col("child").isNotNull()), F.lit("loop")).when(F.max("missing"), F.lit("incomplete"))
             .otherwise(F.lit("complete")))
    return (solved.join(parents, "part").groupBy(F.col("part").alias("part_id"))
            .agg(state.alias("state"), F.sum("factor").alias("total"))
            .select("part_id", "state", F.when(F.col("state") == "complete", F.col("total")).alias("total_weight")))


def _within_loops(edges: DataFrame) -> DataFrame:
    """What is left of lines once parts without a parent or without a child are taken away, again and again."""
    before = None
    while (now := edges.count()) != before:
        before = now
        parents, children = edges.select("parent_id").distinct(), edges.select("child_id").distinct()
        edges = stored(edges.join(children.withColumnRenamed("child_id", "parent_id"), "parent_id", "left_semi")
                       .join(parents.withColumnRenamed("parent_id", "child_id"), "child_id", "left_semi").select("parent_id", "child_id"), "bom-loops")
    return edges


def _least_above(edges: DataFrame) -> DataFrame:
    """``part_id, top``: the least part that contains each part at any depth, or the part itself."""
    ends = edges.select(F.explode(F.array("parent_id", "child_id")).alias("part_id")).distinct()
    tops = last = stored(ends.withColumn("top", F.col("part_id")), "bom-loops")
    while not last.isEmpty():
        down = edges.join(last, F.col("parent_id") == F.col("part_id")).groupBy(F.col("child_id").alias("part_id")).agg(F.min("top").alias("offered"))
        better = F.coalesce(F.col("offered") < F.col("top"), F.lit(False))
        merged = stored(tops.join(down, "part_id", "left").select("part_id", F.least("top", "offered").alias("top"), better.alias("better")), "bom-loops")
        tops, last = merged.select("part_id", "top"), merged.filter("better").select("part_id", "top")
    return tops


def loops(lines: DataFrame) -> DataFrame:
    """``part_id, loop_id`` of every part that contains itself through others; loop_id is the loop's least part.

    Parts of one loop have the same least part above them.  Where that part is
    in a loop itself, its loop is made of those that contain it in turn.  Loops
    further down are found after it is taken away.
    """
    edges = stored(lines.select("parent_id", "child_id").filter("parent_id != child_id").distinct(), "bom-loops")
    found = edges.select(F.col("parent_id").alias("part_id"), F.col("parent_id").alias("loop_id")).limit(0)
    while not (edges := _within_loops(edges)).isEmpty():
        tops = _least_above(edges)
        of = lambda end: tops.select(F.col("part_id").alias(end), F.col("top").alias(f"{end}_top"))
        same = edges.join(of("parent_id"), "parent_id").join(of("child_id"), "child_id").filter("parent_id_top = child_id_top")
        same = stored(same.select("parent_id", "child_id", F.col("parent_id_top").alias("top")), "bom-loops")
        above = containing_parts(same, tops.filter("part_id = top"))
        new = stored(above.join(tops, "part_id").select("part_id", F.col("top").alias("loop_id")), "bom-loops")
        found = found.unionByName(new)
        gone = tops.filter("part_id = top").select("part_id").unionByName(new.select("part_id"))
        for end in ("parent_id", "child_id"):
            same = same.join(gone.withColumnRenamed("part_id", end), end, "left_anti")
        edges = same.select("parent_id", "child_id")
    return found


def bom_loop_report(records: DataFrame) -> DataFrame:
    """Lines that make a part contain itself: ``topic, key, parent_id, child_id, loop_id, n_parts``.

    Loops that share a part are one.  Without these lines no part contains itself.
    """
    lines = stored(bom_lines(records).select("topic", "key", "parent_id", "child_id"), "bom-lines")
    parts = stored(loops(lines), "bom-loops")
    of = lambda end: parts.select(F.col("part_id").alias(end), F.col("loop_id").alias(f"{end}_loop"))
    placed = lines.join(of("parent_id"), "parent_id", "left").join(of("child_id"), "child_id", "left")
    inside = placed.filter("parent_id = child_id or parent_id_loop = child_id_loop")
    sizes = parts.groupBy("loop_id").agg(F.count("*").alias("n_parts"))
    return (inside.withColumn("loop_id", F.coalesce("parent_id_loop", "parent_id")).join(sizes, "loop_id", "left")
            .select("topic", "key", "parent_id", "child_id", "loop_id", F.coalesce("n_parts", F.lit(1)).cast("long").alias("n_parts")))


def part_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts and lines for a graph database: nodes ``id, props`` and edges ``id, from_id, to_id, props, missing``.

    ``missing`` names the ends (``parent``, ``child``) that are no integer or name no node.  Edges with any
    can't be loaded.
    """
    nodes = latest_by_key(records.filter(F.col("topic") == PART_TOPIC)).select(F.col("key").alias("id"), F.col("doc").alias("props"))
    edges = current_lines(records).select(F.concat_ws("/", "topic", "key").alias("id"), F.col("parent_id").cast("string").alias("from_id"),
                                          F.col("child_id").cast("string").alias("to_id"), F.col("doc").alias("props"))
    for end in ("from_id", "to_id"):
        edges = edges.join(nodes.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_known")), end, "left")
    missing = F.array_compact(F.array(F.when(F.col("from_id_known").isNull(), F.lit("parent")), F.when(F.col("to_id_known").isNull(), F.lit("child"))))
    return nodes, edges.select("id", "from_id", "to_id", "props", missing.alias("missing"))
