"""Order documents so that every stretch of the stream holds the sources at their target weights.

Each source is cut into blocks of equal size. Block j of a source with weight w may
start from slot floor((j - 1) / w) on and is due by slot ceil(j / w); each slot goes to
the block with the earliest deadline among those that may start. With weights that sum
to one, every block meets its deadline, so at any slot each source has had its share to
within less than one block.

Weights are whole parts of a period. The schedule repeats after one period, so it is
computed once for that many slots, and every further block finds its slot by arithmetic.

Where there are too many sources for one period, small ones share it as groups. The blocks of a group
are dealt to its members by a schedule of the same kind, and large numbers of groups form groups again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.store import stored

PERIOD = 1000
_STRETCHES = 1024
#: About how many small sources form a group.
_MEMBERS = 100


def target_parts(sizes: DataFrame, exponent: float = 0.5, period: int = PERIOD, within: Sequence[str] = ()) -> DataFrame:
    """Weights (source, parts) in proportion to a power of each source's size.

    ``sizes`` has (source, size). Parts are whole, at least one for each source, and sum to
    ``period``, for each value of the columns ``within``: the largest remainders are rounded up. More sources
    than parts raise an error.
    """
    everything = Window.partitionBy(*within)
    share = F.pow(F.greatest("size", F.lit(1)).cast("double"), F.lit(exponent))
    spare = F.lit(period) - F.count(F.lit(1)).over(everything)
    ideal = sizes.withColumn("ideal", share / F.sum(share).over(everything) * spare)
    whole = ideal.withColumn("whole", F.floor("ideal"))
    ranked = whole.withColumn("place", F.row_number().over(
        everything.orderBy(F.desc(F.col("ideal") - F.col("whole")), "source")))
    left = spare - F.sum("whole").over(everything)
    parts = F.when(spare < 0, F.raise_error(F.lit("more sources than parts in a period"))).otherwise(
        1 + F.col("whole") + (F.col("place") <= left).cast("long"))
    return ranked.select(*within, "source", parts.cast("long").alias("parts"))


def schedule(parts: DataFrame, period: int = PERIOD, within: Sequence[str] = ()) -> DataFrame:
    """The slots of one period: (source, turn, slot), all counted from 0, for each value of the columns ``within``.

    The fold keeps, for each source, how many blocks it has had. ``parts`` must sum to ``period``.
    """
    sources = F.array_sort(F.collect_list(F.struct("source", "parts")))

    def due(source: Column) -> Column:
        """Deadline of the next block, or null while it may not start or nothing is left of its parts."""
        return F.ceil((source["had"] + 1) * period / source["parts"])

    def step(state: Column, slot: Column) -> Column:
        ready = F.filter(state["sources"], lambda s: (s["had"] < s["parts"]) & (s["had"] * period < (slot + 1) * s["parts"]))
        first = F.array_min(F.transform(ready, lambda s: F.struct(due(s).alias("due"), s["source"].alias("source"))))["source"]
        return F.struct(
            F.transform(state["sources"], lambda s: F.struct(
                s["source"].alias("source"), s["parts"].alias("parts"),
                (s["had"] + s["source"].eqNullSafe(first).cast("long")).alias("had"))).alias("sources"),
            F.concat(state["order"], F.array(first)).alias("order"))

    start = F.struct(
        F.transform("sources", lambda s: F.struct(s["source"].alias("source"), s["parts"].alias("parts"),
                                                  F.lit(0).cast("long").alias("had"))).alias("sources"),
        F.array().cast("array<string>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.lit(period - 1).cast("long")), start, step, lambda s: s["order"])
    slots = parts.groupBy(*within).agg(sources.alias("sources")).select(*within, F.posexplode(order).alias("slot", "source"))
    turn = F.row_number().over(Window.partitionBy(*within, "source").orderBy("slot")) - 1
    return slots.select(*within, "source", turn.cast("long").alias("turn"), F.col("slot").cast("long").alias("slot"))


def _turns(parts: DataFrame, period: int, within: Sequence[str] = ()) -> DataFrame:
    """For each source, its parts and the slots of its turns in a period."""
    turns = schedule(parts, period, within).join(parts, [*within, "source"])
    return turns.groupBy(*within, "source").agg(F.any_value("parts").alias("_parts"), F.transform(
        F.array_sort(F.collect_list(F.struct("turn", "slot"))), lambda x: x["slot"]).alias("_slots"))


def _slot(block: str, period: int) -> Column:
    return (F.floor(F.col(block) / F.col("_parts")) * period + F.get("_slots", (F.col(block) % F.col("_parts")).cast("int"))).cast("long")


def _grouped_slots(sizes: DataFrame, block_bytes: int, period: int, most: int) -> DataFrame:
    """The slot of each block of any number of sources: (source, block, slot).

    Sources with a large share stay alone. The others are put into groups by hash, until at most ``most``
    sources and groups are left. A block's slot in its group's stream is the number of the group's block.
    """
    name = F.concat(F.lit("="), "source")
    nodes = stored(sizes.select(name.alias("source"), F.sqrt(F.greatest("size", F.lit(1))).alias("size")), "sources")
    blocks = sizes.select("source", name.alias("_node"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("size") / block_bytes))).alias("block"))
    blocks, level = blocks.withColumn("slot", F.col("block")), 0
    while (n := nodes.count()) > most:
        small = F.col("size") < nodes.agg(F.sum("size")).first()[0] * 8 / period
        group = F.concat(F.lit(f"{level}:"), F.pmod(F.xxhash64("source"), F.lit(-(-n // _MEMBERS))).cast("string"))
        members = nodes.withColumn("group", F.when(small, group))
        parts = stored(target_parts(members.where("group is not null"), 1.0, PERIOD, ["group"]), "parts")
        blocks = blocks.join(_turns(parts, PERIOD, ["group"]).withColumnRenamed("source", "_node"), "_node", "left").select(
            "source", "block", F.coalesce("group", "_node").alias("_node"), F.coalesce(_slot("slot", PERIOD), "slot").alias("slot"))
        nodes = stored(members.groupBy(F.coalesce("group", "source").alias("source")).agg(F.sum("size").alias("size")), "sources")
        level += 1
    top = _turns(stored(target_parts(nodes, 1.0, period), "parts"), period).withColumnRenamed("source", "_node")
    return blocks.join(F.broadcast(top), "_node").select("source", "block", _slot("slot", period).alias("slot"))


def _offsets(docs: DataFrame) -> DataFrame:
    """Add ``offset``: how many bytes of its source come before a document, in an order that shuffles it.

    Sources are cut into stretches by hash, so the running sum of a large source is
    spread over many tasks.
    """
    spread = docs.withColumn("_spot", F.xxhash64("doc_id", "_size")).withColumn("_stretch", F.pmod("_spot", F.lit(_STRETCHES)))
    sums = spread.groupBy("source", "_stretch").agg(F.sum("_size").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("source").orderBy("_stretch")) - F.col("bytes")
    running = F.sum("_size").over(Window.partitionBy("source", "_stretch").orderBy("_spot", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")
    return (spread.withColumn("_running", running)
            .join(sums.select("source", "_stretch", before.alias("_before")), ["source", "_stretch"])
            .withColumn("offset", F.col("_before") + F.col("_running")).drop("_spot", "_stretch", "_running", "_before"))


def mixed_order(docs: DataFrame, parts: DataFrame | None = None, block_bytes: int = 1 << 16, period: int = PERIOD) -> DataFrame:
    """Give each document (doc_id, text, source) its place in a stream that mixes the sources.

    ``parts`` has (source, parts), whole numbers that sum to ``period``; by default weights follow
    the square root of a source's size. Adds ``block`` (of its source), ``slot`` (of the stream) and
    ``offset``, in place of columns of these names; the stream is the order of (slot, offset). All rows stay. Once a source has no
    blocks left, its slots stay empty and the others keep their proportions. Without ``parts``, any number of
    sources works: with more than a quarter of ``period``, small ones share slots as groups.

    A null source counts as the empty name, and a null text as empty. Sources missing from ``parts``
    raise an error.
    """
    sized = docs.withColumn("source", F.coalesce("source", F.lit(""))).withColumn(
        "_size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    placed = _offsets(sized).withColumn("block", F.floor(F.col("offset") / block_bytes))
    if parts is None:
        sizes, most = stored(sized.groupBy("source").agg(F.sum("_size").alias("size")), "sizes"), max(1, period // 4)
        if sizes.count() > most:
            slots = _grouped_slots(sizes, block_bytes, period, most)
            return placed.drop("slot", "_size").join(slots.hint("merge"), ["source", "block"])
        parts = target_parts(sizes, period=period)
    turns = _turns(stored(parts, "parts"), period)
    known = F.when(F.col("_parts").isNull(), F.raise_error(F.lit("a source has no target weight"))).otherwise(_slot("block", period))
    return placed.join(F.broadcast(turns), "source", "left").withColumn("slot", known.cast("long")).drop("_parts", "_slots", "_size")
