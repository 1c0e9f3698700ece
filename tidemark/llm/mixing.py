"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Sources share the corpus by weight. A source can be repeated at most three times, and what it
cannot take is shared among the others. Each document of a source should then appear a
fractional number of times. The whole part is certain; the fractions are rounded by pairing two
documents and moving words of one to the other, in a random direction that keeps every document's
expectation, until one of them is taken fully or not at all. The other one goes on.

Documents are dealt by hash into groups of about 32, each group rounds its members in one
expression, and the one that is left over moves up to the next level of the tree. Ten levels
serve 10^15 documents. The very last document of a source, often its longest, is taken or left at
random too. Others of the source, as many as it needs, are then added or left out in exchange, so
the words taken from a source come close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP = 32
CELL = 512


def text_size(text: str = "text") -> Column:
    """The number of words; none for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number distinct sources from 0 by code point, null last, without one task that sees them all."""
    ranged = materialize(
        sources.withColumn("last", F.col("source").isNull())
        .repartitionByRange("last", "source").withColumn("part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"))  # one row per partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("last", "source")) - 1
    return (
        ranged.withColumn("place", place).join(F.broadcast(before), "part")
        .withColumn("place", F.col("place") + F.col("before")).drop("part", "before", "last")
    )


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size and target of every source in `sized(source, size)`.

    Weights repeat over the sources in code point order. Targets sum to the size of the corpus.
    """
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_COPIES))
    share, capped = 0.0, -1
    while True:
        full = F.col("weight") * share >= F.col("most")
        now, left, open_weight = sources.agg(
            F.count_if(full),
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if now == capped or not open_weight:
            break
        share, capped = left / open_weight, now
    target = F.least(F.col("weight") * share, F.col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / float(1 << 53)


def _is_whole(item: Column) -> Column:
    return (item["mass"] < 1e-6) | (item["mass"] > item["size"] - 1e-6)


def _settle(state: Column, item: Column) -> Column:
    """Move words between the open document and the next one until one of them is whole."""
    held = state["open"]
    up = F.least(held["size"] - held["mass"], item["mass"])
    down = F.least(held["mass"], item["size"] - item["mass"])
    moved = F.when(_uniform(held["key"], item["key"], item["size"]) * (up + down) < down, up).otherwise(-down)
    first, second = held.withField("mass", held["mass"] + moved), item.withField("mass", item["mass"] - moved)
    swap = ~_is_whole(first)
    return F.struct(
        F.when(swap, first).otherwise(second).alias("open"),
        F.concat(state["done"], F.array(F.when(swap, second).otherwise(first))).alias("done"),
    )


def _round_level(items: DataFrame, level: int) -> DataFrame:
    """One level of the tree: every group leaves one document open at most."""
    groups = items.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    dealt = items.join(groups, items["source"].eqNullSafe(groups["source"])).drop(groups["source"])
    members = dealt.withColumn("group", F.pmod(F.xxhash64("key", "size", F.lit(level)), F.col("groups"))).groupBy(
        "source", "group"
    ).agg(F.reverse(F.array_sort(F.collect_list(F.struct("size", "key", "mass", "document")))).alias("m"))
    state = F.aggregate(
        F.slice("m", 2, F.greatest(F.size("m") - 1, F.lit(0))),
        F.struct(F.element_at("m", 1).alias("open"), F.slice("m", 1, 0).alias("done")),
        _settle,
        lambda s: F.concat(s["done"], F.array(s["open"])),
    )
    return members.select("source", F.inline(state))


def _exchanged(pool: DataFrame) -> DataFrame:
    """owner and key of documents of `pool(owner, left, key, size)` with `left` words in all, or just under.

    Documents are dealt by hash into cells of about 512 at most. A running sum over the cells of an owner
    tells how many words each may still use; inside a cell, every document that still fits is
    chosen. This repeats until no other document fits.
    """
    pool = materialize(pool.filter("size <= left"))
    chosen, turn = pool.select("owner", "key").limit(0), 0
    while most := pool.groupBy("owner").count().agg(F.max("count")).first()[0]:
        dealt = pool.withColumn("cell", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(-(-most // CELL))))
        words = dealt.groupBy("owner", "cell").agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("owner").orderBy("cell")) - F.col("words")
        fitting = F.aggregate(
            F.array_sort("members"),
            F.struct(F.col("left").alias("left"), F.slice("members", 1, 0).alias("chosen")),
            lambda s, d: F.when(
                d["size"] <= s["left"],
                F.struct((s["left"] - d["size"]).alias("left"), F.concat(s["chosen"], F.array(d)).alias("chosen")),
            ).otherwise(s),
            lambda s: s["chosen"],
        )
        now = materialize(
            dealt.join(words.select("owner", "cell", before.alias("before")), ["owner", "cell"])
            .withColumn("left", F.col("left") - F.col("before")).filter("left > 0")
            .groupBy("owner", "cell", "left").agg(F.collect_list(F.struct("key", "size")).alias("members"))
            .select("owner", F.inline(fitting))
        )
        used = now.groupBy("owner").agg(F.sum("size").alias("used"))
        pool = materialize(
            pool.join(now, ["owner", "key"], "left_anti").join(used, "owner")
            .withColumn("left", F.col("left") - F.col("used")).drop("used").filter("size <= left")
        )
        chosen, turn = chosen.unionByName(now.select("owner", "key")), turn + 1
    return chosen


def _close(settled: DataFrame, last: DataFrame) -> DataFrame:
    """All documents with `taken`, after the last open one of each source is taken or left.

    Taking it is as likely as its mass asks for, unless the other documents can make up for only
    one of the two; then the source comes closer to its target that way.
    """
    owner = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # never null
    settled = settled.withColumn("owner", owner).withColumn("taken", (F.col("size") > 0) & (F.col("mass") > F.col("size") - 1e-6))
    others = settled.groupBy("owner").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("used"),
        F.sum(F.when(F.col("taken"), 0).otherwise(F.col("size"))).alias("free"),
    )
    spare = F.col("size") - F.col("mass")
    over = F.greatest(F.lit(0.0), spare - F.coalesce("used", F.lit(0)))
    under = F.greatest(F.lit(0.0), F.col("mass") - F.coalesce("free", F.lit(0)))
    drawn = _uniform(F.col("key"), F.lit("last")) * F.col("size") < F.col("mass")
    last = materialize(
        last.withColumn("owner", owner).join(others, "owner", "left")
        .withColumn("taken", F.when(over == under, drawn).otherwise(over < under)).drop("used", "free")
    )
    left = F.round(F.when(F.col("taken"), spare).otherwise(F.col("mass"))).cast("bigint")
    owed = last.select("owner", F.col("taken").alias("_taken"), left.alias("left"))
    pool = settled.join(owed, "owner").filter("size > 0 and taken = _taken").select("owner", "left", "key", "size")
    changed = _exchanged(pool).withColumn("_changed", F.lit(True))
    return (
        settled.join(changed, ["owner", "key"], "left")
        .withColumn("taken", F.col("taken") != F.coalesce("_changed", F.lit(False))).drop("_changed")
        .unionByName(last)
    )


def rounded_copies(sized: DataFrame) -> DataFrame:
    """How often the mix takes each document of `sized(doc_id, source, size)`.

    Returns one row for each distinct (doc_id, source, size): source_size, target, n_rows (how
    many rows are alike), copies (of each of them) and extra_rows (how many are taken once more).
    """
    targets = source_targets(sized)
    alike = sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("n_rows"))
    shared = F.least(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)), F.lit(3.0))
    documents = (
        alike.join(targets, alike["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("copies", F.floor(shared + 1e-9))
        .withColumn("rest", F.greatest(F.lit(0.0), (shared - F.col("copies")) * F.col("n_rows")))
        .withColumn("extra_rows", F.floor(F.col("rest") + 1e-9))
        .select(
            "source", "size",
            F.xxhash64("doc_id", "size").alias("key"),
            (F.greatest(F.lit(0.0), F.col("rest") - F.col("extra_rows")) * F.col("size")).alias("mass"),
            F.struct("doc_id", "source_size", "target", "n_rows", "copies", "extra_rows").alias("document"),
        )
    )
    level, settled, items = 0, [], materialize(documents)
    whole = (F.col("mass") < 1e-6) | (F.col("mass") > F.col("size") - 1e-6)
    while True:
        settled.append(items.filter(whole))
        items = items.filter(~whole)
        most = items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            break
        items = materialize(_round_level(items, level))
        level += 1
    whole_ones = settled[0]
    for part in settled[1:]:
        whole_ones = whole_ones.unionByName(part)
    return _close(whole_ones, items).select(
        "document.doc_id", "source", "size", "document.source_size", "document.target", "document.n_rows",
        "document.copies", (F.col("document.extra_rows") + F.col("taken").cast("bigint")).alias("extra_rows"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of `docs(doc_id, source, text, ...)` as often as it is taken.

    Columns stay as they are. A document without words is taken as often as others of its source,
    rounded down.
    """
    size, key = text_size(), F.xxhash64("_id", "_source", "_size")
    named = docs.select(
        F.struct(*docs.columns).alias("_row"), F.col("doc_id").cast("bigint").alias("_id"),
        F.col("source").cast("string").alias("_source"), size.alias("_size"),
    )
    plan = rounded_copies(named.select(F.col("_id").alias("doc_id"), F.col("_source").alias("source"), F.col("_size").alias("size")))
    plan = plan.select(
        F.xxhash64("doc_id", "source", "size").alias("_key"), F.col("copies").alias("_copies"), F.col("extra_rows").alias("_extra")
    )
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_id"))
    taken = F.col("_copies") + (nth <= F.col("_extra")).cast("bigint")
    return (
        named.withColumn("_key", key).join(plan, "_key").withColumn("_taken", taken).filter("_taken > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_taken")))).select("_row.*")
    )


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its size, its source's size and target, and the words the mix takes of it."""
    sized = materialize(
        read_table(spark, root, "documents").select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
            text_size().alias("size"),
        )
    )
    rows = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_rows")))
    return (
        rounded_copies(sized).withColumn("nth", rows)
        .withColumn("taken", F.col("size") * (F.col("copies") + (F.col("nth") <= F.col("extra_rows")).cast("bigint")))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
