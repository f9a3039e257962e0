"""Mix sources to target weights: a token budget flows down a tree of domains, languages and sources.

A node shares its budget among its children by weight. What a child can't use goes to its siblings
first, and only what none of them can use goes back up. Each leaf then takes whole epochs and, from
one more shuffled epoch, the documents of its first tokens.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import free_name
from civicflow.sources.tables import read_table

#: Leaves are planned on the driver and broadcast, so their number has a limit.
MAX_LEAVES = 100_000
#: An epoch's order is cut into so many parts; only the part with the budget's end is ranked.
PARTS = 4096


def share_budget(
    supplies: dict[tuple[str, ...], float], weights: dict[tuple[str, ...], float], budget: float
) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf, none above its supply.

    A leaf is a path from the root. ``weights`` of paths and their beginnings count against their
    siblings', 1 where not given; a weight of 0 takes only what siblings leave.
    """
    below: dict[tuple, set[tuple]] = defaultdict(set)
    room: dict[tuple, float] = defaultdict(float)
    for leaf, supply in supplies.items():
        for depth in range(len(leaf)):
            below[leaf[:depth]].add(leaf[: depth + 1])
            room[leaf[:depth]] += supply
        room[leaf] += supply
    out = {}

    def give(node: tuple, amount: float) -> None:
        if node not in below:
            out[node] = amount
            return
        got = dict.fromkeys(sorted(below[node]), 0.0)
        for floor in (0.0, -1.0):
            # Weighted children first; those of weight 0 share what is left evenly.
            open_ = {c: weights.get(c, 1.0) for c in got if weights.get(c, 1.0) > floor and got[c] < room[c]}
            open_ = {c: w or 1.0 for c, w in open_.items()}
            left = amount - sum(got.values())
            while open_ and left > 1e-9 * max(1.0, amount):
                unit = left / sum(open_.values())
                full = [c for c, w in open_.items() if got[c] + unit * w >= room[c]]
                if not full:
                    for c, w in open_.items():
                        got[c] += unit * w
                    break
                for c in full:
                    left -= room[c] - got[c]
                    got[c] = room[c]
                    del open_[c]
        for child, tokens in got.items():
            give(child, tokens)

    if supplies:
        give((), min(budget, room[()]))
    return out


def mix_sources(
    df: DataFrame,
    levels: list,
    key_cols: list[str],
    text_col: str,
    weights: dict[tuple[str, ...], float],
    share: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> tuple[DataFrame, str]:
    """Select rows so that their words follow ``weights``; returns the table and its epoch column.

    ``levels`` are the columns of the tree, from the root down; a null counts as an empty name. The
    budget is ``share`` of all words. A leaf may give each row up to ``max_epochs`` times; a repeated
    row has a larger epoch number. Rows of one leaf that agree in ``key_cols`` and text go in or stay
    out together. Rows without words go with their place in the epoch. All columns stay.
    """
    spark = df.sparkSession
    leaf, key, tokens = free_name(df, "leaf"), free_name(df, "row_key"), free_name(df, "tokens")
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels])
    keyed = df.withColumn(leaf, path).withColumn(key, F.xxhash64(*key_cols, text_col))
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = saved(keyed.select(F.col(leaf).alias("leaf"), F.col(key).alias("key"), words.alias("tokens")))

    totals = rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"over {MAX_LEAVES} leaves: choose coarser levels")
    supply = {tuple(r["leaf"]): r["tokens"] for r in totals}
    budgets = share_budget({k: v * max_epochs for k, v in supply.items()}, weights, share * sum(supply.values()))
    plan = []
    for path_, budget in budgets.items():
        whole = min(max_epochs, int(budget / supply[path_] + 1e-9)) if supply[path_] else 1
        plan.append((list(path_), whole, float(budget - whole * supply[path_]) if whole < max_epochs else 0.0))
    schema = "leaf array<string>, whole int, rest double"
    planned = F.broadcast(spark.createDataFrame(plan, schema))

    # Where the last epoch ends: sums per part of its order, then ranks within one part per leaf.
    place = F.xxhash64("key", F.lit(seed), "whole")
    part = F.shiftrightunsigned(place, 52)
    placed = rows.join(planned, "leaf").where("rest > 0").select("leaf", "rest", "tokens", place.alias("place"), part.alias("part"))
    sums = placed.groupBy("leaf", "part").agg(F.first("rest").alias("rest"), F.sum("tokens").alias("tokens"))
    before = F.expr("sum(tokens) over (partition by leaf order by part rows unbounded preceding) - tokens")
    ends = sums.withColumn("before", before).where("before <= rest and before + tokens > rest").select("leaf", "part", "before")
    ranked = (
        placed.join(F.broadcast(ends), ["leaf", "part"])
        .groupBy("leaf", "part", "place")
        .agg(F.first("rest").alias("rest"), F.first("before").alias("before"), F.sum("tokens").alias("tokens"))
        .withColumn("upto", F.expr("before + sum(tokens) over (partition by leaf order by place rows unbounded preceding)"))
        .groupBy("leaf")
        .agg(F.min("part").alias("part"), F.min(F.expr("case when upto - tokens / 2 > rest then place end")).alias("place"))
        .collect()
    )
    # The row in which the budget ends is in if more than half of it fits.
    cuts = {tuple(r["leaf"]): (r["part"] + 1, -(2**63)) if r["place"] is None else (r["part"], r["place"]) for r in ranked}
    # Without an end within the epoch, all or nothing of it is taken.
    final = [(p, w, *cuts.get(tuple(p), (PARTS if rest > 0 else -1, 0))) for p, w, rest in plan]
    names = {n: free_name(df, n) for n in ("whole", "last_part", "last_place")}
    chosen = spark.createDataFrame(final, "leaf array<string>, whole int, last_part long, last_place long").withColumnsRenamed(
        {"leaf": leaf, **names}
    )
    whole, last_part, last_place = (F.col(names[n]) for n in ("whole", "last_part", "last_place"))
    place = F.xxhash64(key, F.lit(seed), whole)
    part = F.shiftrightunsigned(place, 52)
    times = whole + F.when((part < last_part) | ((part == last_part) & (place < last_place)), 1).otherwise(0)
    epoch = free_name(df, "epoch")
    mixed = keyed.join(F.broadcast(chosen), leaf).withColumn(epoch, times).where(F.col(epoch) > 0)
    return mixed.withColumn(epoch, F.explode(F.sequence(F.lit(0), F.col(epoch) - 1))).select(*df.columns, epoch), epoch


def length_class(text_col: str):
    """A document's domain where no other is known: notes, articles or books, by their length."""
    size = F.coalesce(F.length(text_col), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 20_000, "article").otherwise("book")


#: Articles before notes and books; English as much as all other languages together.
WEIGHTS = {("article",): 3.0} | {(d, "en"): 3.0 for d in ("note", "article", "book")}


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Documents worth three fifths of all words, mixed evenly over sources, small ones up to four times."""
    documents = read_table(spark, tables_dir, "documents")
    levels = [length_class("text"), F.col("lang"), F.col("source")]
    return mix_sources(documents, levels, ["doc_id"], "text", WEIGHTS, share=0.6, max_epochs=4)[0]
