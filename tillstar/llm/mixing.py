"""Mix sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

Each source's documents are shuffled by a seed into one stream of words, which is cut into equal *blocks*.
The blocks of the mix are seats. They go to the sources by highest quotient ``votes / (2 * seats held + 1)``,
and consecutive seats form a shard. The method never takes a seat back as the house grows, so every shard
has whole quotas and every run of first shards mirrors the mix. A source fills its seats from a seeded block
on, and goes round its stream again when it has more seats than blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import (
    chunk_copies,
    expand_copies,
    fetch_documents,
    select_with_identifiers,
    word_count,
)
from tillstar.llm.steps import store
from tillstar.operators.joins import Lookup, join_null_safe, look_up
from tillstar.operators.ordering import number_rows, running_totals

# Blocks shrink until an unrestricted source gets this many, so that rounding costs it about 1% at most.
_MIN_BLOCKS = 200


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    sources = number_rows(
        store(docs.select(_source_column()).distinct()),
        "place",
        [F.asc_nulls_last("source")],
    )
    return sources.select(
        "source", F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_epochs: int = 3,
    block_words: int = 2048,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Say what a mix of ``share`` times the corpus's words takes from each row of ``docs``, by its ``source``.

    ``weights`` has one ``weight`` per ``source``. A target stops at ``most_epochs`` times its source's size,
    and the excess goes to the other sources by weight.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted), ``source``,
    ``digest``, ``pieces`` (``shard``, ``seat``, ``first_word`` and ``words`` of each part that is taken) and
    ``copies`` (how often its middle word is taken, for readers that want whole documents).

    A null source is a source like any other. Nothing is taken from a source without a positive weight, or from
    a null or empty text. Repeated rows are documents of their own, and ids may be null. Equal quotients go to
    the source that sorts first. The result depends on the seed, and not on the order or partitions of the rows.
    """
    sized = store(
        select_with_identifiers(docs, _source_column(), word_count().alias("size"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        sizes, weights.select(_source_column(), "weight"), ["source"], "left"
    )
    sources = store(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )

    limit = F.col("source_size") * most_epochs
    level, least_weight = _solve_words_per_weight(sources, limit, share)
    block_words = max(1, min(block_words, int(level * least_weight / _MIN_BLOCKS)))
    sources = sources.withColumns(
        {
            "target": F.least(limit, F.col("weight") * level),
            "blocks": F.ceil(F.col("source_size") / block_words),
        }
    )
    parties = sources.filter("target > 0").selectExpr(
        "source",
        "target / source_size * blocks AS votes",
        f"blocks * {most_epochs} AS most_seats",
    )
    sources = store(
        join_null_safe(sources, apportion(parties, shards), ["source"], "left")
    )

    order = [F.xxhash64(F.lit(seed), "doc_id", "digest"), "doc_id", "digest", "row"]
    streams = running_totals(sized, ["source"], order, stream_end=F.col("size"))
    placed = look_up(
        store(streams), Lookup(sources, ["source"], nulls_match=True), spread_by="row"
    )
    return placed.withColumn(
        "pieces", _selected_document_spans(block_words, most_epochs, seed)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "aggregate(pieces, 0L, (total, piece) -> total + piece.words) AS taken",
        "source",
        "digest",
        "pieces",
        "size(filter(pieces, piece -> size div 2 - piece.first_word BETWEEN 0 AND piece.words - 1)) AS copies",
    )


def _solve_words_per_weight(
    sources: DataFrame, limit: Column, share: float
) -> tuple[float, float]:
    """The target per unit of weight of the sources below their limit, and the least weight that counts.

    Sources reach their limits in the order of limit per weight. Stopping one more of them raises the level for
    the rest exactly as long as that one is really over its limit, so the level sought is the highest of all.
    """
    counts = F.expr("weight > 0 AND source_size > 0")
    weight = F.when(counts, F.col("weight"))
    words, all_weight, least_weight = sources.agg(
        F.sum("source_size"), F.sum(weight), F.min(weight)
    ).first()
    if all_weight is None:
        return 0.0, 0.0
    ordered = running_totals(
        sources.filter(counts),
        [],
        [limit / weight, "source"],
        limits=limit,
        weights=weight,
    )
    level = (words * share - (F.col("limits") - limit)) / (
        all_weight - (F.col("weights") - weight)
    )
    return ordered.agg(F.max(level)).first()[0], least_weight


def apportion(parties: DataFrame, shards: int) -> DataFrame:
    """Share out one seat per vote: for each ``source``, the ``seats`` that it holds after each of the shards.

    ``parties`` has ``source``, positive ``votes`` and ``most_seats``. With ``n`` parties, a party's seats lie
    between its exact shares of a house ``n / 2`` smaller and ``n / 2`` larger. Only the quotients in that
    range are ranked, so the work does not grow with the house.
    """
    count, votes = parties.agg(
        F.count("*"), F.coalesce(F.sum("votes"), F.lit(1.0))
    ).first()
    houses = [round(round(votes, 6) * (shard + 1) / shards) for shard in range(shards)]
    vote_share = F.col("votes") / votes
    certain = F.greatest(F.floor(vote_share * (F.col("house") - count / 2)), F.lit(0))
    possible = F.least(F.ceil(vote_share * (F.col("house") + count / 2)), "most_seats")
    contested = F.col("seat") > certain
    bids = (
        parties.select("*", F.posexplode(F.lit(houses)).alias("shard", "house"))
        .withColumn("seat", F.explode(F.sequence(certain, possible)))
        .withColumn("claimed", F.when(contested, 1).otherwise(certain))
        .withColumn("quotient", F.when(contested, F.expr("votes / (2 * seat - 1)")))
    )
    order = [F.desc_nulls_first("quotient"), F.asc_nulls_last("source")]
    return (
        running_totals(bids, ["shard"], order, filled=F.col("claimed"))
        .groupBy("source", "shard")
        .agg(F.expr("sum(if(filled <= house, claimed, 0)) AS held"))
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "held")))["held"].alias(
                "seats"
            )
        )
    )


def _selected_document_spans(block_words: int, most_epochs: int, seed: int) -> Column:
    """The parts of a document that lie in selected blocks, once for each time that the block is selected."""
    end = F.col("stream_end")
    start = F.col("stream_end") - F.col("size")
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source"), F.col("blocks"))

    def piece(block: Column, epoch: int) -> Column:
        seat = epoch * F.col("blocks") + F.pmod(block - first_block, F.col("blocks"))
        first = F.greatest(start, block * block_words)
        last = F.least(end, (block + 1) * block_words)
        shard = F.size(F.filter("seats", lambda held: held <= seat))
        fields = {
            "shard": shard,
            "seat": seat,
            "first_word": first - start,
            "words": last - first,
        }
        selected = seat < F.element_at("seats", -1)
        return F.when(
            selected, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    touched = F.expr(
        f"sequence((stream_end - size) div {block_words}, (stream_end - 1) div {block_words})"
    )
    pieces = F.transform(
        touched,
        lambda block: F.array(*(piece(block, epoch) for epoch in range(most_epochs))),
    )
    return F.when(F.col("size") > 0, F.array_compact(F.flatten(pieces))).otherwise(
        F.array()
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs``, whole and with all their columns, each as many times as the plan has ``copies``."""
    wanted = plan.groupBy("doc_id", "digest", "source").agg(
        F.sum("copies").alias("copies")
    )
    return expand_copies(
        fetch_documents(docs, chunk_copies(wanted), ["source"])
    ).select("document.*")
