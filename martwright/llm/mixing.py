"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, traversed once per epoch. A document's virtual finish time is the
cumulative word count of its queue, including the document itself, divided by the source's weight. Sorting all queues
by finish time keeps the sources proportional to their weights at every point, so the mix is a prefix of that order.
When a source exhausts its epochs, its share is redistributed to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, explode, lit, sequence

from martwright.frames import create_literal_df
from martwright.llm.corpus import (
    DOC_ID_COL,
    ROW_KEY_COL,
    TEXT_COL,
    join_decisions_to_docs,
    row_key,
    seeded_shuffle_key,
    spread,
)
from martwright.llm.words import extract_words
from martwright.operators.numbering import running_total
from martwright.scratch import materialize

# Weights are assigned per source, so sources are collected to the driver. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]

_SOURCE_COLUMNS = {
    "name": "string",
    "source_size": "bigint",
    "before": "bigint",
    "weight": "double",
    "target": "double",
}


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix. Its planning tables store only keys and sizes, not text.

    ``schedule`` has one row per occurrence of a document in the mix: ``row_key``, ``source``, ``size``, ``epoch``,
    ``finish`` time, and its starting ``offset`` in words.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def documents(self, *schedule_columns: str) -> DataFrame:
        """Return the mixed documents, one row per scheduled occurrence, with ``schedule_columns`` added."""
        return join_decisions_to_docs(
            self.docs, self.schedule.select(ROW_KEY_COL, *schedule_columns)
        )

    def accounts(self) -> DataFrame:
        """Summarize each distinct document: ``doc_id``, ``size``, words ``taken``, and per-source size and target."""
        available = self.sizes.withColumn("taken", lit(0))
        scheduled = self.schedule.select(
            *self.sizes.columns, col("size").alias("taken")
        )
        totals = (
            available.unionByName(scheduled)
            .groupBy(*self.sizes.columns)
            .agg(F.sum("taken").alias("taken"))
        )
        return _join_sources(totals, self.sources).select(
            col(ROW_KEY_COL)[DOC_ID_COL].alias(DOC_ID_COL),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents totalling at most ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, or a function that builds one from the source names, given
    in code point order with null last. Null is treated as a regular source, and sources without a positive weight are
    excluded. Documents with no words, including null or empty ones, are never selected. Duplicate rows are queued
    separately. Ties in finish time are broken by source.
    """
    size = F.size(extract_words(TEXT_COL)).cast("bigint").alias("size")
    sizes = materialize(
        spread(docs).select(row_key(docs).alias(ROW_KEY_COL), "source", size)
    )
    source_sizes = _collect_source_sizes(sizes)
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    budget = budget_share * sum(source_sizes.values())
    targets = allocate_budget(
        {name: total * max_epochs for name, total in source_sizes.items()},
        source_weights,
        budget,
    )
    source_offsets = accumulate(source_sizes.values(), initial=0)
    source_rows = zip(
        source_sizes,
        source_sizes.values(),
        source_offsets,
        map(source_weights.get, source_sizes),
        targets.values(),
    )
    sources = create_literal_df(docs.sparkSession, _SOURCE_COLUMNS, source_rows)

    shuffled = sizes.filter("size > 0").withColumn("draw", seeded_shuffle_key(seed))
    queued, _ = running_total(
        shuffled, [asc_nulls_last("source"), "draw", ROW_KEY_COL], "size", "earlier"
    )
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    with_epochs = (
        _join_sources(queued, sources).filter("weight > 0").withColumn("epoch", epochs)
    )
    finish_time_expr = (
        "(epoch * source_size + earlier - before + size) / weight AS finish"
    )
    entries = with_epochs.selectExpr(
        ROW_KEY_COL, "source", "size", "epoch", finish_time_expr
    )

    schedule, _ = running_total(entries, ["finish", "source"], "size", "offset")
    return MixPlan(
        docs, sizes, sources, schedule.filter(col("offset") + col("size") <= budget)
    )


def allocate_budget(
    capacities: Mapping[str | None, int], weights: Weights, budget: float
) -> dict[str | None, float]:
    """Allocate the budget by weight, redistributing any excess over a source's capacity to the others by weight."""
    targets = dict.fromkeys(capacities, 0.0)
    active_sources = [name for name in capacities if weights.get(name, 0) > 0]
    remaining_weight = sum(weights[name] for name in active_sources)
    for name in sorted(
        active_sources, key=lambda source: capacities[source] / weights[source]
    ):
        targets[name] = float(
            min(capacities[name], budget * weights[name] / remaining_weight)
        )
        budget -= targets[name]
        remaining_weight -= weights[name]
    return targets


def _collect_source_sizes(sizes: DataFrame) -> dict[str | None, int]:
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(totals)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(broadcast(sources), col("source").eqNullSafe(col("name"))).drop(
        "name"
    )
