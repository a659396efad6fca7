"""Record linkage with learned blocking rules and no pairwise comparison.

A rule groups records that match on a set of fields into a block. Labelled records (those with a known owner) are
used to estimate how often each block type belongs to a single person. Blocks of reliable types are then merged in
full, regardless of size, at the cost of one edge per record and rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log2,
    md5,
    to_json,
    unhex,
    when,
)

from martwright.frames import unpivot_entries
from martwright.operators.lookups import lookup, with_match
from martwright.scratch import materialize

# Features that define a block's type. None of them requires owner labels.
_BLOCK_KIND_COLUMNS = ["rule", "ambiguity", "conflicting"]


@dataclass(frozen=True)
class MatchRule:
    """A blocking rule that matches records whose ``fields`` are all equal and non-null.

    ``spread`` names a count column that grows with how widely the matched value is shared, such as the number of
    emails per name. Its log2, rounded up, is the block's ``ambiguity``: a rare name is stronger evidence than a
    common one.
    """

    fields: Sequence[str]
    spread: str


@dataclass(frozen=True)
class BlockingResult:
    """Each record's block under each rule, and summary statistics for blocks with multiple records."""

    memberships: DataFrame
    blocks: DataFrame


def block_records(
    records: DataFrame,
    rules: Mapping[str, MatchRule],
    record: str,
    owner: str,
    stable: Sequence[str],
) -> BlockingResult:
    """Assign records to blocks. A block is ``conflicting`` if its records differ in a field ``stable`` per person."""

    def build_block_columns(rule: MatchRule) -> dict[str, Column]:
        is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in rule.fields))
        return {
            "block": when(is_complete, unhex(md5(to_json(array(*rule.fields))))),
            "ambiguity": ceil(log2(greatest(rule.spread, lit(1)))).cast("int"),
        }

    entries = {name: build_block_columns(rule) for name, rule in rules.items()}
    memberships = unpivot_entries(
        records, [record, owner, *stable], "rule", entries
    ).filter("block IS NOT NULL")
    conflict_conditions = [
        f"min({name}) IS DISTINCT FROM max({name})" for name in stable
    ]
    blocks = memberships.groupBy("rule", "ambiguity", "block").agg(
        expr(" OR ".join(["false", *conflict_conditions])).alias("conflicting"),
        count("*").alias("records"),
        F.min(record).alias("first_record"),
        count(owner).alias("known_records"),
        (F.min(owner) == F.max(owner)).alias("has_one_owner"),
    )
    multi_record_blocks = materialize(blocks.filter("records > 1"))
    return BlockingResult(
        memberships.select("rule", "block", col(record).alias("record")),
        multi_record_blocks,
    )


def learn_rules(blocking: BlockingResult, min_reliability: float) -> DataFrame:
    """Count the single-owner blocks of each block type and flag the reliable types as ``accepted``.

    Only blocks with at least two labelled records are counted. ``reliability`` uses Laplace smoothing, so a type is
    not accepted on the basis of only a few blocks.
    """
    return (
        blocking.blocks.filter("known_records > 1")
        .groupBy(*_BLOCK_KIND_COLUMNS)
        .agg(count("*").alias("blocks"), count_if("has_one_owner").alias("pure_blocks"))
        .withColumn("reliability", expr("(pure_blocks + 1) / (blocks + 2)"))
        .withColumn("accepted", col("reliability") >= min_reliability)
    )


def link_records(blocking: BlockingResult, learned_rules: DataFrame) -> DataFrame:
    """Return an edge from each record in a block of an accepted type to that block's first record."""
    accepted_blocks = with_match(
        blocking.blocks,
        learned_rules.filter("accepted").select(*_BLOCK_KIND_COLUMNS),
        _BLOCK_KIND_COLUMNS,
    )
    joined = lookup(
        blocking.memberships,
        accepted_blocks.select("rule", "block", "first_record"),
        ["rule", "block"],
    )
    return joined.selectExpr("record AS left", "first_record AS right").filter(
        "left != right"
    )
