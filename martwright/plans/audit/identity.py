"""Customer entity resolution: near-duplicate names, IDs that share emails, and record linkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    regexp_replace,
)

from martwright.frames import LINE_NO_COL, unpivot_entries, union_all
from martwright.functions.places import standard_province
from martwright.functions.text import (
    collapse_spaces,
    lower_text,
    map_labels,
    title_case,
    to_lower,
    trim_text,
)
from martwright.operators.components import (
    connected_components,
    replace_with_component,
    star_edges,
)
from martwright.operators.linkage import (
    BlockingResult,
    MatchRule,
    block_records,
    learn_rules,
    link_records,
)
from martwright.operators.lookups import lookup
from martwright.operators.numbering import add_row_number
from martwright.operators.similarity import find_one_edit_pairs
from martwright.plans.audit.cleaning import GENDERS
from martwright.scratch import materialize

# Candidate rules for matching two records to the same person. Which ones are accepted is learned from the data.
MATCH_RULES = {
    "name and email": MatchRule(["short_name", "email"], spread="names_per_email"),
    "email, province and gender": MatchRule(
        ["email", "province", "gender"], spread="names_per_email"
    ),
    "email": MatchRule(["email"], spread="names_per_email"),
    "full name and province": MatchRule(
        ["usual_name", "province"], spread="emails_per_name"
    ),
    "full name": MatchRule(["usual_name"], spread="emails_per_name"),
    "short name, province and gender": MatchRule(
        ["short_name", "province", "gender"], spread="emails_per_name"
    ),
    "short name": MatchRule(["short_name"], spread="emails_per_name"),
}

# Duplicate accounts make a rule look less reliable than it is, so lower this for sources where they are common.
MIN_RELIABILITY = 0.97


def find_near_duplicate_names(raw_df: DataFrame) -> DataFrame:
    """Return all customer name pairs at edit distance 1, ignoring case and spacing, with their row counts."""
    name_counts_df = raw_df.groupBy(_normalized_name().alias("name")).agg(
        count("*").alias("rows")
    )
    return find_one_edit_pairs(name_counts_df.filter("name IS NOT NULL"), "name")


def cluster_ids_by_email(raw_df: DataFrame) -> DataFrame:
    """Assign each customer ID to a cluster of IDs linked by shared emails, directly or transitively."""
    id_emails_df = raw_df.select(
        trim_text("customer_id").alias("customer_id"),
        lower_text("customer_email").alias("email"),
    )
    id_emails_df = materialize(
        id_emails_df.filter("customer_id IS NOT NULL").distinct()
    )
    components = connected_components(
        star_edges(id_emails_df.filter("email IS NOT NULL"), ["email"], "customer_id")
    )

    labeled_df = replace_with_component(
        id_emails_df.withColumn("_cluster", col("customer_id")), "_cluster", components
    )
    clusters_df = labeled_df.groupBy("_cluster").agg(
        F.min("customer_id").alias("cluster_id"),
        count_distinct("customer_id").alias("cluster_size"),
        count_distinct("email").alias("email_count"),
    )
    return lookup(
        labeled_df.select("customer_id", "_cluster").distinct(),
        clusters_df,
        ["_cluster"],
    ).drop("_cluster")


def build_customer_records(raw_df: DataFrame) -> DataFrame:
    """Return the distinct normalized customer records, with the fields that ``MATCH_RULES`` compare."""
    records_df = materialize(
        raw_df.groupBy(
            trim_text("customer_id").alias("customer_id"),
            _normalized_name().alias("name"),
            lower_text("customer_email").alias("email"),
            standard_province("province").alias("province"),
            map_labels("gender", GENDERS).alias("gender"),
        ).agg(F.min(LINE_NO_COL).alias(LINE_NO_COL), count("*").alias("row_count"))
    )
    canonical_df = lookup(
        records_df, _find_canonical_spellings(records_df), ["name"]
    ).withColumn("usual_name", coalesce("usual_name", "name"))
    canonical_df = materialize(
        canonical_df.withColumn(
            "short_name", regexp_replace("usual_name", "^(.)[^ ]* ", "$1 ")
        )
    )
    emails_per_name_df = canonical_df.groupBy("short_name").agg(
        count_distinct("email").alias("emails_per_name")
    )
    names_per_email_df = canonical_df.groupBy("email").agg(
        count_distinct("short_name").alias("names_per_email")
    )
    return materialize(
        lookup(
            lookup(canonical_df, emails_per_name_df, ["short_name"]),
            names_per_email_df,
            ["email"],
        )
    )


def build_match_blocks(records_df: DataFrame) -> BlockingResult:
    """Assign each customer record to its blocks for record linkage."""
    return block_records(
        records_df,
        MATCH_RULES,
        record=LINE_NO_COL,
        owner="customer_id",
        stable=["gender", "province"],
    )


def learn_match_rules(
    blocking: BlockingResult, min_reliability: float = MIN_RELIABILITY
) -> DataFrame:
    """Estimate how reliably each match rule identifies one person, using the customer IDs as labels."""
    return learn_rules(blocking, min_reliability)


def match_customers(
    records_df: DataFrame, rules_df: DataFrame | None = None
) -> DataFrame:
    """Assign each customer record to a dimension member.

    Records belong to the same person if they share an ID or an accepted rule links them, which matches records
    without an ID and merges duplicate accounts. If ``rules_df`` is omitted, the rules are learned from these
    records. Each member takes the most frequent name and email across its transactions, and member keys are
    assigned in order of first appearance.
    """
    blocking = build_match_blocks(records_df)
    rules_df = learn_match_rules(blocking) if rules_df is None else rules_df
    same_id_edges_df = star_edges(
        records_df.filter("customer_id IS NOT NULL").select("customer_id", LINE_NO_COL),
        ["customer_id"],
        LINE_NO_COL,
    )
    components = connected_components(
        union_all([link_records(blocking, rules_df), same_id_edges_df])
    )

    columns = [
        LINE_NO_COL,
        "customer_id",
        "name",
        "email",
        "province",
        "gender",
        "row_count",
    ]
    linked_df = materialize(
        replace_with_component(
            records_df.select(*columns, col(LINE_NO_COL).alias("_person")),
            "_person",
            components,
        )
    )
    return lookup(linked_df, _build_dimension_members(linked_df), ["_person"]).drop(
        "_person"
    )


def _normalized_name() -> Column:
    return to_lower(collapse_spaces("customer_name"))


def _find_canonical_spellings(records_df: DataFrame) -> DataFrame:
    """Map each name that has a more frequent variant at edit distance 1 to the most frequent such variant."""
    name_counts_df = (
        records_df.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.sum("row_count").alias("rows"))
    )
    variants_df = find_one_edit_pairs(name_counts_df, "name").selectExpr(
        "if(rows_a >= rows_b, name_b, name_a) AS name",
        "if(rows_a >= rows_b, name_a, name_b) AS usual_name",
        "greatest(rows_a, rows_b) AS rows",
    )
    return variants_df.groupBy("name").agg(
        expr("min_by(usual_name, struct(-rows, usual_name))").alias("usual_name")
    )


def _build_dimension_members(linked_df: DataFrame) -> DataFrame:
    fields = {name: {"value": col(name)} for name in ("customer_id", "name", "email")}
    value_counts_df = (
        unpivot_entries(
            linked_df, ["_person", LINE_NO_COL, "row_count"], "field", fields
        )
        .groupBy("_person", "field", "value")
        .agg(
            F.min(LINE_NO_COL).alias(LINE_NO_COL),
            F.sum("row_count").alias("rows"),
            count("*").alias("records"),
        )
    )

    def most_frequent_value(field: str) -> Column:
        return expr(
            f"min_by(value, struct(-rows, value)) FILTER (WHERE field = '{field}' AND value IS NOT NULL)"
        )

    members_df = value_counts_df.groupBy("_person").agg(
        F.min(LINE_NO_COL).alias(LINE_NO_COL),
        most_frequent_value("customer_id").alias("member_id"),
        title_case(most_frequent_value("name")).alias("member_name"),
        most_frequent_value("email").alias("member_email"),
        expr("sum(records) FILTER (WHERE field = 'name')").alias("member_records"),
    )
    return add_row_number(members_df, [LINE_NO_COL], "member_key").drop(LINE_NO_COL)
