"""Account entity resolution using the account hierarchy, shared payers and names, and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero
from marginscope.functions.measures import SALES, amount_or_zero
from marginscope.functions.scopes import all_not_null
from marginscope.functions.text import normalize_name, null_if_empty
from marginscope.operators.components import connected_components, link_by_shared_value
from marginscope.operators.hierarchy import resolve_roots, subtree_totals
from marginscope.operators.joins import lookup_join
from marginscope.operators.spelling import one_edit_pairs
from marginscope.sources.ledger import current_lines
from marginscope.sources.scratch import stage


def resolve_top_parents(accounts: DataFrame) -> DataFrame:
    """Resolve each account's root account, whose name is used in reports, and its depth in the hierarchy.

    ``status`` is OK, ORPHAN if the root references a missing parent, or LOOP if the parent chain contains a cycle.
    """
    roots = resolve_roots(
        accounts.selectExpr("account_id AS id", "parent_account_id AS parent")
    )
    root_details = accounts.selectExpr(
        "account_id AS root",
        "account_name AS parentname",
        "if(parent_account_id IS NULL, 'OK', 'ORPHAN') AS status",
    )
    return roots.join(root_details, "root", "left").selectExpr(
        "id AS account_id",
        "root AS top_account_id",
        "parentname",
        "depth",
        "coalesce(status, 'LOOP') AS status",
    )


def hierarchy_margin(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll up revenue and GP from the current ledger lines through every level of the account hierarchy."""
    account_totals = (
        current_lines(changes)
        .groupBy("account_id")
        .agg(measures.revenue(), measures.gross_profit())
    )
    nodes = accounts.join(account_totals, "account_id", "left").select(
        col("account_id").alias("id"),
        col("parent_account_id").alias("parent"),
        lit(1).cast("bigint").alias("accounts"),
        or_zero("revenue").alias("revenue"),
        or_zero("gp").alias("gp"),
    )
    return subtree_totals(nodes, ["accounts", "revenue", "gp"]).selectExpr(
        "id AS account_id",
        "subtree_accounts",
        "revenue AS own_revenue",
        "subtree_revenue",
        "subtree_gp",
    )


def find_duplicate_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by a parent relationship, a shared payer or a shared name.

    A group with ``top_accounts`` above 1 indicates a firm with duplicate records.
    """
    match_keys = array(null_if_empty("payer_ref"), normalize_name("account_name"))
    account_keys = (
        accounts.select(
            col("account_id").alias("id"), posexplode(match_keys).alias("kind", "text")
        )
        .filter(all_not_null("text"))
        .select("id", struct("kind", "text").alias("value"))
    )
    parent_edges = accounts.selectExpr(
        "account_id AS a", "parent_account_id AS b"
    ).join(accounts.selectExpr("account_id AS b"), "b", "left_semi")
    components = connected_components(
        link_by_shared_value(account_keys).unionByName(parent_edges)
    ).toDF("account_id", "component")
    members = accounts.join(components, "account_id", "left").select(
        "account_id",
        coalesce("component", "account_id").alias("group_id"),
        isnull("parent_account_id").alias("is_top"),
    )
    members = stage(members, "firm-members")
    groups = members.groupBy("group_id").agg(
        measures.row_count("group_size"), count_if("is_top").alias("top_accounts")
    )
    return lookup_join(members, groups, ["group_id"]).drop("is_top")


def find_similar_names(fact: DataFrame) -> DataFrame:
    """Find pairs of near-duplicate account names that are reported separately, with the revenue for each.
    Names differ only in case and whitespace (distance 0) or by one additional character edit (distance 1).
    """
    names = (
        fact.filter(all_not_null("parentname"))
        .groupBy("parentname")
        .agg(amount_or_zero(SALES).alias("revenue"))
        .select(
            normalize_name("parentname").alias("text"),
            struct("parentname", "revenue").alias("account"),
        )
    )
    names = stage(names, "account-names").filter(all_not_null("text"))
    # Force a sort-merge join: names compress so well that their size on disk underestimates the broadcast size.
    left = names.toDF("text_a", "one").hint("merge")
    right = names.toDF("text_b", "other").hint("merge")
    exact_matches = left.join(
        right, expr("text_a = text_b AND one.parentname < other.parentname")
    )
    fuzzy_matches = (
        one_edit_pairs(names.select("text").distinct())
        .join(left, "text_a")
        .join(right, "text_b")
    )
    pairs = exact_matches.unionByName(fuzzy_matches).selectExpr(
        "least(one, other) AS a",
        "greatest(one, other) AS b",
        "if(text_a = text_b, 0, 1) AS distance",
    )
    return pairs.selectExpr(
        "a.parentname AS name_a",
        "b.parentname AS name_b",
        "distance",
        "a.revenue AS revenue_a",
        "b.revenue AS revenue_b",
    )
