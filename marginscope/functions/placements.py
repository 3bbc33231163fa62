"""Rules for classifying tool placements by size and follow-up revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from marginscope.functions.arithmetic import or_zero, round_to_whole
from marginscope.functions.columns import ColumnOrName, as_column

# Net cost thresholds (exclusive) for large and major placements.
LARGE_COST = 500
MAJOR_COST = 2000

# An account with no placement in this lookback period counts as a new tool customer.
NEW_CUSTOMER_MONTHS = 12

# Follow-up statuses, in order of precedence.
NEW_ACCOUNT = "New Account"
NO_REVENUE_YET = "No Revenue Yet"
GROWING = "Growing"
FLAT_OR_DECLINING = "Flat / Declining"


def is_large_placement(
    tfa_gp: ColumnOrName = "tfa_gp", threshold: int = LARGE_COST
) -> Column:
    """Check whether the placement's loss strictly exceeds the threshold."""
    return as_column(tfa_gp) < -threshold


def placement_segment(thresholds: tuple[int, int] = (LARGE_COST, MAJOR_COST)) -> Column:
    """Classify a placement as MAJOR, LARGE or SMALL by ``tfa_gp``. A null cost is classified as SMALL."""
    large, major = thresholds
    segment = (
        when(is_large_placement(threshold=major), "MAJOR")
        .when(is_large_placement(threshold=large), "LARGE")
        .otherwise("SMALL")
    )
    return segment.alias("placement_segment")


def placement_cost() -> Column:
    """Return the absolute value of ``tfa_gp``, rounded to whole currency units."""
    return round_to_whole(F.abs("tfa_gp")).alias("placement_cost")


def is_new_account(prior_rows: ColumnOrName = "prior_rows") -> Column:
    """Match accounts with no core rows in the prior period. An account whose rows net to zero is not new."""
    return or_zero(prior_rows) == 0


def revenue_status() -> Column:
    """Derive the follow-up status from the ``prior_rows``, ``current_revenue`` and ``prior_revenue`` columns."""
    current_revenue = or_zero("current_revenue")
    prior_revenue = or_zero("prior_revenue")
    return (
        when(is_new_account(), NEW_ACCOUNT)
        .when(current_revenue == 0, NO_REVENUE_YET)
        .when(current_revenue > prior_revenue, GROWING)
        .otherwise(FLAT_OR_DECLINING)
        .alias("revenue_status")
    )
