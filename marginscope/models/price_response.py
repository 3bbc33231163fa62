"""Regressions on prices: how quantity responds to them, and who is really given the discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regr_sxx,
    regr_sxy,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide
from marginscope.functions.scopes import (
    has_suggested_price,
    has_unit_price,
    all_not_null,
)
from marginscope.operators.linear import conjugate_gradients
from marginscope.sources.scratch import stage, stage_with_metrics

_LEAST_PRICE_VARIATION = 1e-9
_PARTNERS_PER_LIST = 1024


def price_elasticity(fact: DataFrame) -> DataFrame:
    """Per item group, the slope of log quantity on log unit price with an intercept for each product.

    Lines priced below half or above twice the suggestion are taken for entry errors. Each product contributes its
    variance and covariance, so no line has to be joined back to its product's means.
    """
    plausible = expr(
        "sales_amt * 2 >= suggested_amt AND sales_amt <= suggested_amt * 2"
    )
    lines = fact.filter(
        has_unit_price() & all_not_null("master2") & plausible
    ).withColumns(
        {"x": log(safe_divide("sales_amt", "sales_qty")), "y": log("sales_qty")}
    )
    products = lines.groupBy("master2", "item_sn2", "item_name").agg(
        measures.row_count(),
        regr_sxx("y", "x").alias("xx"),
        regr_sxy("y", "x").alias("xy"),
    )
    slope = when(F.sum("xx") >= _LEAST_PRICE_VARIATION, F.sum("xy") / F.sum("xx"))
    return products.groupBy("master2").agg(
        *measures.sum_columns("row_count"),
        measures.row_count("products"),
        slope.alias("elasticity"),
    )


def discount_effects(
    fact: DataFrame, penalty: float = 10.0, tolerance: float = 0.001
) -> DataFrame:
    """Split the log of price over suggested price into an ACCOUNT and a PRODUCT effect, by ridge regression.

    An effect of -0.05 means about 5 percent more discount than usual. Given the product effects, each account's has a
    closed form, so only the products are solved for, with two joins on the account and product pairs per pass. For
    these, the names are numbered and the pairs packed into lists once, so that a pass moves a few bytes for each.
    The equations are diagonally dominant by ``penalty``, so no effect is further from the exact solution than the
    largest residual over ``penalty``. The passes go on until that is within ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    pairs, overall = stage_with_metrics(
        fact.filter(has_suggested_price() & all_not_null("parentname", "item_sn2"))
        .groupBy(col("parentname").alias("account"), col("item_sn2").alias("item"))
        .agg(
            measures.row_count("lines"),
            F.sum(log(safe_divide("sales_amt", "suggested_amt"))).alias("y"),
        ),
        "discount-pairs",
        mean=or_zero(safe_divide(F.sum("y"), F.sum("lines"))),
    )
    pairs = pairs.withColumn("y", col("y") - col("lines") * overall["mean"])
    accounts = _index_side(pairs, "account")
    items = _index_side(pairs, "item")
    for side, numbered in (("account", accounts), ("item", items)):
        numbers = numbered.selectExpr(
            f"name AS {side}", f"key AS {side}_key", f"lists AS {side}_lists"
        )
        pairs = pairs.join(numbers, side).drop(side, "y")
    pairs = stage(pairs, "discount-links")
    buyers = _build_adjacency_lists(pairs, "item", "account")
    purchases = _build_adjacency_lists(pairs, "account", "item")
    best_effect = (col("y") / (col("lines") + penalty)).alias("value")

    def explained_by(account_totals: DataFrame) -> DataFrame:
        """How much of each item's ``y`` the best effects for the accounts' ``y`` take up."""
        return _propagate_values(
            account_totals.select("key", best_effect), purchases
        ).withColumnRenamed("y", "explained")

    def multiply(vector: DataFrame) -> DataFrame:
        both = vector.join(
            explained_by(
                _propagate_values(vector, buyers).join(
                    accounts.select("key", "lines"), "key"
                )
            ),
            "key",
        )
        product = (col("lines") + penalty) * col("value") - col("explained")
        return both.join(items.select("key", "lines"), "key").select(
            "key", product.alias("product")
        )

    equations = items.join(explained_by(accounts), "key").select(
        "key",
        expr("y - explained AS target"),
        (col("lines") + penalty).alias("diagonal"),
    )
    solved = conjugate_gradients(
        stage(equations, "discount-equations"),
        multiply,
        max_residual=tolerance * penalty,
    )

    caused = _propagate_values(solved.toDF("key", "value"), buyers).withColumnRenamed(
        "y", "explained"
    )
    rest = accounts.join(caused, "key").withColumn("y", expr("y - explained"))
    products = items.join(solved, "key").select(
        lit("PRODUCT"), "name", "lines", "solution"
    )
    effects = rest.select(lit("ACCOUNT"), "name", "lines", best_effect).union(products)
    return effects.toDF("kind", "name", "row_count", "effect")


def _index_side(pairs: DataFrame, side: str) -> DataFrame:
    """Each ``name`` on one side of the pairs with a ``key``, its totals, and how many ``lists`` its partners fill."""
    lists = ceil(count("*") / _PARTNERS_PER_LIST).alias("lists")
    totals = pairs.groupBy(col(side).alias("name")).agg(
        *measures.sum_columns("lines", "y"), lists
    )
    return stage(
        totals.withColumn("key", monotonically_increasing_id()), f"discount-{side}s"
    )


def _build_adjacency_lists(pairs: DataFrame, side: str, other: str) -> DataFrame:
    """The ``partners`` of each ``key`` on one side and the lines shared with them, in several rows if they are many."""
    partner = struct(col(f"{other}_key").alias("key"), "lines")
    lists = pairs.groupBy(
        col(f"{side}_key").alias("key"), pmod(xxhash64(f"{other}_key"), f"{side}_lists")
    )
    lists = lists.agg(sort_array(collect_list(partner)).alias("partners")).select(
        "key", "partners"
    )
    return stage(lists, f"discount-{side}-partners")


def _propagate_values(values: DataFrame, lists: DataFrame) -> DataFrame:
    """For each partner's ``key``, the sum ``y`` over its lines of the ``value`` of the line's other side."""
    # Stored lists look far smaller than they are, so the values must be the side that is held in memory.
    met = lists.join(values.hint("shuffle_hash"), "key").select(
        inline("partners"), "value"
    )
    return met.groupBy("key").agg(F.sum(expr("lines * value")).alias("y"))
