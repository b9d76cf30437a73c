"""Product pairs that the same customers buy within some days, more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small


def _pairs_of(visits: DataFrame, within: int) -> DataFrame:
    """customer_id, product_a and product_b of the products that each customer bought within ``within`` days.

    Visits are joined by customer and stretch of days, each with its own and the next stretch, so the visits of one
    customer are spread over as many tasks as its orders span stretches.
    """
    stretch = F.floor(F.col("day") / (within + 1))
    earlier = visits.select("customer_id", F.col("product_id").alias("p"), F.col("day").alias("from_day"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    later = visits.select("customer_id", F.col("product_id").alias("q"), "day", stretch.alias("stretch"))
    near = F.col("day").between(F.col("from_day"), F.col("from_day") + within) & (F.col("p") != F.col("q"))
    # Both sides grow with the orders, so neither may be broadcast, however small Spark takes it to be.
    return (
        earlier.join(later.hint("merge"), ["customer_id", "stretch"])
        .where(near)
        .select("customer_id", F.least("p", "q").alias("product_a"), F.greatest("p", "q").alias("product_b"))
        .distinct()
    )


def _shared_by(pairs: DataFrame, visits: DataFrame, within: int) -> DataFrame:
    """How many customers of ``visits`` share each of the given pairs; pairs that none shares are left out.

    A customer's days with a product are an array, at most as long as the calendar, so its orders are never paired.
    """
    bought = visits.groupBy("customer_id", "product_id").agg(F.collect_set("day").alias("days"))
    near = F.array_distinct(F.flatten(F.transform("days", lambda day: F.sequence(day - within, day + within))))
    one = bought.select("customer_id", F.col("product_id").alias("product_a"), "days")
    other = bought.select(F.col("customer_id").alias("other_id"), F.col("product_id").alias("product_b"), near.alias("near"))
    both = pairs.join(one, "product_a").join(other.withColumnRenamed("other_id", "customer_id"), ["customer_id", "product_b"])
    return both.where(F.arrays_overlap("days", "near")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("heavy"))


def _heaviest_buyers(weights: DataFrame, most: int) -> list[int]:
    """At most ``most`` customers, those with more than twice the visits of the heaviest of all others.

    A customer closer to the others costs little more than they do.
    """
    top = weights.orderBy(F.col("count").desc(), "customer_id").limit(most + 1).collect()
    return [r.customer_id for r in top[:most] if r["count"] > 2 * top[-1]["count"]]


def products_bought_together(view: DataFrame, within: int = 30, least_customers: int = 5) -> DataFrame:
    """Pairs of products that at least ``least_customers`` share, and more than if customers bought them independently.

    A customer shares a pair if it ordered both products at most ``within`` days apart. ``lift`` is the number of
    customers who share the pair over the number expected from how many customers each product has.

    No such pair is missed, though the heaviest buyers, fewer than ``least_customers``, never list their pairs: of
    ``least_customers`` who share a pair, all but these are among the others. So only pairs that enough of the others share
    are kept, and the heaviest buyers are then asked about these. Products with too few customers are left out first.
    """
    visits = view.select("customer_id", "product_id", F.unix_date("order_date").alias("day")).distinct().checkpoint()
    customers = visits.groupBy("product_id", "customer_id").count().groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    common = broadcast_if_small(customers.where(F.col("customers") >= least_customers).checkpoint())
    weights = visits.groupBy("customer_id").count().checkpoint()
    heaviest = _heaviest_buyers(weights, least_customers - 1)
    kept = visits.join(common, "product_id", "left_semi")
    heavy = F.col("customer_id").isin(heaviest)

    listed = _pairs_of(kept.where(~heavy), within).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("light"))
    listed = listed.where(F.col("light") >= least_customers - len(heaviest)).checkpoint()
    found = listed.join(_shared_by(listed, kept.where(heavy), within), ["product_a", "product_b"], "left")
    shared = (F.col("light") + F.coalesce("heavy", F.lit(0))).alias("shared_customers")
    sizes = [common.select(F.col("product_id").alias(f"product_{x}"), F.col("customers").alias(f"of_{x}")) for x in "ab"]
    seen = F.col("shared_customers").cast("decimal(18,0)") * F.lit(weights.count())
    expected = F.col("of_a").cast("decimal(18,0)") * F.col("of_b")
    return (
        found.select("product_a", "product_b", shared)
        .where(F.col("shared_customers") >= least_customers)
        .join(broadcast_if_small(sizes[0]), "product_a")
        .join(broadcast_if_small(sizes[1]), "product_b")
        .where(seen > expected)
        .select("product_a", "product_b", "shared_customers", (seen.cast("double") / expected.cast("double")).alias("lift"))
    )
