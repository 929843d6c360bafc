"""Checkout settlement over a request log, with serial semantics.

The shop settles checkouts one at a time: a cart is accepted when the user's
tokens (less earlier accepted carts) cover it, every line fits the product's
stock (less earlier accepted units) and the address is the user's. Accepting
one cart changes what later carts see, so the outcome is a fold over the
whole log.

Instead of one sequential pass, settlement runs in rounds. Each round bounds
every undecided checkout's state from both sides: the least consumption
(only checkouts already accepted) and the most (also every undecided
checkout that could still be accepted). A checkout that passes under the
most consumption is accepted, one that fails under the least is refused, and
the earliest undecided checkout is always decided because everything before
it is. Each round is a pair of running sums (per user, per product) and a
join over the carts that are still open, and rounds end when nothing is
undecided - in practice after a handful, since only carts competing for the
same stock or funds stay open. Money is summed in decimals, so a cart that uses
up a balance exactly is settled alike in any order of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.ranking import next_marked, running_sum_before
from shoplake.operators.requests import _valid_adds, unique_requests
from shoplake.sources.store import stored

MONEY = "decimal(20,3)"


def adds_with_ends(r: DataFrame) -> DataFrame:
    """Valid cart adds of the unique requests ``r`` with what may end them.

    ``_next_co`` is the position of the user's next checkout, ``_next_rm`` that of the next removal of the cart line;
    each is NULL if there is none.
    """
    checkouts = r.where(F.col("action") == "checkout")
    adds = _valid_adds(r).select("request_id", "user_id", "product_id", F.col("quantity").cast("long"), "pos")
    removes = r.where((F.col("action") == "cart_remove") & F.col("product_id").isNotNull())

    # Per user and per cart line, the next checkout and the next removal after
    # each add, bucketed by day so a very active user is not one task.
    day = F.to_date(F.col("pos.ts"))
    ev = adds.select("request_id", "user_id", "pos", F.lit(None).alias("_co")).unionByName(
        checkouts.select("request_id", "user_id", "pos", F.col("pos").alias("_co")))
    next_co = next_marked(ev, ["user_id"], "pos", "_co", day, "_next_co")
    next_co = next_co.where(F.col("_co").isNull()).select("request_id", "_next_co")

    ev2 = adds.select("request_id", "user_id", "product_id", "pos", F.lit(None).alias("_rm")).unionByName(
        removes.select("request_id", "user_id", "product_id", "pos", F.col("pos").alias("_rm")))
    next_rm = next_marked(ev2, ["user_id", "product_id"], "pos", "_rm", day, "_next_rm")
    next_rm = next_rm.where(F.col("_rm").isNull()).select("request_id", "_next_rm")
    return adds.join(next_co, "request_id").join(next_rm, "request_id")


def carts_at_checkout(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests, the cart lines each one sees, and all valid adds with what ended them.

    An add lands in the first checkout of its user after it, unless the line
    is removed in between. Returns ``(checkouts, lines, adds)``; lines carry
    ``request_id`` of the checkout, ``product_id`` and summed ``quantity``.
    The log is read many times here, so it is freed of repeats only once.
    """
    r = stored(unique_requests(requests))
    checkouts = r.where(F.col("action") == "checkout").select("request_id", "user_id", "address_id", "ts", "pos")
    adds = stored(adds_with_ends(r))
    placed = adds.where(F.col("_next_co").isNotNull() & (F.col("_next_rm").isNull() | (F.col("_next_rm") > F.col("_next_co"))))
    lines = placed.groupBy(F.col("_next_co.request_id").alias("request_id"), "product_id").agg(
        F.sum("quantity").alias("quantity"))
    return checkouts, lines, adds


@dataclass
class Settlement:
    """Outcome of every checkout and the rows accepted checkouts create, and the cart adds as ``adds_with_ends`` gives them."""

    outcomes: DataFrame
    lines: DataFrame
    purchases: DataFrame
    items: DataFrame
    deliveries: DataFrame
    adds: DataFrame


def _round(carts: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One settlement round over the open ``carts`` and their ``lines``: decide what the bounds on earlier consumption allow.

    ``spent`` and ``used`` hold what carts accepted in earlier rounds take from each cart's funds and each line's stock.
    Both tables come back with these brought up to date; decided carts have their ``outcome``.
    """
    # Running sums of earlier consumption per user and per product, bucketed
    # by hour so a hot product or user is spread over many tasks.
    hour = F.struct(F.to_date("pos.ts"), F.hour("pos.ts"))
    may = F.col("address_ok").cast("int")
    c = running_sum_before(carts, ["user_id"], "pos", F.col("value") * may, hour, "_spent_max")
    own = lines.join(carts.select("request_id", "pos", "address_ok"), "request_id")
    own = running_sum_before(own, ["product_id"], "pos", F.col("quantity") * may, hour, "_used_max")
    left = F.col("stock") - F.col("used")
    stock_ok = own.groupBy("request_id").agg(
        F.bool_and(F.col("quantity") <= left).alias("_stock_ok_min"),
        F.bool_and(F.col("quantity") <= left - F.col("_used_max")).alias("_stock_ok_max"))
    funds = F.col("tokens") - F.col("spent")
    funds_ok_max = funds - F.col("_spent_max") >= F.col("value")
    decided = (F.when(funds < F.col("value"), "no_funds")
               .when(funds_ok_max & F.col("_stock_ok_max"),
                     F.when(F.col("address_ok"), "accepted").otherwise("bad_address"))
               .when(funds_ok_max & ~F.col("_stock_ok_min"), "no_stock"))
    c = stored(c.join(stock_ok, "request_id").withColumn("outcome", decided).select(*carts.columns))
    accepted = F.coalesce(F.col("outcome") == "accepted", F.lit(False)).cast("int")
    after = running_sum_before(c, ["user_id"], "pos", F.col("value") * accepted, hour, "_more")
    after = after.withColumn("spent", (F.col("spent") + F.col("_more")).cast(MONEY)).select(*carts.columns)
    own = lines.join(c.select("request_id", "pos", "outcome"), "request_id")
    own = running_sum_before(own, ["product_id"], "pos", F.col("quantity") * accepted, hour, "_more")
    own = own.where("outcome is null").withColumn("used", F.col("used") + F.col("_more")).select(*lines.columns)
    return stored(after), stored(own)


def settle_checkouts(requests: DataFrame, users: DataFrame, products: DataFrame, addresses: DataFrame) -> Settlement:
    """Settle every checkout of the log in order; never oversells, refusals change nothing.

    ``users`` and ``products`` are current images. Outcomes, first match:
    empty_cart, unknown_product, no_funds, no_stock, bad_address, accepted.
    """
    checkouts, cart, adds = carts_at_checkout(requests)
    p = products.select(F.col("id").alias("product_id"), F.col("title"), F.col("price").cast("double").alias("price"),
                        F.col("stock").cast("long").alias("stock"))
    priced = stored(cart.join(p, "product_id", "left"))
    per_cart = priced.groupBy("request_id").agg(
        F.sum(F.col("quantity") * F.col("price").cast(MONEY)).cast(MONEY).alias("value"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("_n_lines"),
        F.count_if(F.col("stock").isNull()).alias("_n_unknown"))
    u = users.select(F.col("id").alias("user_id"), F.col("available_tokens").cast(MONEY).alias("tokens"))
    a = addresses.select(F.col("id").alias("address_id"), F.col("user").alias("_addr_user"))
    c = (checkouts.join(per_cart, "request_id", "left").join(u, "user_id", "left").join(a, "address_id", "left")
         .select("request_id", "user_id", "address_id", "ts", "pos",
                 F.coalesce("value", F.lit(0).cast(MONEY)).alias("value"),
                 F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                 F.coalesce("tokens", F.lit(0).cast(MONEY)).alias("tokens"),
                 (F.col("address_id").isNotNull() & (F.col("_addr_user") == F.col("user_id"))).alias("_addr"),
                 F.when(F.coalesce("_n_lines", F.lit(0)) == 0, "empty_cart")
                 .when(F.col("_n_unknown") > 0, "unknown_product").alias("outcome")))
    c = c.withColumn("address_ok", F.coalesce("_addr", F.lit(False))).drop("_addr")
    c = stored(c.withColumn("spent", F.lit(0).cast(MONEY)))
    decided = c.where(F.col("outcome").isNotNull())
    open_carts = c.where(F.col("outcome").isNull())
    lines = stored(priced.join(open_carts.select("request_id"), "request_id", "left_semi").select(
        "request_id", "product_id", "quantity", "stock", F.lit(0).cast("long").alias("used")))
    left = open_carts.count()
    while left:
        before = left
        carts, lines = _round(open_carts, lines)
        open_carts, decided = carts.where("outcome is null"), decided.unionByName(carts.where("outcome is not null"))
        left = open_carts.count()
        # The first open cart has nothing undecided before it, so every round decides at least that one.
        if left == before:
            raise RuntimeError(f"checkout settlement can't decide {left} carts")
    decided = decided.withColumn("cart_value", F.col("value").cast("double"))
    outcomes = decided.select("request_id", "user_id", "outcome", "cart_value", "units")
    accepted = decided.where(F.col("outcome") == "accepted")
    acc_lines = priced.join(accepted.select("request_id", "user_id", "ts"), "request_id", "inner")
    purchases = accepted.select(F.col("request_id").alias("id"), F.col("user_id").alias("user"),
                                F.col("cart_value").alias("total_price"), F.lit(False).alias("is_invalid"),
                                F.col("ts").alias("created_date"), F.col("ts").alias("updated_date"))
    items = acc_lines.select(F.xxhash64("request_id", "product_id").alias("id"), F.col("request_id").alias("purchase"),
                             F.col("product_id").alias("product"), F.col("title").alias("product_name"),
                             F.col("price").alias("price_at_purchase"), F.col("quantity").cast("int"),
                             F.col("ts").alias("created_date"))
    addr = addresses.select(F.col("id").alias("address_id"), "city", "street", "street_number", "phone_number")
    deliveries = accepted.join(addr, "address_id", "inner").select(
        F.col("request_id").alias("id"), F.col("user_id").alias("user"), F.col("request_id").alias("purchase"),
        F.col("address_id").alias("delivery_destination"), "city", "street", "street_number", "phone_number",
        F.lit("Collecting").alias("status"), F.col("ts").alias("created_date"))
    return Settlement(outcomes, acc_lines, purchases, items, deliveries, adds)


def apply_inventory(products: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Stock down and sales up by units sold; ``updated_date`` moves to the last sale."""
    from shoplake.functions.columns import utc_time

    sold = sold_lines.groupBy("product_id").agg(F.sum("quantity").alias("_units"), F.max("ts").alias("_last"))
    p = products.select(F.col("id").alias("product_id"), "stock", "sales_count",
                        utc_time("updated_date").alias("updated_date"))
    j = p.join(sold, "product_id", "left")
    units = F.coalesce("_units", F.lit(0))
    return j.select("product_id", (F.col("stock") - units).cast("int").alias("stock"),
                    (F.col("sales_count") + units).cast("int").alias("sales_count"),
                    F.coalesce(F.col("_last").cast("timestamp_ntz"), F.col("updated_date")).alias("updated_date"))


def apply_spend(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lifetime spend up and available tokens down by accepted cart values."""
    spent = outcomes.where(F.col("outcome") == "accepted").groupBy("user_id").agg(F.sum("cart_value").alias("_spent"))
    u = users.select(F.col("id").alias("user_id"), "total_purchased_amount", "available_tokens")
    s = F.coalesce("_spent", F.lit(0.0))
    return u.join(spent, "user_id", "left").select(
        "user_id", (F.col("total_purchased_amount") + s).alias("total_purchased_amount"),
        (F.col("available_tokens") - s).alias("available_tokens"))


def sale_demand(requests: DataFrame, products: DataFrame, outcomes: DataFrame, adds: DataFrame | None = None) -> DataFrame:
    """Per product, what became of all units that valid requests put into carts.

    Every unit ends in one way: removed from the cart, sold, short (its cart was refused for want of stock, and this line
    asked for more than there was at that moment), refused otherwise, or left in the cart. ``outcomes`` are those that
    ``settle_checkouts`` gives for the same requests and ``products``, and so are ``adds``, which are looked up in the
    requests if they are not given. Products without a valid add have no row.
    """
    if adds is None:
        adds = stored(adds_with_ends(stored(unique_requests(requests))))
    bought = F.col("_next_co").isNotNull() & (F.col("_next_rm").isNull() | (F.col("_next_rm") > F.col("_next_co")))
    rest = adds.where(~bought).select("product_id", "quantity", F.when(F.col("_next_rm").isNotNull(), "removed").otherwise("left").alias("end"))

    lines = adds.where(bought).groupBy("product_id", F.col("_next_co").alias("pos")).agg(F.sum("quantity").alias("quantity"))
    lines = lines.join(outcomes.select(F.col("request_id").alias("_checkout"), "outcome"), F.col("pos.request_id") == F.col("_checkout"))
    lines = lines.join(products.select(F.col("id").alias("product_id"), F.col("stock").cast("long").alias("stock")), "product_id", "left")
    # Stock at a checkout is what accepted carts before it left; hours keep a hot product from being one task.
    hour, accepted = F.struct(F.to_date("pos.ts"), F.hour("pos.ts")), F.col("outcome") == "accepted"
    lines = running_sum_before(lines, ["product_id"], "pos", F.col("quantity") * accepted.cast("int"), hour, "_sold")
    short = (F.col("outcome") == "no_stock") & (F.col("quantity") > F.col("stock") - F.col("_sold"))
    ends = rest.unionByName(lines.select("product_id", "quantity", F.when(accepted, "sold").when(short, "short").otherwise("refused").alias("end")))
    return ends.groupBy("product_id").agg(F.sum("quantity").alias("units_added"), *[
        F.coalesce(F.sum(F.when(F.col("end") == end, F.col("quantity"))), F.lit(0)).alias(f"units_{end}")
        for end in ("removed", "sold", "short", "refused", "left")])
