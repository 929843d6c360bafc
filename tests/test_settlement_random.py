"""Checkout settlement on a made-up, contended request log equals a serial simulation.

Every row here is invented for the test: few products with little stock,
users with limited tokens, carts checked out over several days.
"""

import datetime as dt
import random

from shoplake.operators.checkout import sale_demand, settle_checkouts

REQ = ("request_id long, ts timestamp_ntz, user_id long, action string, product_id long, quantity int, "
       "purchase_item_id long, rating int, comment string, address_id long, city string, street string, "
       "street_number int, phone_number string")


def make_log(seed: int):
    rng = random.Random(seed)
    users = {u: float(rng.choice([50, 120, 300, 1000])) for u in range(1, 16)}
    products = {p: (f"p{p}", float(rng.choice([5, 10, 25])), rng.choice([2, 5, 9])) for p in range(1, 6)}
    rows, t = [], dt.datetime(2024, 1, 1)
    for rid in range(1, 401):
        t += dt.timedelta(minutes=rng.choice([1, 7, 90, 400]))
        u = rng.randint(1, 15)
        kind = rng.random()
        if kind < 0.6:
            rows.append((rid, t, u, "cart_add", rng.randint(1, 6), rng.choice([1, 1, 2, 3, 0])))
        elif kind < 0.7:
            rows.append((rid, t, u, "cart_remove", rng.randint(1, 5), None))
        else:
            addr = 100 + u if rng.random() < 0.85 else 100 + rng.randint(1, 15)
            rows.append((rid, t, u, "checkout", None, None, None, None, None, addr))
    rows = [r + (None,) * (14 - len(r)) for r in rows]
    # A late copy of some rows, as a retried request.
    rows += rows[::37]
    return users, products, rows


def serial(users, products, rows):
    carts, spent, used, out = {}, {}, {}, {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[0])):
        rid, _, u, action, p, q = r[:6]
        cart = carts.setdefault(u, {})
        if action == "cart_add" and p is not None and q is not None and q >= 1:
            cart[p] = cart.get(p, 0) + q
        elif action == "cart_remove":
            cart.pop(p, None)
        elif action == "checkout":
            value = sum(q * products[p][1] for p, q in cart.items() if p in products)
            if not cart:
                o = "empty_cart"
            elif any(p not in products for p in cart):
                o = "unknown_product"
            elif users[u] - spent.get(u, 0.0) < value:
                o = "no_funds"
            elif any(q > products[p][2] - used.get(p, 0) for p, q in cart.items()):
                o = "no_stock"
            elif r[9] != 100 + u:
                o = "bad_address"
            else:
                o = "accepted"
                spent[u] = spent.get(u, 0.0) + value
                for p, q in cart.items():
                    used[p] = used.get(p, 0) + q
            out[rid] = o
            carts[u] = {}
    return out


def unit_ends(products, rows, outcomes):
    """Units of each product by how they ended, one request after another: added, removed, sold, short, refused, left."""
    carts, used, ends = {}, {}, {}

    def end(p, n, kind):
        ends.setdefault(p, dict.fromkeys(("added", "removed", "sold", "short", "refused", "left"), 0))[kind] += n

    for r in sorted(set(rows), key=lambda r: (r[1], r[0])):
        rid, _, u, action, p, q = r[:6]
        cart = carts.setdefault(u, {})
        if action == "cart_add" and q >= 1:
            cart[p] = cart.get(p, 0) + q
            end(p, q, "added")
        elif action == "cart_remove" and p in cart:
            end(p, cart.pop(p), "removed")
        elif action == "checkout":
            for line, n in cart.items():
                above = outcomes[rid] == "no_stock" and n > products[line][2] - used.get(line, 0)
                end(line, n, "sold" if outcomes[rid] == "accepted" else "short" if above else "refused")
            if outcomes[rid] == "accepted":
                used |= {line: used.get(line, 0) + n for line, n in cart.items()}
            carts[u] = {}
    for cart in carts.values():
        for p, n in cart.items():
            end(p, n, "left")
    return {p: tuple(found.values()) for p, found in ends.items()}


def test_settlement_matches_serial_simulation(spark):
    for seed in (1, 2, 3):
        users, products, rows = make_log(seed)
        expected = serial(users, products, rows)
        assert "accepted" in expected.values() and "no_stock" in expected.values()
        log = spark.createDataFrame(rows, REQ)
        stock = spark.createDataFrame([(p, *v) for p, v in products.items()], "id long, title string, price double, stock int")
        got = settle_checkouts(
            log,
            spark.createDataFrame(list(users.items()), "id long, available_tokens double"),
            stock,
            spark.createDataFrame([(100 + u, u, "c", "s", 1, "p") for u in users],
                                  "id long, user long, city string, street string, street_number int, "
                                  "phone_number string"),
        )
        assert {r.request_id: r.outcome for r in got.outcomes.collect()} == expected
        ends = unit_ends(products, rows, expected)
        assert all(sum(found[i] for found in ends.values()) for i in range(6))
        assert {r.product_id: tuple(r)[1:] for r in sale_demand(log, stock, got.outcomes).collect()} == ends
