"""The largest possible deletion against a search of all sets of wanted rows, on small random shops made up for the test."""

import random
from itertools import combinations

import pytest

from shoplake.operators.purge import SHOP_RULES, largest_deletion, remaining

SIZES = {"lake_users": 3, "lake_categories": 3, "lake_products": 2, "lake_purchases": 4, "lake_purchase_items": 4, "lake_reviews": 3,
         "delivery_addresses": 2, "deliveries": 2, "carts": 2, "cart_entries": 2}
# More protection than the shop has: a product may not go while a cart line stays.
STRICT = tuple(r if (r.child, r.parent) != ("cart_entries", "lake_products") else type(r)(r.child, r.column, r.parent, "protect") for r in SHOP_RULES)


def effect(shop, roots, rules):
    """All rows that go with ``roots``, or none if a remaining row protects one of them."""
    gone, size = set(roots), -1
    while size != len(gone):
        size = len(gone)
        gone |= {(r.child, i) for r in rules if r.rule == "cascade" for i, row in shop[r.child].items() if (r.parent, row[r.column]) in gone}
    held = any(r.rule == "protect" and (r.parent, row[r.column]) in gone and (r.child, i) not in gone for r in rules for i, row in shop[r.child].items())
    return None if held else gone


@pytest.mark.parametrize("seed,rules", [(1, SHOP_RULES), (2, SHOP_RULES), (3, STRICT), (4, STRICT)])
def test_no_larger_deletion_is_possible(spark, seed, rules):
    rng = random.Random(seed)
    columns = {t: [r.column for r in rules if r.child == t] for t in SIZES}
    parent = {(r.child, r.column): r.parent for r in rules}
    shop = {t: {i: {c: rng.choice([None, *range(1, SIZES[parent[t, c]] + 2)]) for c in columns[t]} for i in range(1, n + 1)} for t, n in SIZES.items()}
    every = [(t, i) for t in shop if t.startswith("lake") for i in shop[t]]
    wanted = rng.sample(every, 12)
    best = next(found for n in range(len(wanted), -1, -1) for some in combinations(wanted, n) if (found := effect(shop, some, rules)) is not None)
    tables = {t: spark.createDataFrame([(i, *row.values()) for i, row in shop[t].items()], ", ".join(f"{c} long" for c in ["id", *columns[t]])) for t in shop}
    affected = largest_deletion(tables, spark.createDataFrame(wanted, "table_name string, id long"), rules)
    found = {(r.table_name, r.id): r.action for r in affected.collect()}
    assert {row for row, action in found.items() if action == "delete"} == best
    assert {row for row, action in found.items() if action == "blocked"} == set(wanted) - best
    left = remaining(tables, affected, rules)
    for r in rules:
        ids = {i for (t, i) in best if t == r.parent}
        assert not ids & {row[r.column] for row in left[r.child].collect()}
    assert sum(t.count() for t in left.values()) == sum(SIZES.values()) - len(best)
