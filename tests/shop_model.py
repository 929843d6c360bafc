"""A plain sequential model of the shop's request rules, one request at a time.

It is the slow, obvious statement of the rules: the Spark jobs must give the
same results over whole tables.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd


def _latest(df: pd.DataFrame) -> pd.DataFrame:
    d = df.copy()
    d["_stamp"] = d["source_file"].str.extract(r"(?i)(?:batch=|_)([0-9]{14})(?:/|\.parquet)")[0]
    d["_upd"] = pd.to_datetime(d["updated_date"], utc=True, format="ISO8601")
    d = d.sort_values(["id", "_stamp", "_upd"], na_position="first")
    return d.groupby("id", as_index=False).tail(1).set_index("id")


def _na(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


class ShopModel:
    def __init__(self, root: str, log: str = "shop_requests"):
        read = lambda n: pd.read_parquet(os.path.join(root, f"{n}.parquet"))
        req = read(log).drop_duplicates("request_id").sort_values(["ts", "request_id"])
        self.requests = req
        self.users = _latest(read("lake_users"))
        self.products = _latest(read("lake_products"))
        self.product_ids = set(read("lake_products")["id"])
        items = _latest(read("lake_purchase_items"))
        purchases = _latest(read("lake_purchases"))
        self.item_owner = {i: purchases.loc[p, "user"] for i, p in items["purchase"].items() if p in purchases.index}
        self.item_product = {i: (None if _na(p) else int(p)) for i, p in items["product"].items()}
        self.addresses = read("delivery_addresses")
        self.address_owner = dict(zip(self.addresses["id"], self.addresses["user"]))

    def settle(self):
        carts = defaultdict(dict)
        spent, used, out = defaultdict(float), defaultdict(int), {}
        for r in self.requests.itertuples(index=False):
            u = r.user_id
            if r.action == "cart_add" and not _na(r.product_id) and not _na(r.quantity) and r.quantity >= 1:
                carts[u][int(r.product_id)] = carts[u].get(int(r.product_id), 0) + int(r.quantity)
            elif r.action == "cart_remove" and not _na(r.product_id):
                carts[u].pop(int(r.product_id), None)
            elif r.action == "checkout":
                lines = carts[u]
                known = {p: q for p, q in lines.items() if p in self.products.index}
                value = float(sum(q * self.products.loc[p, "price"] for p, q in known.items()))
                units = sum(lines.values())
                tokens = (self.users.loc[u, "available_tokens"] if u in self.users.index else 0.0) - spent[u]
                if not lines:
                    outcome = "empty_cart"
                elif len(known) < len(lines):
                    outcome = "unknown_product"
                elif tokens < value - 1e-6:
                    outcome = "no_funds"
                elif any(q > self.products.loc[p, "stock"] - used[p] for p, q in lines.items()):
                    outcome = "no_stock"
                elif _na(r.address_id) or self.address_owner.get(int(r.address_id)) != u:
                    outcome = "bad_address"
                else:
                    outcome = "accepted"
                    spent[u] += value
                    for p, q in lines.items():
                        used[p] += q
                out[r.request_id] = (u, outcome, value, units)
                carts[u] = {}
        return out, spent, used

    def reviews(self, reviewed=()):
        live, created, deleted = {int(i): {} for i in reviewed}, defaultdict(int), defaultdict(int)
        for r in self.requests.itertuples(index=False):
            if r.action not in ("review_put", "review_delete") or _na(r.purchase_item_id):
                continue
            item = int(r.purchase_item_id)
            if self.item_owner.get(item) != r.user_id:
                continue
            if r.action == "review_put":
                if _na(r.rating) or not 0 <= r.rating <= 5:
                    continue
                if item in live:
                    rev = live[item]
                    rev["rating"] = int(r.rating)
                    if not _na(r.comment) and r.comment != "":
                        rev["comment"] = r.comment
                    rev["updated_ts"] = r.ts
                else:
                    live[item] = {"user_id": r.user_id, "rating": int(r.rating),
                                  "comment": None if _na(r.comment) else r.comment,
                                  "created_ts": r.ts, "updated_ts": r.ts}
                    created[item] += 1
            elif item in live:
                del live[item]
                deleted[item] += 1
        return live, created, deleted

    def addresses_after(self):
        live = defaultdict(dict)
        for a in self.addresses.itertuples(index=False):
            live[a.user][a.id] = (a.city, a.street, a.street_number, a.phone_number)
        for r in self.requests.itertuples(index=False):
            if r.action == "address_add":
                fields = (r.city, r.street, r.street_number, r.phone_number)
                if any(_na(f) for f in fields) or r.city == "" or r.street == "" or r.phone_number == "":
                    continue
                if len(live[r.user_id]) < 3:
                    live[r.user_id][r.request_id] = fields
            elif r.action == "address_remove" and not _na(r.address_id):
                live[r.user_id].pop(int(r.address_id), None)
        return {(a, u) for u, d in live.items() for a in d}
