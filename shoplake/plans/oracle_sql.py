"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is a self-contained query over the stored shop tables,
registered as views under their table names. The tests run them next to the
Spark jobs and compare results. They are written independently of the Spark
code: plain window functions and joins, as an analyst would state each rule.
"""

from __future__ import annotations


def _utc(c: str) -> str:
    return f"CAST(TRY_CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _id(c: str) -> str:
    return f"CAST(CAST({c} AS BIGINT) AS VARCHAR)"


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,3))"


def _measure(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,3)) END")


_STAMP = r"regexp_extract(source_file, '(?i)(batch=|_)([0-9]{14})(/|\.parquet)', 2)"

_HEAD = (
    "stamp AS dwh_batch_datetime_str, strptime(stamp, '%Y%m%d%H%M%S') AS dwh_batch_datetime, "
    "CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) AS dwh_batch_date, " + _id("id") + " AS id"
)
_TAIL = (
    f"{_utc('created_date')} AS created_date, {_utc('updated_date')} AS updated_date, "
    f"COALESCE({_utc('generated_date')}, TIMESTAMP '2025-01-01 10:10:10') AS generated_datetime, "
    f"CAST(COALESCE({_utc('generated_date')}, TIMESTAMP '2025-01-01 10:10:10') AS DATE) AS generated_date"
)

_BODY = {
    "users": (
        f"{_utc('last_login')} AS last_login, is_superuser, username, email, is_staff, is_active, "
        f"{_utc('date_joined')} AS date_joined, first_name, last_name, phone_number, "
        f"{_dec('total_purchased_amount')} AS total_purchased_amount, is_deleted, is_api_user"
    ),
    "categories": (
        f"title, description, is_main_category, is_active, {_id('parent_category')} AS parent_category"
    ),
    "products": (
        f"title, description, {_dec('price')} AS price, CAST(stock AS INTEGER) AS stock, {_dec('rating')} AS rating, "
        "CAST(rating_count AS INTEGER) AS rating_count, CAST(sales_count AS INTEGER) AS sales_count, "
        + ", ".join(f"{_measure(m)} AS {m}" for m in (
            "product_weight", "product_height", "product_width", "product_length",
            "package_weight", "package_height", "package_width", "package_length"))
        + f", CAST(warranty AS INTEGER) AS warranty_months, is_active, {_id('brand')} AS brand_id, "
        f"{_id('category')} AS category_id"
    ),
    "purchases": (
        "CAST(total_price AS BIGINT) AS total_price, is_invalid, " + _id('"user"') + ' AS "user"'
    ),
    "purchase_items": (
        f"product_name, {_dec('price_at_purchase')} AS price_at_purchase, CAST(quantity AS INTEGER) AS quantity, "
        f"{_id('product')} AS product_id, {_id('purchase')} AS purchase_id"
    ),
    "reviews": (
        f"CAST(rating AS INTEGER) AS rating, comment, {_id('\"user\"')} AS user_id, "
        f"{_id('purchase_item')} AS purchase_item_id, {_id('product')} AS product_id"
    ),
}


def typed_cte(entity: str, name: str | None = None) -> str:
    """CTE of the typed rows of one entity."""
    return (f"{name or 't_' + entity} AS (SELECT {_HEAD}, {_BODY[entity]}, {_TAIL} "
            f"FROM (SELECT *, {_STAMP} AS stamp FROM lake_{entity}))")


def history_cte(entity: str, name: str | None = None) -> str:
    """CTEs of the typed rows and the version history of one entity."""
    n = name or "h_" + entity
    return (
        typed_cte(entity) + ", "
        f"r_{entity} AS (SELECT *, row_number() OVER (PARTITION BY id, dwh_batch_datetime "
        f"ORDER BY updated_date DESC NULLS LAST) AS rn FROM t_{entity}), "
        f"{n} AS (SELECT * EXCLUDE (rn, dwh_batch_datetime_str), "
        f"md5(COALESCE(id, '\\N') || chr(31) || dwh_batch_datetime_str) AS dwh_sk, "
        f"dwh_batch_datetime AS dwh_delta_date, "
        f"CASE WHEN dwh_batch_datetime = max(dwh_batch_datetime) OVER (PARTITION BY id) THEN 1 ELSE 0 END "
        f"AS dwh_is_latest FROM r_{entity} WHERE rn = 1)"
    )


def scd2_select(source: str) -> str:
    return (
        f"SELECT * EXCLUDE (dwh_is_latest), "
        f"CASE WHEN lead(dwh_delta_date) OVER w IS NULL THEN 1 ELSE 0 END AS dwh_is_latest, "
        f"CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '0001-01-01 00:00:00' ELSE dwh_delta_date END "
        f"AS dwh_effective_from, COALESCE(lead(dwh_delta_date) OVER w, TIMESTAMP '3000-01-01 00:00:00') "
        f"AS dwh_effective_to FROM {source} WINDOW w AS (PARTITION BY id ORDER BY dwh_delta_date)"
    )


_INTEGRATED = (
    history_cte("products") + ", " + history_cte("categories") + ", "
    # Every version of a category is a moment for each product that was ever in it. What counts then is the product
    # version in force: it must be in that category, and must not have begun at that very moment.
    "moments AS (SELECT DISTINCT p.id AS product, c.id AS category, c.dwh_sk AS category_key, c.dwh_delta_date AS moment "
    "FROM h_categories c JOIN h_products p ON p.category_id = c.id), "
    "in_force AS (SELECT m.category, m.category_key, m.moment, p.* FROM moments m "
    "ASOF JOIN h_products p ON p.id = m.product AND m.moment >= p.dwh_delta_date), "
    "versions AS (SELECT *, 'product' AS change_source FROM h_products UNION ALL BY NAME "
    "SELECT * EXCLUDE (category, category_key, moment) REPLACE (moment AS dwh_delta_date, "
    "md5(dwh_sk || chr(31) || category_key) AS dwh_sk), 'category' AS change_source "
    "FROM in_force WHERE category_id = category AND dwh_delta_date < moment), "
    "integrated AS (SELECT * REPLACE (CAST(dwh_delta_date = max(dwh_delta_date) OVER (PARTITION BY id) AS INTEGER) "
    "AS dwh_is_latest) FROM versions), "
    f"scd2_p AS ({scd2_select('integrated')}), scd2_c AS ({scd2_select('h_categories')})"
)


def _purchase_data(latest_only: bool) -> str:
    cond = " WHERE i.dwh_is_latest = 1 AND p.dwh_is_latest = 1" if latest_only else ""
    return (
        "WITH " + _INTEGRATED + ", " + history_cte("purchase_items") + ", " + history_cte("purchases") + ", "
        "base AS (SELECT i.*, p.total_price, p.\"user\" FROM h_purchase_items i JOIN h_purchases p "
        f"ON i.purchase_id = p.id{cond}), "
        "wp AS (SELECT base.*, sp.dwh_sk AS product_sk, sp.id AS matched_product_id, sp.title AS product_title, "
        "sp.stock AS stock, sp.rating AS rating, sp.category_id AS vcat FROM base LEFT JOIN scd2_p sp "
        "ON sp.id = base.product_id AND sp.dwh_effective_from <= base.created_date "
        "AND base.created_date < sp.dwh_effective_to) "
        "SELECT wp.* EXCLUDE (vcat), sc.dwh_sk AS category_sk, sc.id AS category_id, sc.title AS category_title "
        "FROM wp LEFT JOIN scd2_c sc ON sc.id = wp.vcat AND sc.dwh_effective_from <= wp.created_date "
        "AND wp.created_date < sc.dwh_effective_to"
    )


_DAILY = (
    "WITH " + history_cte("purchases") + ", "
    "d AS (SELECT generated_date AS generated_day, CAST(sum(total_price) AS BIGINT) AS total_tokens_spent, "
    "CAST(count(*) AS BIGINT) AS total_transactions_count FROM h_purchases WHERE dwh_is_latest = 1 GROUP BY 1) "
    "SELECT generated_day, CAST(isodow(generated_day) AS INTEGER) AS day_of_the_week, "
    "CAST(month(generated_day) AS INTEGER) AS record_month, CAST(year(generated_day) AS INTEGER) AS record_year, "
    "CASE WHEN isodow(generated_day) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend, total_tokens_spent, "
    "lag(total_tokens_spent) OVER (ORDER BY generated_day) AS last_day_sales, "
    "CAST(sum(total_tokens_spent) OVER (ORDER BY generated_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS last_7_days_sales, "
    "CAST(sum(total_tokens_spent) OVER (ORDER BY generated_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS BIGINT) AS last_14_days_sales, "
    "CAST(sum(total_tokens_spent) OVER (ORDER BY generated_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS BIGINT) AS last_30_days_sales, "
    "total_transactions_count FROM d"
)

_MONTHLY = (
    "WITH " + history_cte("purchases") + ", "
    "m AS (SELECT CAST(date_trunc('month', generated_datetime) AS DATE) AS generated_month, "
    "CAST(sum(total_price) AS BIGINT) AS total_tokens_spent, CAST(count(*) AS BIGINT) AS total_transactions_count "
    "FROM h_purchases WHERE dwh_is_latest = 1 GROUP BY 1), "
    "l AS (SELECT *, lag(total_tokens_spent) OVER (ORDER BY generated_month) AS prev FROM m) "
    "SELECT generated_month, total_tokens_spent, prev AS previous_month_tokens_spent, "
    "CASE WHEN prev IS NULL OR prev = 0 THEN NULL "
    "ELSE round(CAST(total_tokens_spent - prev AS DOUBLE) / prev * 100, 2) END AS tokens_spent_percentage_change, "
    "total_transactions_count FROM l"
)


def _history_query(entity: str) -> str:
    return "WITH " + history_cte(entity) + f" SELECT * FROM h_{entity}"


READ_LAKE_BATCHES = (
    f"SELECT * EXCLUDE (source_file, stamp), source_file AS dwh_file_path, stamp AS dwh_batch_datetime_str, "
    f"strptime(stamp, '%Y%m%d%H%M%S') AS dwh_batch_datetime, CAST(strptime(stamp, '%Y%m%d%H%M%S') AS DATE) "
    f"AS dwh_batch_date FROM (SELECT *, {_STAMP} AS stamp FROM lake_purchases)"
)
DEDUPE_USERS = (
    "WITH " + typed_cte("users") + " SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY dwh_batch_datetime DESC, updated_date DESC NULLS LAST) AS rn FROM t_users) WHERE rn = 1"
)
SCD1_REVIEWS = "WITH " + history_cte("reviews") + " SELECT * FROM h_reviews WHERE dwh_is_latest = 1"
SCD2_USERS = "WITH " + history_cte("users") + " " + scd2_select("h_users")
SCD2_CATEGORIES = "WITH " + history_cte("categories") + " " + scd2_select("h_categories")
INTEGRATED_PRODUCTS = "WITH " + _INTEGRATED + " SELECT * FROM integrated"
SCD2_PRODUCTS = "WITH " + _INTEGRATED + " SELECT * FROM scd2_p"
PRODUCTS_SUMMARY = (
    "WITH " + _INTEGRATED + " SELECT id, title, price, sales_count, rating AS average_rating, rating_count, "
    "stock AS available_stock, updated_date, is_active FROM scd2_p WHERE dwh_is_latest = 1"
)
PURCHASE_DATA = _purchase_data(False)
PURCHASE_DATA_LATEST = _purchase_data(True)
DAILY_SALES = _DAILY
MONTHLY_SALES = _MONTHLY
ROWS_AFTER_HIGH_WATER = (
    "WITH " + history_cte("purchases") + " SELECT * FROM t_purchases WHERE dwh_batch_datetime > "
    "(SELECT COALESCE(max(dwh_delta_date), TIMESTAMP '0001-01-01 00:00:00') FROM h_purchases "
    "WHERE dwh_delta_date < TIMESTAMP '2025-01-01 00:00:00')"
)

WAREHOUSE_SQL = {
    "read_lake_batches": READ_LAKE_BATCHES,
    **{f"conform_{e}": "WITH " + typed_cte(e) + f" SELECT * FROM t_{e}" for e in _BODY},
    "dedupe_versions": DEDUPE_USERS,
    "user_history": _history_query("users"),
    "category_history": _history_query("categories"),
    "product_history": _history_query("products"),
    "purchase_history": _history_query("purchases"),
    "purchase_item_history": _history_query("purchase_items"),
    "review_history": _history_query("reviews"),
    "scd1_reviews": SCD1_REVIEWS,
    "scd2_users": SCD2_USERS,
    "scd2_categories": SCD2_CATEGORIES,
    "integrated_products": INTEGRATED_PRODUCTS,
    "scd2_products": SCD2_PRODUCTS,
    "purchase_data": PURCHASE_DATA,
    "purchase_data_latest": PURCHASE_DATA_LATEST,
    "products_summary": PRODUCTS_SUMMARY,
    "daily_sales": DAILY_SALES,
    "monthly_sales": MONTHLY_SALES,
    "rows_after_high_water": ROWS_AFTER_HIGH_WATER,
}


def latest_cte(entity: str) -> str:
    """CTE ``li_<entity>``: the current image per id (newest batch, then newest update)."""
    return (f"li_{entity} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY {_STAMP} DESC, {_utc('updated_date')} DESC NULLS LAST) AS rn FROM lake_{entity}) WHERE rn = 1)")


_CART_LINES = (
    "SELECT e.id AS entry_id, e.cart AS cart_id, c.user_id, e.product AS product_id, e.quantity, p.title, p.price "
    "FROM cart_entries e JOIN carts c ON e.cart = c.id JOIN li_products p ON p.id = e.product"
)
_CART_TOTALS = (
    f"lines AS ({_CART_LINES}), totals AS (SELECT c.id AS cart_id, c.user_id, "
    "COALESCE(sum(l.quantity * l.price), 0.0) AS total_value, CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS total_units "
    "FROM carts c LEFT JOIN lines l ON l.cart_id = c.id GROUP BY c.id, c.user_id)"
)
_RATINGS = (
    "ratings AS (SELECT p.id AS product_id, COALESCE(avg(CAST(r.rating AS DOUBLE)), 0.0) AS average_rating, "
    "CAST(count(r.rating) AS BIGINT) AS rated_reviews FROM (SELECT DISTINCT id FROM lake_products) p "
    "LEFT JOIN (SELECT r.rating, CAST(i.product AS BIGINT) AS product_id FROM li_reviews r "
    "JOIN li_purchase_items i ON i.id = r.purchase_item) r ON r.product_id = p.id GROUP BY p.id)"
)
_REVIEWS_RANKED = (
    "rv AS (SELECT product AS product_id, id AS review_id, \"user\" AS user_id, CAST(rating AS INTEGER) AS rating, "
    f"comment, {_utc('created_date')} AS created_date FROM li_reviews), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_date DESC NULLS LAST, "
    "review_id DESC) AS pos FROM rv)"
)

SHOP_SQL = {
    "cart_lines": f"WITH {latest_cte('products')} {_CART_LINES}",
    "cart_totals": f"WITH {latest_cte('products')}, {_CART_TOTALS} SELECT * FROM totals",
    "checkout_preview": (
        f"WITH {latest_cte('products')}, {latest_cte('users')}, {_CART_TOTALS} "
        "SELECT t.cart_id, t.user_id, u.available_tokens, t.total_value AS cart_value, "
        "u.available_tokens - t.total_value AS balance_after_purchase, "
        "u.available_tokens - t.total_value >= 0 AS can_afford_cart FROM totals t JOIN li_users u ON u.id = t.user_id"
    ),
    "delivery_details": (
        f"WITH {latest_cte('purchase_items')}, {latest_cte('reviews')}, "
        "rv AS (SELECT * FROM (SELECT purchase_item, id, rating, comment, row_number() OVER "
        "(PARTITION BY purchase_item ORDER BY id DESC) AS rn FROM li_reviews) WHERE rn = 1) "
        "SELECT d.id AS delivery_id, d.status, d.purchase AS purchase_id, i.id AS item_id, i.product_name, "
        "i.price_at_purchase, i.quantity, i.price_at_purchase * i.quantity AS line_total, rv.id AS review_id, "
        "CAST(rv.rating AS INTEGER) AS review_rating, rv.comment AS review_comment, d.status = 'Delivered' AS can_review "
        "FROM deliveries d LEFT JOIN li_purchase_items i ON i.purchase = d.purchase "
        "LEFT JOIN rv ON rv.purchase_item = i.id WHERE d.purchase IN (SELECT id FROM lake_purchases)"
    ),
    "product_ratings": f"WITH {latest_cte('purchase_items')}, {latest_cte('reviews')}, {_RATINGS} SELECT * FROM ratings",
    "product_star_breakdown": (
        f"WITH {latest_cte('purchase_items')}, {latest_cte('reviews')}, {_RATINGS} "
        "SELECT product_id, average_rating, CAST(floor(average_rating) AS INTEGER) AS full_stars, "
        "CASE WHEN average_rating > floor(average_rating) THEN 1 ELSE 0 END AS half_stars, "
        "5 - CAST(floor(average_rating) AS INTEGER) - CASE WHEN average_rating > floor(average_rating) THEN 1 ELSE 0 END "
        "AS empty_stars FROM ratings"
    ),
    "category_bestsellers": (
        f"WITH {latest_cte('products')}, p AS (SELECT CAST(category AS BIGINT) AS category_id, id AS product_id, "
        "sales_count FROM li_products WHERE is_active AND category IS NOT NULL "
        "AND CAST(category AS BIGINT) IN (SELECT id FROM lake_categories)) "
        "SELECT category_id, product_id, sales_count, CAST(rank AS INTEGER) AS rank, "
        "CAST((rank - 1) // 20 + 1 AS INTEGER) AS page FROM (SELECT *, row_number() OVER (PARTITION BY category_id "
        "ORDER BY sales_count DESC, product_id) AS rank FROM p)"
    ),
    "latest_reviews": (
        f"WITH {latest_cte('reviews')}, {_REVIEWS_RANKED} SELECT product_id, review_id, CAST(pos AS INTEGER) AS rank, "
        "rating, comment, created_date FROM rk WHERE pos <= 5"
    ),
    "review_pages": (
        f"WITH {latest_cte('reviews')}, {latest_cte('users')}, {_REVIEWS_RANKED} SELECT product_id, review_id, "
        "CAST((pos - 1) // 20 + 1 AS INTEGER) AS page, CAST(pos AS INTEGER) AS position, u.username, rating, comment "
        "FROM rk LEFT JOIN li_users u ON u.id = rk.user_id"
    ),
    "order_history": (
        f"WITH {latest_cte('purchases')} SELECT d.\"user\" AS user_id, d.id AS delivery_id, "
        "CAST(row_number() OVER (PARTITION BY d.\"user\" ORDER BY d.created_date DESC NULLS LAST, d.id DESC) AS INTEGER) "
        "AS position, d.status, d.city, d.street, d.street_number, d.created_date, p.total_price "
        "FROM deliveries d LEFT JOIN li_purchases p ON p.id = d.purchase"
    ),
    "active_categories": (
        f"WITH {latest_cte('categories')} SELECT {_id('id')} AS id, title, description, is_main_category, "
        f"{_id('parent_category')} AS parent_category FROM li_categories WHERE is_active"
    ),
    "category_descendants": (
        f"WITH RECURSIVE {latest_cte('categories')}, "
        f"e AS (SELECT DISTINCT {_id('parent_category')} AS parent, {_id('id')} AS child FROM li_categories "
        "WHERE parent_category IS NOT NULL), "
        "walk(category_id, descendant_id, depth, path) AS (SELECT parent, child, 1, [parent, child] FROM e "
        "UNION ALL SELECT w.category_id, e.child, w.depth + 1, list_append(w.path, e.child) FROM walk w "
        "JOIN e ON e.parent = w.descendant_id WHERE NOT list_contains(w.path, e.child)) "
        "SELECT category_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth FROM walk "
        "WHERE category_id <> descendant_id GROUP BY 1, 2"
    ),
}


def _quality_sql() -> dict[str, str]:
    from shoplake.operators.quality import HISTORY_NAMES, declared_not_null_checks, table_name

    ents = ("users", "categories", "products", "purchases", "purchase_items", "reviews")
    ctes = [history_cte(e) for e in ents]
    ctes += [f"raw_{e} AS (SELECT source_file AS dwh_file_path, strptime({_STAMP}, '%Y%m%d%H%M%S') "
             f"AS dwh_batch_datetime FROM lake_{e})" for e in ents]
    ctes += [f"conform_{e} AS (SELECT * FROM t_{e})" for e in ents]
    ctes += [f"{HISTORY_NAMES[e]} AS (SELECT * FROM h_{e})" for e in ents]
    ctes.append(_INTEGRATED_TAIL)
    ctes += [f"scd2_users AS ({scd2_select('h_users')})", "scd2_categories AS (SELECT * FROM scd2_c)",
             "scd2_products AS (SELECT * FROM scd2_p)"]
    with_ = "WITH " + ", ".join(ctes) + " "
    nulls = " UNION ALL ".join(
        f"SELECT '{table_name(l, n)}' AS table_name, '{c}' AS column_name, '{s}' AS severity, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {table_name(l, n)}"
        for l, n, c, s in declared_not_null_checks())
    uniques = " UNION ALL ".join(
        f"SELECT '{HISTORY_NAMES[e]}' AS table_name, 'dwh_sk' AS column_name, 'unique' AS \"check\", 'error' AS severity, "
        f"CAST((SELECT count(*) FROM (SELECT dwh_sk FROM {HISTORY_NAMES[e]} WHERE dwh_sk IS NOT NULL GROUP BY 1 "
        f"HAVING count(*) > 1)) AS BIGINT) AS failures" for e in ents)
    dup_parts = [f"SELECT '{HISTORY_NAMES[e]}' AS table_name, 'dwh_sk' AS column_name, dwh_sk AS value, "
                 f"count(*) AS occurrences FROM {HISTORY_NAMES[e]} WHERE dwh_sk IS NOT NULL GROUP BY dwh_sk "
                 f"HAVING count(*) > 1" for e in ents]
    dup_parts += [
        "SELECT 'scd1_reviews', 'purchase_item_id', purchase_item_id, count(*) FROM h_reviews WHERE dwh_is_latest = 1 "
        "AND purchase_item_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1",
        "SELECT 'carts', 'user_id', CAST(user_id AS VARCHAR), count(*) FROM carts WHERE user_id IS NOT NULL "
        "GROUP BY 3 HAVING count(*) > 1",
        "SELECT 'deliveries', 'purchase', CAST(purchase AS VARCHAR), count(*) FROM deliveries "
        "WHERE purchase IS NOT NULL GROUP BY 3 HAVING count(*) > 1",
    ]
    return {
        "null_checks": with_ + nulls,
        "quality_report": with_ + "SELECT table_name, column_name, 'not_null' AS \"check\", severity, failures FROM ("
                          + nulls + ") UNION ALL " + uniques,
        "duplicate_key_checks": with_ + "SELECT table_name, column_name, value, CAST(occurrences AS BIGINT) "
                                "AS occurrences FROM (" + " UNION ALL ".join(dup_parts) + ")",
    }


_INTEGRATED_TAIL = _INTEGRATED[len(history_cte("products") + ", " + history_cte("categories") + ", "):]

_RULES = (
    f"WITH {latest_cte('users')}, {latest_cte('categories')}, {latest_cte('products')}, {latest_cte('reviews')} "
    "SELECT 'lake_users' AS table_name, CAST(id AS VARCHAR) AS row_id, 'negative_tokens' AS rule FROM li_users "
    "WHERE available_tokens < 0 "
    "UNION ALL SELECT 'delivery_addresses', CAST(\"user\" AS VARCHAR), 'too_many_addresses' FROM delivery_addresses "
    "GROUP BY \"user\" HAVING count(*) > 3 "
    "UNION ALL SELECT 'deliveries', CAST(id AS VARCHAR), 'unknown_status' FROM deliveries "
    "WHERE status NOT IN ('Collecting', 'Prepared', 'Shipped', 'Delivered', 'Cancelled') "
    "UNION ALL SELECT 'lake_categories', CAST(id AS VARCHAR), 'main_with_parent' FROM li_categories "
    "WHERE is_main_category AND parent_category IS NOT NULL "
    "UNION ALL SELECT 'lake_products', CAST(id AS VARCHAR), 'price_below_1' FROM li_products WHERE price < 1 "
    "UNION ALL SELECT 'lake_products', CAST(id AS VARCHAR), 'stock_below_1' FROM li_products WHERE stock < 1 "
    "UNION ALL SELECT 'lake_reviews', CAST(id AS VARCHAR), 'rating_out_of_range' FROM li_reviews "
    "WHERE rating < 0 OR rating > 5 "
    "UNION ALL SELECT 'lake_reviews', CAST(id AS VARCHAR), 'comment_too_long' FROM li_reviews "
    "WHERE length(comment) > 300"
)


def _orphans_sql() -> str:
    from shoplake.operators.quality import SHOP_LINKS

    lake = ("users", "categories", "products", "purchases", "purchase_items", "reviews")
    ctes = ", ".join(latest_cte(e) for e in lake)
    child = {f"lake_{e}": f"li_{e}" for e in lake}
    parts = []
    for c, fk, p in SHOP_LINKS:
        col = f'"{fk}"'
        parts.append(
            f"SELECT '{c}' AS child_table, '{fk}' AS child_column, CAST(id AS VARCHAR) AS child_id, "
            f"CAST(CAST({col} AS BIGINT) AS VARCHAR) AS missing_key FROM {child.get(c, c)} "
            f"WHERE {col} IS NOT NULL AND CAST({col} AS BIGINT) NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)")
    return f"WITH {ctes} " + " UNION ALL ".join(parts)


QUALITY_SQL = {**_quality_sql(), "domain_rule_violations": _RULES, "orphan_references": _orphans_sql()}


_REQ = ("req AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn "
        "FROM shop_requests) WHERE rn = 1)")

REQUEST_SQL = {
    "replay_carts": (
        f"WITH {_REQ}, co AS (SELECT user_id, max((ts, request_id)) AS p FROM req WHERE action = 'checkout' GROUP BY 1), "
        "rm AS (SELECT user_id, product_id, max((ts, request_id)) AS p FROM req WHERE action = 'cart_remove' "
        "AND product_id IS NOT NULL GROUP BY 1, 2) "
        "SELECT a.user_id, a.product_id, CAST(sum(a.quantity) AS BIGINT) AS quantity FROM req a "
        "LEFT JOIN co ON co.user_id = a.user_id LEFT JOIN rm ON rm.user_id = a.user_id AND rm.product_id = a.product_id "
        "WHERE a.action = 'cart_add' AND a.product_id IS NOT NULL AND a.quantity >= 1 "
        "AND (co.p IS NULL OR (a.ts, a.request_id) > co.p) AND (rm.p IS NULL OR (a.ts, a.request_id) > rm.p) "
        "GROUP BY 1, 2 HAVING sum(a.quantity) >= 1"
    ),
    "check_stock": (
        f"WITH {_REQ}, {latest_cte('products')} SELECT r.request_id, r.user_id, r.product_id, r.quantity, "
        "CASE WHEN r.product_id IS NULL OR r.quantity IS NULL THEN 'missing_field' WHEN r.quantity < 1 THEN "
        "'not_positive' WHEN r.product_id NOT IN (SELECT id FROM lake_products) THEN 'unknown_product' "
        "WHEN r.quantity > p.stock THEN 'over_stock' ELSE 'accepted' END AS status FROM req r "
        "LEFT JOIN li_products p ON p.id = r.product_id WHERE r.action = 'cart_add'"
    ),
    "owned_requests": (
        f"WITH {_REQ}, {latest_cte('purchase_items')}, {latest_cte('purchases')}, "
        "own AS (SELECT i.id AS item_id, p.\"user\" AS owner FROM li_purchase_items i JOIN li_purchases p "
        "ON p.id = i.purchase) "
        "SELECT r.request_id, r.action, r.user_id, COALESCE(o.owner = r.user_id, false) AS owned FROM req r "
        "LEFT JOIN own o ON o.item_id = r.purchase_item_id WHERE r.action IN ('review_put', 'review_delete') "
        "UNION ALL SELECT r.request_id, r.action, r.user_id, COALESCE(a.\"user\" = r.user_id, false) FROM req r "
        "LEFT JOIN delivery_addresses a ON a.id = r.address_id WHERE r.action IN ('address_remove', 'checkout')"
    ),
}


def _iso(c: str) -> str:
    ts = _utc(c)
    return (f"CASE WHEN {ts} IS NULL THEN NULL ELSE strftime({ts}, '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN '' ELSE '.' || strftime({ts}, '%f') END || 'Z' END")


_EXTRACT = (
    f"ex AS (SELECT id, \"user\", total_price, is_invalid, {_iso('created_date')} AS created_date, "
    f"{_iso('updated_date')} AS updated_date, is_auto_generated, {_iso('generated_date')} AS generated_date, "
    f"{_utc('updated_date')} AS _o FROM li_purchases)"
)
_RESULTS_TYPE = ('[{"id":"BIGINT","user":"BIGINT","total_price":"DOUBLE","is_invalid":"BOOLEAN",'
                 '"created_date":"VARCHAR","updated_date":"VARCHAR","is_auto_generated":"BOOLEAN",'
                 '"generated_date":"VARCHAR"}]')

LAKE_IO_SQL = {
    "extract_changed_rows": f"WITH {latest_cte('purchases')}, {_EXTRACT} SELECT * EXCLUDE (_o) FROM ex",
    "extract_page": (
        f"WITH {latest_cte('purchases')}, {_EXTRACT}, o AS (SELECT *, row_number() OVER (ORDER BY _o, id) AS rn, "
        "count(*) OVER () AS total_count FROM ex) SELECT * EXCLUDE (_o, rn, total_count), CAST(rn AS INTEGER) "
        "AS position, CAST(total_count AS BIGINT) AS total_count FROM o WHERE rn <= 50"
    ),
    "flatten_api_pages": (
        "WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn "
        "FROM api_responses WHERE entity = 'purchases') WHERE rn = 1), "
        "p AS (SELECT *, json_valid(body) AS v FROM r), "
        "k AS (SELECT *, v AND COALESCE(CASE WHEN v THEN json_extract_string(body, '$.success') = 'true' END, false) "
        "AND status_code BETWEEN 200 AND 299 AS ok FROM p), "
        "runs AS (SELECT run_stamp FROM k GROUP BY 1 HAVING bool_and(ok)), "
        "x AS (SELECT run_stamp, page, unnest(from_json(json_extract(body, '$.data.results'), "
        f"'{_RESULTS_TYPE}')) AS e FROM k WHERE run_stamp IN (SELECT run_stamp FROM runs)) "
        "SELECT run_stamp, page, e.* FROM x"
    ),
}


def _build_counts_sql(views: bool) -> str:
    ents = ("users", "categories", "products", "purchases", "purchase_items", "reviews")
    from shoplake.operators.quality import HISTORY_NAMES

    ctes = [history_cte(e) for e in ents if e not in ("products", "categories")] + [_INTEGRATED]
    counts = {HISTORY_NAMES[e]: f"h_{e}" for e in ents}
    counts.update({"scd1_reviews": "(SELECT * FROM h_reviews WHERE dwh_is_latest = 1)",
                   "scd2_users": f"({scd2_select('h_users')})", "scd2_categories": "scd2_c",
                   "integrated_products": "integrated", "scd2_products": "scd2_p",
                   "purchase_data": f"({_purchase_data(False).split(' WITH ', 1)[-1]})",
                   "products_summary": "(SELECT * FROM scd2_p WHERE dwh_is_latest = 1)",
                   "daily_sales": "(SELECT DISTINCT generated_date FROM h_purchases WHERE dwh_is_latest = 1)",
                   "monthly_sales": "(SELECT DISTINCT date_trunc('month', generated_datetime) FROM h_purchases "
                                    "WHERE dwh_is_latest = 1)"})
    pd_ctes = _purchase_data(False)[len("WITH "):].split(" SELECT wp.* EXCLUDE")[0]
    pd_sel = "SELECT wp.* EXCLUDE" + _purchase_data(False).split(" SELECT wp.* EXCLUDE", 1)[1]
    counts["purchase_data"] = f"({pd_sel})"
    with_ = "WITH " + pd_ctes + ", " + history_cte("users") + ", " + history_cte("reviews") + " "
    if not views:
        return with_ + " UNION ALL ".join(
            f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {src}" for n, src in counts.items())
    from shoplake.plans.build import VIEW_SOURCES

    parts = []
    for v, src in VIEW_SOURCES.items():
        if src == "next_week_sales":
            parts.append(f"SELECT '{v}' AS view_name, CAST(7 AS BIGINT) AS row_count")
        else:
            parts.append(f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {counts[src]}")
    return with_ + " UNION ALL ".join(parts)


BUILD_SQL = {
    "warehouse_build": _build_counts_sql(False),
    "publish_views": _build_counts_sql(True),
    "export_csv": "SELECT view_name, row_count AS rows_written FROM (" + _build_counts_sql(True) + ")",
}


GENERATE_SQL = {
    "assign_round_robin": (
        "WITH c AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM (SELECT DISTINCT id FROM "
        "lake_purchase_items)), p AS (SELECT id AS parent_id, row_number() OVER (ORDER BY id) - 1 AS j FROM "
        "(SELECT DISTINCT id FROM lake_products)) SELECT c.id, p.parent_id FROM c JOIN p "
        "ON p.j = c.i % (SELECT count(*) FROM p)"
    ),
}


_SCALED = ("total_transactions_count", "last_day_sales", "last_7_days_sales", "last_14_days_sales",
           "last_30_days_sales")
_FEATURE_BASE = (
    f"WITH daily AS ({_DAILY}), "
    "r AS (SELECT * FROM daily WHERE record_year IN (2024, 2025) AND last_day_sales IS NOT NULL "
    "AND last_7_days_sales IS NOT NULL AND last_14_days_sales IS NOT NULL AND last_30_days_sales IS NOT NULL), "
    "s AS (SELECT *, row_number() OVER (ORDER BY generated_day) AS pos, count(*) OVER () AS n FROM r), "
    "t AS (SELECT *, CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM s), "
    "st AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN COALESCE(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
        for c in _SCALED) + " FROM t WHERE split = 'train'), "
    "f AS (SELECT generated_day, split, " + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _SCALED) + ", "
    "sin(2 * pi() * day_of_the_week / 7) AS day_sin, cos(2 * pi() * day_of_the_week / 7) AS day_cos, "
    "sin(2 * pi() * (record_month - 1) / 12) AS month_sin, cos(2 * pi() * (record_month - 1) / 12) AS month_cos, "
    "is_weekend, last_day_sales AS last_day_raw, total_tokens_spent FROM t, st) "
)

FORECAST_SQL = {
    "forecast_training_set": _FEATURE_BASE + "SELECT * EXCLUDE (last_day_raw) FROM f",
    "naive_forecast_metrics": (
        _FEATURE_BASE + "SELECT avg(power(last_day_raw - total_tokens_spent, 2)) AS mse, "
        "avg(abs(last_day_raw - total_tokens_spent)) AS mae, CAST(count(*) AS BIGINT) AS n_test "
        "FROM f WHERE split = 'test'"
    ),
    "sequence_windows": (
        _FEATURE_BASE + ", w AS (SELECT split, generated_day, total_tokens_spent AS label, "
        "row_number() OVER (PARTITION BY split ORDER BY generated_day) AS p, "
        "list([total_transactions_count, day_sin, day_cos, CAST(is_weekend AS DOUBLE), CAST(last_day_raw AS DOUBLE), "
        "month_sin, month_cos]) OVER (PARTITION BY split ORDER BY generated_day ROWS BETWEEN 30 PRECEDING "
        "AND 1 PRECEDING) AS features FROM f) SELECT split, generated_day, features, label FROM w WHERE p > 30"
    ),
}


def _category_sales_sql() -> str:
    fact = _purchase_data(True)
    ctes, select = fact[len("WITH "):].split(" SELECT wp.* EXCLUDE", 1)
    return (
        "WITH " + ctes + ", fact AS (SELECT wp.* EXCLUDE" + select + "), "
        "t AS (SELECT f.category_id, p.generated_date AS generated_day, sum(f.price_at_purchase * f.quantity) "
        "AS total_tokens_spent, CAST(count(DISTINCT f.purchase_id) AS BIGINT) AS total_transactions_count "
        "FROM fact f JOIN h_purchases p ON p.id = f.purchase_id AND p.dwh_is_latest = 1 GROUP BY 1, 2) "
        "SELECT category_id, generated_day, CAST(isodow(generated_day) AS INTEGER) AS day_of_the_week, "
        "CAST(month(generated_day) AS INTEGER) AS record_month, CAST(year(generated_day) AS INTEGER) AS record_year, "
        "CASE WHEN isodow(generated_day) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend, total_tokens_spent, "
        "lag(total_tokens_spent) OVER w AS last_day_sales, "
        "sum(total_tokens_spent) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS last_7_days_sales, "
        "sum(total_tokens_spent) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS last_14_days_sales, "
        "sum(total_tokens_spent) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS last_30_days_sales, "
        "total_transactions_count FROM t WINDOW w AS (PARTITION BY category_id ORDER BY generated_day)"
    )


_COHORTS = (
    f"WITH {history_cte('purchases')}, "
    "bought AS (SELECT \"user\" AS customer, CAST(date_trunc('month', generated_datetime) AS DATE) AS month, total_price, "
    "CAST(min(date_trunc('month', generated_datetime)) OVER (PARTITION BY \"user\") AS DATE) AS cohort_month "
    "FROM h_purchases WHERE dwh_is_latest = 1) "
    "SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, "
    "(SELECT count(DISTINCT customer) FROM bought b WHERE b.cohort_month = bought.cohort_month) AS cohort_size, "
    "count(DISTINCT customer) AS buyers, sum(total_price) AS tokens_spent FROM bought GROUP BY cohort_month, month"
)
_SPEND = (
    f"WITH {latest_cte('users')}, {latest_cte('purchases')}, {latest_cte('purchase_items')}, "
    "checkouts AS (SELECT * FROM li_purchases WHERE NOT is_auto_generated), "
    "everyone AS (SELECT id AS user_id FROM li_users UNION SELECT \"user\" FROM checkouts), "
    "sums AS (SELECT user_id, (SELECT CAST(total_purchased_amount AS DECIMAL(18,3)) FROM li_users WHERE id = user_id) AS stored_spend, "
    "COALESCE((SELECT sum(CAST(total_price AS DECIMAL(18,3))) FROM checkouts WHERE \"user\" = user_id), 0) AS checkout_spend, "
    "COALESCE((SELECT sum(CAST(price_at_purchase AS DECIMAL(18,3)) * quantity) FROM li_purchase_items i "
    "JOIN checkouts c ON i.purchase = c.id WHERE c.\"user\" = user_id), 0) AS items_spend FROM everyone) "
    "SELECT *, COALESCE(stored_spend = checkout_spend, false) AS spend_matches, checkout_spend = items_spend AS items_match FROM sums"
)
_CREATED = (
    "WITH " + ", ".join(latest_cte(e) for e in _BODY) + ", created AS ("
    + " UNION ALL ".join(f"SELECT '{e}' AS entity, id, {_utc('created_date')} AS created, {_utc('updated_date')} AS updated FROM li_{e}"
                         for e in _BODY)
    + f") SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY created, id) AS position, {_iso('created')} AS created_date, "
    f"{_iso('updated')} AS updated_date FROM created WHERE created >= TIMESTAMP '2025-10-01'"
)
_REVIEWS = (
    f"WITH {history_cte('reviews')}, r AS (SELECT product_id, rating, CASE WHEN length(comment) > 0 THEN length(comment) END AS n "
    "FROM h_reviews WHERE dwh_is_latest = 1), "
    "q AS (SELECT *, quantile_cont(n, 0.25) OVER p AS q1, quantile_cont(n, 0.75) OVER p AS q3 FROM r WINDOW p AS (PARTITION BY product_id)) "
    "SELECT product_id, count(*) AS review_count, "
    + ", ".join(f"count(*) FILTER (rating = {n}) AS stars_{n}" for n in range(6))
    + ", count(*) FILTER (rating IS NULL) AS unrated, count(*) FILTER (n < q1 - 1.5 * (q3 - q1)) AS short_outliers, "
    "count(*) FILTER (n > q3 + 1.5 * (q3 - q1)) AS long_outliers FROM q GROUP BY product_id"
)
_VALID = "{0}.dwh_effective_from <= {1} AND {1} < {0}.dwh_effective_to"
_CATEGORY_SALES = (
    f"WITH RECURSIVE {history_cte('categories')}, c AS ({scd2_select('h_categories')}), fact AS ({PURCHASE_DATA_LATEST}), "
    "up AS (SELECT DISTINCT category_id AS origin, created_date AS moment, category_id AS here, [category_id] AS path FROM fact "
    "WHERE category_id IS NOT NULL UNION ALL SELECT origin, moment, p.id, list_append(path, p.id) FROM up "
    f"JOIN c ON c.id = here AND {_VALID.format('c', 'moment')} JOIN c p ON p.id = c.parent_category AND {_VALID.format('p', 'moment')} "
    "WHERE NOT c.is_main_category AND NOT list_contains(path, p.id)), "
    f"tops AS (SELECT origin, moment, here AS top FROM up JOIN c ON c.id = here AND {_VALID.format('c', 'moment')} "
    "WHERE c.is_main_category OR c.parent_category IS NULL OR c.parent_category NOT IN (SELECT id FROM c)) "
    "SELECT CAST(date_trunc('month', generated_datetime) AS DATE) AS generated_month, top AS category_id, "
    "(SELECT title FROM h_categories h WHERE h.id = top AND dwh_is_latest = 1) AS category_title, "
    "CAST(sum(price_at_purchase * quantity) AS DECIMAL(18,3)) AS tokens_spent, count(*) AS items_count "
    "FROM fact LEFT JOIN tops ON origin = category_id AND moment = created_date GROUP BY ALL"
)
_TOGETHER = (
    f"WITH {latest_cte('purchase_items')}, i AS (SELECT DISTINCT purchase, CAST(product AS BIGINT) AS p FROM li_purchase_items WHERE product IS NOT NULL), "
    "n AS (SELECT a.p AS product_id, b.p AS other_id, count(*) AS purchases_together FROM i a JOIN i b ON a.purchase = b.purchase AND a.p <> b.p GROUP BY ALL) "
    "SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY purchases_together DESC, other_id) AS rank FROM n QUALIFY rank <= 5"
)
_RESTATEMENTS = (
    f"WITH {history_cte('purchases')}, months AS (SELECT unnest(generate_series(date_trunc('month', min(dwh_delta_date)), "
    "date_trunc('month', max(dwh_delta_date)), INTERVAL 1 MONTH)) AS m FROM h_purchases), "
    # Every report looks at the whole history again.
    "known AS (SELECT m, h.*, min(dwh_delta_date) OVER (PARTITION BY m, id) >= m AS fresh FROM months JOIN h_purchases h "
    "ON dwh_delta_date < m + INTERVAL 1 MONTH QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY dwh_delta_date DESC) = 1), "
    "sums AS (SELECT m, date_trunc('month', generated_datetime) AS g, sum(total_price) AS total, count(*) AS n, "
    "COALESCE(sum(total_price) FILTER (fresh), 0) AS added FROM known GROUP BY ALL) "
    "SELECT CAST(s.m AS DATE) AS report_month, CAST(s.g AS DATE) AS generated_month, s.total AS total_tokens_spent, s.n AS total_transactions_count, "
    "s.added AS new_tokens, s.total - s.added - COALESCE(b.total, 0) AS corrected_tokens "
    "FROM sums s LEFT JOIN sums b ON b.g = s.g AND b.m = s.m - INTERVAL 1 MONTH"
)
_CANCELLED = (
    f"WITH {latest_cte('purchases')}, {latest_cte('purchase_items')}, {latest_cte('reviews')}, "
    "o AS (SELECT DISTINCT purchase FROM deliveries d WHERE NOT EXISTS (FROM deliveries x WHERE x.purchase = d.purchase AND x.status <> 'Cancelled')), "
    "i AS (SELECT id, purchase FROM li_purchase_items WHERE purchase IN (FROM o)), "
    "gone AS (SELECT 'deliveries' AS table_name, id, purchase FROM deliveries WHERE purchase IN (FROM o) "
    "UNION SELECT 'lake_purchases', id, id FROM li_purchases WHERE id IN (FROM o) UNION SELECT 'lake_purchase_items', id, purchase FROM i "
    "UNION SELECT 'lake_reviews', r.id, i.purchase FROM li_reviews r JOIN i ON r.purchase_item = i.id) "
    "SELECT table_name, CAST(id AS VARCHAR) AS row_id, CAST(purchase AS VARCHAR) AS purchase_id FROM gone"
)
ADDED_SQL = {"remove_cancelled_orders": _CANCELLED, "bought_together": _TOGETHER, "sales_restatements": _RESTATEMENTS, "category_sales": _CATEGORY_SALES, "review_quality": _REVIEWS, "category_daily_sales": _category_sales_sql(), "customer_cohorts": _COHORTS, "reconcile_spend": _SPEND,
             "extract_created_rows": _CREATED}


def oracle_queries() -> dict[str, str]:
    """All reference SQL, by query name."""
    return {**WAREHOUSE_SQL, **SHOP_SQL, **QUALITY_SQL, **REQUEST_SQL, **LAKE_IO_SQL, **BUILD_SQL, **GENERATE_SQL, **FORECAST_SQL, **ADDED_SQL}
