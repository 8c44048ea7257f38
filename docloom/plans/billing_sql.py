"""Straightforward DuckDB SQL equivalents of the billing reports."""

from docloom.functions.text import (
    ISO_TIMESTAMP_PATTERN,
    MONEY_PATTERN,
    QUANTITY_PATTERN,
)


def _safe_cast(column: str, pattern: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS {type_name}) END"


def _cast_money(column: str) -> str:
    return _safe_cast(column, MONEY_PATTERN, "DECIMAL(14, 2)")


def _cast_timestamp(column: str) -> str:
    return _safe_cast(
        column,
        ISO_TIMESTAMP_PATTERN.replace("T[0-9]{2}", "T([01][0-9]|2[0-3])"),
        "TIMESTAMP",
    )


_HAS_ACCOUNT = "account_id NOT IN ('', 'None')"

INVOICE_COUNTS_BY_ACCOUNT = """
SELECT account_id, count(*) AS row_count, count(DISTINCT _id) AS invoices,
       count(DISTINCT _id) FILTER (WHERE status = 'overdue') AS overdue_invoices
FROM flat_invoices GROUP BY account_id HAVING count(DISTINCT _id) >= 2
"""

INVOICE_BALANCES = f"""
WITH bills AS (
    SELECT _id, sum({_safe_cast("quantity", QUANTITY_PATTERN, "DECIMAL(20, 0)")} * {_cast_money("unit_price")}) AS billed
    FROM flat_invoices GROUP BY _id
), receipts AS (
    SELECT invoice, sum({_cast_money("amount")}) AS paid FROM flat_payments WHERE invoice <> '' GROUP BY invoice
)
SELECT coalesce(_id, invoice) AS invoice_id,
       CASE WHEN _id = invoice THEN 'both' WHEN _id IS NULL THEN 'payments' ELSE 'invoices' END AS found_in,
       billed, paid, coalesce(billed, 0) - coalesce(paid, 0) AS balance
FROM bills FULL JOIN receipts ON _id = invoice
"""

ACCOUNTS_THAT_NEVER_PAID = """
SELECT _id, name, tier FROM flat_accounts a
WHERE EXISTS (SELECT 1 FROM flat_invoices WHERE account_id = a._id)
  AND NOT EXISTS (SELECT 1 FROM flat_payments WHERE account_id = a._id AND status = 'paid')
"""

COUNTRY_CATEGORY_GRID = """
WITH sales AS (
    SELECT i._id, country, category
    FROM flat_invoices i JOIN (SELECT DISTINCT _id, category FROM flat_products) p ON p._id = product_id
)
SELECT c.country, k.category, count(_id) AS entry_rows, count(DISTINCT _id) AS invoices
FROM (SELECT DISTINCT country FROM flat_accounts) c
JOIN (SELECT DISTINCT category FROM flat_products) k ON c.country IS NOT NULL AND k.category IS NOT NULL
LEFT JOIN sales s ON s.country = c.country AND s.category = k.category
GROUP BY ALL
"""

PAYMENTS_WITHIN_A_DAY = f"""
WITH i AS (SELECT DISTINCT _id, account_id, issued_at, {_cast_timestamp("issued_at")} AS t FROM flat_invoices),
     p AS (SELECT DISTINCT _id, account_id, paid_at, {_cast_timestamp("paid_at")} AS t FROM flat_payments)
SELECT i._id AS invoice_id, i.account_id, issued_at, count(p._id) AS payments
FROM i LEFT JOIN p ON p.account_id = i.account_id AND p.t >= i.t AND p.t < i.t + INTERVAL 24 HOUR
WHERE i.t IS NOT NULL AND i.{_HAS_ACCOUNT} GROUP BY ALL
"""

LIST_PRICES_AT_ISSUE = f"""
WITH prices AS (
    SELECT _id, {_cast_timestamp("valid_from")} AS since, max({_cast_money("list_price")}) AS price FROM flat_products GROUP BY ALL
), entries AS (
    SELECT *, coalesce({_cast_timestamp("issued_at")}, '-infinity') AS t FROM flat_invoices WHERE product_id <> ''
)
SELECT e._id AS invoice_id, product_id, issued_at, unit_price, since AS valid_from, price AS list_price
FROM entries e ASOF LEFT JOIN (SELECT * FROM prices WHERE since IS NOT NULL AND price IS NOT NULL) p
  ON p._id = product_id AND t >= since
"""

LATEST_INVOICES = f"""
WITH ranked AS (
    SELECT account_id, _id, max({_cast_timestamp("issued_at")}) AS t,
           row_number() OVER (PARTITION BY account_id ORDER BY t DESC, _id) AS place
    FROM flat_invoices GROUP BY account_id, _id HAVING t IS NOT NULL
)
SELECT a._id AS account_id, name, coalesce(place, 0)::INT AS recency, r._id AS invoice_id, t AS issued_at
FROM flat_accounts a LEFT JOIN ranked r ON r.account_id = a._id AND place <= 3
"""

ACCOUNT_SET_OPERATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{operation.lower().replace(" ", "_")}' AS operation, account_id, count(*) AS copies
    FROM (SELECT account_id FROM flat_invoices {operation} SELECT account_id FROM flat_payments) GROUP BY account_id"""
    for operation in (
        "UNION",
        "UNION ALL",
        "INTERSECT",
        "INTERSECT ALL",
        "EXCEPT",
        "EXCEPT ALL",
    )
)

ACCOUNT_HIERARCHY = """
WITH RECURSIVE below AS (
    SELECT _id, _id AS root_id, 0 AS depth FROM flat_accounts a
    WHERE NOT EXISTS (SELECT 1 FROM flat_accounts WHERE _id = a.parent_id)
    UNION ALL
    SELECT a._id, root_id, depth + 1 FROM flat_accounts a JOIN below ON a.parent_id = below._id
)
SELECT _id, root_id, depth, root_id IS NULL AS reaches_loop FROM flat_accounts LEFT JOIN below USING (_id)
"""

CLEANED_ACCOUNTS = f"""
SELECT _id, lower(tier) AS tier, trim(lower(string_split(email, '@')[-1]), ' ') AS email_host, credit AS credit_limit,
       if(credit >= 5000, 'high', 'low') AS credit_band,
       ((((credit * 100)::BIGINT + 6) // 12) * 0.01)::DECIMAL(14, 2) AS monthly_limit,
       date_trunc('month', {_cast_timestamp("created_at")})::DATE AS created_month
FROM (SELECT *, {_cast_money("credit_limit")} AS credit FROM flat_accounts)
WHERE lower(tier) IN ('plus', 'pro', 'fleet') AND email LIKE '%@%' AND credit BETWEEN 500 AND 50000
"""

PAYMENT_CUBE = f"""
SELECT grouping(status, channel, currency)::INT AS grouping_mask, status, channel, currency,
       count(*) AS row_count, count(DISTINCT _id) AS payments,
       sum({_cast_money("amount")}) AS total_amount, median(({_cast_money("amount")})::DOUBLE) AS median_amount
FROM flat_payments GROUP BY CUBE (status, channel, currency) HAVING count(*) > 0
"""

RUNNING_PAYMENTS = f"""
WITH payments AS (
    SELECT account_id, _id, {_cast_timestamp("paid_at")} AS t, sum({_cast_money("amount")}) AS total
    FROM flat_payments WHERE {_HAS_ACCOUNT} GROUP BY ALL
)
SELECT account_id, _id AS payment_id, t AS paid_at, total AS amount, row_number() OVER w AS payment_no,
       lag(total) OVER w AS previous_amount, lead(total) OVER w AS next_amount,
       sum(total) OVER w AS running_total, sum(total) OVER (w ROWS 2 PRECEDING) AS moving_total,
       rank() OVER (PARTITION BY account_id ORDER BY total DESC) AS amount_rank
FROM payments WHERE t IS NOT NULL AND total IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY t, _id)
"""

LARGEST_PAYMENTS_SECOND_PAGE = f"""
SELECT row_number() OVER (ORDER BY number DESC NULLS LAST, _id, invoice NULLS LAST) AS row_no,
       _id, invoice, number AS amount
FROM (SELECT *, {_cast_money("amount")} AS number FROM flat_payments) QUALIFY row_no BETWEEN 51 AND 100
"""

ABOVE_AVERAGE_PAYMENTS = f"""
SELECT _id, account_id, number AS amount, avg(number) OVER w AS account_mean
FROM (SELECT *, {_cast_money("amount")} AS number FROM flat_payments WHERE {_HAS_ACCOUNT})
WINDOW w AS (PARTITION BY account_id) QUALIFY number * count(number) OVER w > sum(number) OVER w
"""

ACCOUNT_TAG_COUNTS = """
WITH lists AS (SELECT _id, CASE WHEN json_valid(tags) THEN json_extract(tags, '$[*]') END AS items FROM flat_accounts),
     uses AS (SELECT _id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
SELECT json_extract_string(item, '$') AS tag, count(*) AS uses, count(DISTINCT _id) AS accounts,
       count(*) FILTER (WHERE place = 1) AS first_uses
FROM uses WHERE json_type(item) = 'VARCHAR' GROUP BY ALL
"""

PAYMENTS_BY_CHANNEL = f"""
SELECT date_trunc('month', t)::DATE AS paid_month, currency,
       sum(if(channel = 'card', number, NULL)) AS card, sum(if(channel = 'transfer', number, NULL)) AS transfer,
       sum(if(channel = 'debit', number, NULL)) AS debit, sum(if(channel = 'cash', number, NULL)) AS cash,
       sum(if(channel IN ('card', 'transfer', 'debit', 'cash'), NULL, number)) AS other
FROM (SELECT *, {_cast_timestamp("paid_at")} AS t, {_cast_money("amount")} AS number FROM flat_payments)
WHERE t IS NOT NULL AND number IS NOT NULL GROUP BY ALL
"""

ACCOUNT_CELLS = "SELECT * FROM flat_accounts UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (_id))))"
