"""Reports on the all-string billing exports, one for each common query pattern on exported tables.

Most are plain Spark SQL. The data is skewed: one account has a large share of all rows. Where plain SQL would
send that account to a single task, the report uses a skew-aware operator instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from docloom.frames import aggregate, materialize, materialize_and_count
from docloom.functions.documents import read_list_strings
from docloom.functions.sql_text import identifier
from docloom.functions.text import as_money, as_quantity, as_time, has_value
from docloom.operators.cubes import cube_counts, cube_distinct_counts
from docloom.operators.graphs import find_roots
from docloom.operators.joins import (
    as_of_join,
    build_complete_grid,
    count_events_in_window,
    lookup_join,
)
from docloom.operators.ordered import SlicedOrder, top_n_per_group
from docloom.operators.profile import paginate_rows
from docloom.operators.quantiles import quantiles_from_counts
from docloom.plans.inputs import exported
from docloom.sources.tables import read_table, table_path

CHANNELS = ("card", "transfer", "debit", "cash")
LATEST_INVOICES = 3
PAGE_SIZE = 50


def invoice_counts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invoices and overdue invoices for each account with at least two invoices."""
    return spark.sql(
        """
        SELECT account_id, sum(invoice_rows) AS row_count, count(*) AS invoices, count_if(overdue) AS overdue_invoices
        FROM (
            SELECT account_id, count(*) AS invoice_rows, bool_or(status = 'overdue') AS overdue
            FROM {invoices} GROUP BY account_id, _id
        )
        GROUP BY account_id HAVING count(*) >= 2
        """,
        invoices=exported(
            spark, data_dir, "flat_invoices", "_id", "account_id", "status"
        ),
    )


def invoice_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts per invoice, including invoices found in only one of the two tables."""
    return spark.sql(
        """
        WITH bills AS (SELECT _id, sum(quantity * unit_price) AS billed FROM {invoices} GROUP BY _id),
             receipts AS (SELECT invoice, sum(amount) AS paid FROM {payments} WHERE invoice != '' GROUP BY invoice)
        SELECT coalesce(_id, invoice) AS invoice_id,
               CASE WHEN invoice IS NULL THEN 'invoices' WHEN _id IS NULL THEN 'payments' ELSE 'both' END AS found_in,
               billed::DECIMAL(38, 2) AS billed,
               paid::DECIMAL(38, 2) AS paid,
               (coalesce(billed, 0) - coalesce(paid, 0))::DECIMAL(38, 2) AS balance
        FROM bills FULL JOIN receipts ON _id = invoice
        """,
        invoices=exported(
            spark,
            data_dir,
            "flat_invoices",
            "_id",
            quantity=as_quantity,
            unit_price=as_money,
        ),
        payments=exported(spark, data_dir, "flat_payments", "invoice", amount=as_money),
    )


def accounts_that_never_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that have an invoice but no successful payment."""
    return spark.sql(
        """
        SELECT _id, name, tier FROM {accounts}
        LEFT SEMI JOIN (SELECT DISTINCT account_id AS invoiced FROM {invoices}) ON _id = invoiced
        LEFT ANTI JOIN (SELECT DISTINCT account_id AS payer FROM {payments} WHERE status = 'paid') ON _id = payer
        """,
        accounts=exported(spark, data_dir, "flat_accounts", "_id", "name", "tier"),
        invoices=exported(spark, data_dir, "flat_invoices", "account_id"),
        payments=exported(spark, data_dir, "flat_payments", "account_id", "status"),
    )


def country_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items and invoices for every country and product category, filling missing pairs with zero."""
    countries = (
        exported(spark, data_dir, "flat_accounts", "country").dropna().distinct()
    )
    products = (
        exported(spark, data_dir, "flat_products", "_id", "category")
        .dropna()
        .distinct()
    )
    line_items = exported(
        spark, data_dir, "flat_invoices", "_id", "country", "product_id"
    )
    sales = aggregate(
        lookup_join(
            line_items.filter("product_id IS NOT NULL"),
            products.toDF("product_id", "category"),
            ["product_id"],
        ),
        ["country", "category"],
        "count(*) AS entry_rows",
        "count(DISTINCT _id) AS invoices",
    )
    grid = build_complete_grid(countries, products.select("category").distinct())
    return grid.join(sales, ["country", "category"], "left").fillna(0)


def payments_within_a_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice, count the payments its account made in the 24 hours after it was issued."""

    def load_events(table: str, time_column: str) -> DataFrame:
        df = (
            exported(spark, data_dir, table, "_id", "account_id", time_column)
            .filter(has_value("account_id"))
            .distinct()
        )
        return df.selectExpr("*", f"{as_time(time_column)} AS moment").filter(
            "moment IS NOT NULL"
        )

    invoices = load_events("flat_invoices", "issued_at")
    payments = load_events("flat_payments", "paid_at")
    counts = count_events_in_window(
        invoices, payments, "account_id", "moment", "INTERVAL 24 HOURS", "payments"
    )
    return counts.selectExpr("_id AS invoice_id", "account_id", "issued_at", "payments")


def list_prices_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line item to the product's list price as of the invoice's issue time."""
    line_items = exported(
        spark, data_dir, "flat_invoices", "_id", "product_id", "issued_at", "unit_price"
    )
    line_items = line_items.filter("product_id != ''").selectExpr(
        "*", f"{as_time('issued_at')} AS moment"
    )
    prices = exported(
        spark, data_dir, "flat_products", "_id", valid_from=as_time, list_price=as_money
    )
    price_columns = ["valid_from", "list_price"]
    joined = as_of_join(
        line_items,
        prices.withColumnRenamed("_id", "product_id"),
        "product_id",
        "moment",
        price_columns,
    )
    return joined.selectExpr(
        "_id AS invoice_id", "product_id", "issued_at", "unit_price", *price_columns
    )


def latest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest invoices, or one row with null invoice columns if it has none."""
    line_items = exported(
        spark, data_dir, "flat_invoices", "_id", "account_id", issued_at=as_time
    )
    invoices = aggregate(
        line_items, ["account_id", "_id AS invoice_id"], "max(issued_at) AS issued_at"
    ).dropna()
    latest = top_n_per_group(
        invoices, ["account_id"], "issued_at DESC, invoice_id", LATEST_INVOICES
    )
    accounts = exported(spark, data_dir, "flat_accounts", "_id", "name").toDF(
        "account_id", "name"
    )
    return accounts.join(latest, "account_id", "left").selectExpr(
        "account_id", "name", "coalesce(rank, 0) AS recency", "invoice_id", "issued_at"
    )


def account_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six set operations on invoice and payment account IDs from a single count per side."""
    return spark.sql(
        """
        WITH sides AS (
            SELECT account_id, count_if(invoiced) AS a, count_if(NOT invoiced) AS b
            FROM (SELECT *, true AS invoiced FROM {invoices} UNION ALL SELECT *, false FROM {payments})
            GROUP BY account_id
        )
        SELECT operation, account_id, copies
        FROM sides LATERAL VIEW explode(map(
            'union', 1, 'union_all', a + b,
            'intersect', least(a, b, 1), 'intersect_all', least(a, b),
            'except', if(b = 0, 1, 0), 'except_all', a - b
        )) AS operation, copies
        WHERE copies > 0
        """,
        invoices=exported(spark, data_dir, "flat_invoices", "account_id"),
        payments=exported(spark, data_dir, "flat_payments", "account_id"),
    )


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root account and depth, flagging accounts whose parent chain reaches a cycle."""
    return find_roots(
        exported(spark, data_dir, "flat_accounts", "_id", "parent_id"),
        "_id",
        "parent_id",
    )


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed rows for paid-tier accounts with an email address and a plausible credit limit."""
    return spark.sql(
        """
        SELECT _id,
               lower(tier) AS tier,
               trim(lower(substring_index(email, '@', -1))) AS email_host,
               credit_limit,
               if(credit_limit >= 5000, 'high', 'low') AS credit_band,
               round(credit_limit / 12, 2)::DECIMAL(14, 2) AS monthly_limit,
               trunc(created_at::DATE, 'month') AS created_month
        FROM {accounts}
        WHERE lower(tier) IN ('plus', 'pro', 'fleet') AND contains(email, '@') AND credit_limit BETWEEN 500 AND 50000
        """,
        accounts=exported(
            spark,
            data_dir,
            "flat_accounts",
            "_id",
            "tier",
            "email",
            credit_limit=as_money,
            created_at=as_time,
        ),
    )


def payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment counts, totals and exact medians over a cube of status, channel and currency."""
    payments = exported(
        spark,
        data_dir,
        "flat_payments",
        "_id",
        "status",
        "channel",
        "currency",
        amount=as_money,
    )
    dimensions = ["status", "channel", "currency"]
    amount_counts = materialize(cube_counts(payments, dimensions, "amount"))
    totals = aggregate(
        amount_counts, ["cell"], "sum(rows) AS row_count", "sum(amount * rows) AS total"
    )
    medians = quantiles_from_counts(
        amount_counts, ["cell"], "amount", "rows", median_amount=0.5
    )
    distinct_counts = cube_distinct_counts(payments, dimensions, "_id", "payments")
    return (
        totals.join(distinct_counts, "cell")
        .join(medians, "cell", "left")
        .selectExpr(
            "cell.*",
            "row_count",
            "payments",
            "CAST(total AS DECIMAL(38, 2)) AS total_amount",
            "median_amount",
        )
    )


def running_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's payments by time, with lag/lead amounts, running and moving totals, and amount rank."""
    allocations = exported(
        spark,
        data_dir,
        "flat_payments",
        "_id",
        "account_id",
        paid_at=as_time,
        amount=as_money,
    )
    allocations = allocations.filter(has_value("account_id")).dropna()
    payments = aggregate(
        allocations,
        ["account_id", "_id AS payment_id", "paid_at"],
        "sum(amount) AS amount",
    )
    payments, row_count = materialize_and_count(payments)

    time_order = SlicedOrder.of(
        payments, ["account_id"], ["paid_at", "payment_id"], total=row_count
    )
    running = time_order.running_sums(payments, payment_no="1", running_total="amount")
    running = time_order.neighbours(
        running, "amount", previous_amount=-1, next_amount=1, before_previous=-2
    )

    negated = payments.selectExpr("account_id", "-amount AS negated")
    ties = aggregate(negated, ["account_id", "negated"], "count(*) AS ties")
    ranks = SlicedOrder.of(
        negated, ["account_id"], ["negated"], total=row_count
    ).running_sums(ties, at_least="ties")
    ranks = ranks.selectExpr(
        "account_id", "-negated AS amount", "at_least - ties + 1 AS amount_rank"
    )

    def cast_money(expr: str, alias: str | None = None) -> str:
        return f"CAST({expr} AS DECIMAL(38, 2)) AS {alias or expr}"

    return running.join(ranks, ["account_id", "amount"]).selectExpr(
        *("account_id", "payment_id", "paid_at", cast_money("amount"), "payment_no"),
        *map(cast_money, ("previous_amount", "next_amount", "running_total")),
        cast_money(
            "amount + coalesce(previous_amount, 0) + coalesce(before_previous, 0)",
            "moving_total",
        ),
        "amount_rank",
    )


def largest_payments_second_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of payment allocations by descending amount, with unparseable amounts last."""
    allocations = exported(
        spark, data_dir, "flat_payments", "_id", "invoice", amount=as_money
    )
    order = [
        desc_nulls_last("amount"),
        asc_nulls_last("_id"),
        asc_nulls_last("invoice"),
    ]
    return paginate_rows(allocations, order, PAGE_SIZE, skip=PAGE_SIZE)


def above_average_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment allocations above their account's mean. Comparing against the total avoids rounding error."""
    allocations = exported(
        spark, data_dir, "flat_payments", "_id", "account_id", amount=as_money
    )
    allocations = allocations.filter(has_value("account_id"))
    account_totals = aggregate(
        allocations, ["account_id"], "sum(amount) AS total", "count(amount) AS shares"
    )
    above_mean = lookup_join(allocations, account_totals, ["account_id"]).filter(
        "amount * shares > total"
    )
    return above_mean.selectExpr(
        "_id", "account_id", "amount", "CAST(total AS DOUBLE) / shares AS account_mean"
    )


def account_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, accounts and first-position occurrences for each tag in the accounts' JSON arrays."""
    tag_lists = exported(spark, data_dir, "flat_accounts", "tags").filter(
        "contains(tags, '[')"
    )
    # Tag lists have low cardinality, so group first and parse each distinct list once.
    tag_lists = aggregate(tag_lists, ["tags"], "count(*) AS holders").withColumn(
        "tags", read_list_strings("tags")
    )
    # Explode each list followed by its distinct elements, which count each account once per tag.
    explode_expr = "posexplode(concat(tags, array_distinct(tags))) AS (place, tag)"
    return aggregate(
        tag_lists.selectExpr("holders", "size(tags) AS length", explode_expr).filter(
            "tag IS NOT NULL"
        ),
        ["tag"],
        "sum(if(place < length, holders, 0)) AS uses",
        "sum(if(place >= length, holders, 0)) AS accounts",
        "sum(if(place = 0, holders, 0)) AS first_uses",
    )


def payments_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts per month and currency, pivoted by channel."""
    allocations = exported(
        spark,
        data_dir,
        "flat_payments",
        "currency",
        "channel",
        paid_at=as_time,
        amount=as_money,
    )
    filters = {name: f"channel = '{name}'" for name in CHANNELS} | {
        "other": f"(channel IN {CHANNELS}) IS NOT TRUE"
    }
    return aggregate(
        allocations.dropna(subset=["paid_at", "amount"]),
        ["trunc(CAST(paid_at AS DATE), 'month') AS paid_month", "currency"],
        *(
            f"CAST(sum(amount) FILTER (WHERE {expr}) AS DECIMAL(38, 2)) AS {name}"
            for name, expr in filters.items()
        ),
    )


def account_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the accounts table to one row per non-null cell."""
    accounts = read_table(spark, table_path(data_dir, "flat_accounts"))
    value_columns = [identifier(name) for name in accounts.columns if name != "_id"]
    return accounts.unpivot("_id", value_columns, "column_name", "cell").filter(
        "cell IS NOT NULL"
    )
