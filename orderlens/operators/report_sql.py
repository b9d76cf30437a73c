"""Reference SQL (DuckDB dialect) stating what each report returns, for tests.

Each constant reads the stored order table registered as a view named ``order_book`` and
returns the same columns, types and rows as the DataFrame report of the same name in
``operators.reports``. Ratios are computed on exact integers (HUGEINT) and rounded once, half
away from zero, because DuckDB would divide decimals as doubles.
"""

from __future__ import annotations

from decimal import Decimal


def _ratio(numerator: str, denominator: str, input_scale: int, scale: int = 2) -> str:
    """SQL for numerator / denominator rounded half away from zero; NULL on a zero denominator."""
    factor = 10**input_scale
    n = f"CAST(({numerator}) * {factor} AS HUGEINT)"
    d = f"CAST(({denominator}) * {factor} AS HUGEINT)"
    rounded = f"((2 * {10**scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    step = Decimal(1).scaleb(-scale)
    value = f"CAST(sign({n}) * sign({d}) * {rounded} AS DECIMAL({38 - scale},0)) * CAST({step} AS DECIMAL({scale},{scale}))"
    return f"CAST(CASE WHEN ({denominator}) = 0 THEN NULL ELSE {value} END AS DECIMAL(38,{scale}))"


# The enriched view as a common table expression.
VIEW_CTE = """
WITH v AS (
  SELECT
    order_number, order_date, ship_date,
    customer_name_index AS customer_id, channel, currency_code, warehouse_code,
    delivery_region_index AS region_id, product_description_index AS product_id,
    order_quantity, unit_price, unit_cost, total_revenue,
    CAST(round(unit_cost * order_quantity, 2) AS DECIMAL(25,2)) AS total_cost,
    CAST(round(total_revenue - unit_cost * order_quantity, 2) AS DECIMAL(26,2)) AS profit,
    CAST(round(total_revenue - unit_cost, 2) AS DECIMAL(18,2)) AS profit_using_pdf_formula,
    CAST(""" + _ratio("total_revenue - unit_cost * order_quantity", "total_revenue", 3, 4) + """ AS DECIMAL(30,4)) AS profit_margin,
    CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS shipping_delay_days,
    CAST(date_trunc('month', order_date) AS DATE) AS month_start,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    strftime(order_date, '%Y-%m') AS sales_month
  FROM order_book
)
"""

REV = "CAST(sum(total_revenue) AS DECIMAL(26,2))"
PRO = "CAST(sum(profit) AS DECIMAL(36,2))"
ORD = "CAST(count(DISTINCT order_number) AS BIGINT)"
QTY = "CAST(sum(order_quantity) AS BIGINT)"
AOV = _ratio("sum(total_revenue)", "count(DISTINCT order_number)", 2)
MAR = _ratio("100 * sum(profit)", "sum(total_revenue)", 2)
DAVG = _ratio("sum(shipping_delay_days)", "count(*)", 0)
DMIN = "min(shipping_delay_days)"
DMAX = "max(shipping_delay_days)"


def _grouped(key: str, columns: str, order: str, limit: int | None = None, having: str = "") -> str:
    tail = f" LIMIT {limit}" if limit is not None else ""
    group_filter = f" HAVING {having}" if having else ""
    return f"{VIEW_CTE}SELECT {key}, {columns} FROM v GROUP BY {key}{group_filter} ORDER BY {order}{tail}"


def _global(columns: str) -> str:
    return f"{VIEW_CTE}SELECT {columns} FROM v"


TOTAL_REVENUE_SQL = _global(f"{REV} AS total_revenue")
TOTAL_ORDERS_SQL = _global(f"{ORD} AS total_orders")
AVERAGE_ORDER_VALUE_SQL = _global(f"{AOV} AS average_order_value")
TOTAL_PROFIT_SQL = _global(f"{PRO} AS total_profit")
OVERALL_MARGIN_SQL = _global(f"{MAR} AS overall_profit_margin_pct")

TOP_CUSTOMERS_BY_REVENUE_SQL = _grouped(
    "customer_id", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_revenue DESC, customer_id", 10
)
TOP_CUSTOMERS_BY_PROFIT_SQL = _grouped(
    "customer_id",
    f"{ORD} AS total_orders, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "total_profit DESC, customer_id",
    10,
)
CUSTOMER_LIFETIME_VALUE_SQL = _grouped(
    "customer_id",
    f"{ORD} AS lifetime_orders, {REV} AS revenue_clv, {PRO} AS profit_clv, {AOV} AS avg_order_value",
    "revenue_clv DESC, customer_id",
)
HIGH_REVENUE_LOW_MARGIN_SQL = (
    VIEW_CTE
    + """, c AS (
  SELECT customer_id, """ + ORD + """ AS total_orders, """ + REV + """ AS revenue, """ + PRO + """ AS profit,
         """ + _ratio("sum(profit)", "sum(total_revenue)", 2, 6) + """ AS margin
  FROM v GROUP BY customer_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank,
            row_number() OVER (ORDER BY margin ASC NULLS FIRST, customer_id) AS margin_rank,
            count(*) OVER () AS customers
  FROM c
)
SELECT customer_id, total_orders, revenue AS total_revenue, profit AS total_profit,
       CAST(round(100 * margin, 2) AS DECIMAL(38,2)) AS profit_margin_pct
FROM r
WHERE revenue_rank <= ceil(customers / 4.0) AND margin_rank <= ceil(customers / 4.0)
ORDER BY total_revenue DESC, customer_id"""
)
LAPSED_CUSTOMERS_SQL = (
    VIEW_CTE
    + """, c AS (
  SELECT customer_id, max(order_date) AS last_order_date, """ + ORD + """ AS total_orders, """ + REV + """ AS lifetime_revenue
  FROM v GROUP BY customer_id
)
SELECT customer_id, last_order_date,
       CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM v)) AS INTEGER) AS days_since_last_order,
       total_orders, lifetime_revenue
FROM c ORDER BY days_since_last_order DESC, lifetime_revenue DESC, customer_id LIMIT 10"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = _grouped(
    "product_id",
    f"{ORD} AS total_orders, {QTY} AS total_quantity_sold, {REV} AS total_revenue",
    "total_revenue DESC, product_id",
    10,
)
TOP_PRODUCTS_BY_PROFIT_SQL = _grouped(
    "product_id",
    f"{ORD} AS total_orders, {QTY} AS total_quantity_sold, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "total_profit DESC, product_id",
    10,
)
TOP_PRODUCTS_BY_QUANTITY_SQL = _grouped(
    "product_id",
    f"{QTY} AS total_quantity_sold, {ORD} AS total_orders, {REV} AS total_revenue",
    "total_quantity_sold DESC, product_id",
    10,
)
_MARGIN_COLUMNS = f"{ORD} AS total_orders, {REV} AS total_revenue, {PRO} AS total_profit, {MAR} AS profit_margin_pct"
HIGHEST_MARGIN_PRODUCTS_SQL = _grouped(
    "product_id", _MARGIN_COLUMNS, "profit_margin_pct DESC NULLS LAST, product_id", 10, "sum(total_revenue) > 0"
)
LOWEST_MARGIN_PRODUCTS_SQL = _grouped(
    "product_id", _MARGIN_COLUMNS, "profit_margin_pct ASC NULLS FIRST, product_id", 10, "sum(total_revenue) > 0"
)

CHANNEL_REVENUE_SQL = _grouped("channel", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_revenue DESC, channel")
CHANNEL_PROFIT_SQL = _grouped("channel", f"{ORD} AS total_orders, {PRO} AS total_profit", "total_profit DESC, channel")
CHANNEL_ORDER_VALUE_SQL = _grouped(
    "channel", f"{ORD} AS total_orders, {AOV} AS average_order_value", "average_order_value DESC, channel"
)
CHANNEL_MARGIN_SQL = _grouped(
    "channel",
    f"{REV} AS total_revenue, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "profit_margin_pct DESC NULLS LAST, channel",
)
CHANNEL_REVENUE_SHARE_SQL = (
    VIEW_CTE
    + """, c AS (SELECT channel, """ + REV + """ AS total_revenue FROM v GROUP BY channel)
SELECT channel, total_revenue, """ + _ratio("100 * total_revenue", "(SELECT sum(total_revenue) FROM c)", 2) + """ AS revenue_contribution_pct
FROM c ORDER BY revenue_contribution_pct DESC NULLS LAST, channel"""
)

WAREHOUSE_ORDERS_SQL = _grouped("warehouse_code", f"{ORD} AS total_orders", "total_orders DESC, warehouse_code")
WAREHOUSE_REVENUE_SQL = _grouped(
    "warehouse_code", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_revenue DESC, warehouse_code"
)
WAREHOUSE_PROFIT_SQL = _grouped(
    "warehouse_code",
    f"{ORD} AS total_orders, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "total_profit DESC, warehouse_code",
)
WAREHOUSE_SHIPPING_TIME_SQL = _grouped(
    "warehouse_code", f"{ORD} AS total_orders, {DAVG} AS avg_shipping_delay_days", "avg_shipping_delay_days DESC, warehouse_code"
)
SLOWEST_WAREHOUSES_SQL = _grouped(
    "warehouse_code",
    f"{ORD} AS total_orders, {DAVG} AS avg_shipping_delay_days, {DMAX} AS max_shipping_delay_days",
    "avg_shipping_delay_days DESC, max_shipping_delay_days DESC, warehouse_code",
    5,
)
SHIPPING_DELAY_SUMMARY_SQL = _global(
    f"{DAVG} AS avg_shipping_delay_days, {DMIN} AS min_shipping_delay_days, {DMAX} AS max_shipping_delay_days"
)
SLOWEST_REGIONS_SQL = _grouped(
    "region_id",
    f"{ORD} AS total_orders, {DAVG} AS avg_shipping_delay_days, {DMAX} AS max_shipping_delay_days",
    "avg_shipping_delay_days DESC, total_orders DESC, region_id",
    10,
)
SLOWEST_CUSTOMERS_SQL = _grouped(
    "customer_id",
    f"{ORD} AS total_orders, {DAVG} AS avg_shipping_delay_days, {DMAX} AS max_shipping_delay_days",
    "avg_shipping_delay_days DESC, total_orders DESC, customer_id",
    10,
)
WAREHOUSE_DELAY_SPREAD_SQL = _grouped(
    "warehouse_code",
    f"{ORD} AS total_orders, {DAVG} AS avg_shipping_delay_days, {DMIN} AS min_shipping_delay_days, "
    f"{DMAX} AS max_shipping_delay_days",
    "avg_shipping_delay_days DESC, warehouse_code",
)

# Shipping-delay bands, in band order; the first takes negative delays too.
_BAND = """CASE WHEN shipping_delay_days <= 3 THEN '0-3 days'
                WHEN shipping_delay_days <= 7 THEN '4-7 days'
                WHEN shipping_delay_days <= 14 THEN '8-14 days'
                ELSE '15+ days' END"""
_BAND_RANK = """CASE WHEN shipping_delay_days <= 3 THEN 0 WHEN shipping_delay_days <= 7 THEN 1
                     WHEN shipping_delay_days <= 14 THEN 2 ELSE 3 END"""
ORDER_VALUE_BY_DELAY_SQL = (
    VIEW_CTE
    + f"""SELECT delay_bucket, total_orders, avg_order_value, total_revenue FROM (
  SELECT {_BAND} AS delay_bucket, {_BAND_RANK} AS band,
         CAST(count(*) AS BIGINT) AS total_orders,
         {_ratio("sum(total_revenue)", "count(*)", 2)} AS avg_order_value,
         {REV} AS total_revenue
  FROM v GROUP BY 1, 2) ORDER BY band"""
)

TOP_REGIONS_BY_REVENUE_SQL = _grouped(
    "region_id", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_revenue DESC, region_id", 10
)
TOP_REGIONS_BY_PROFIT_SQL = _grouped(
    "region_id",
    f"{ORD} AS total_orders, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "total_profit DESC, region_id",
    10,
)
TOP_REGIONS_BY_ORDERS_SQL = _grouped(
    "region_id", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_orders DESC, total_revenue DESC, region_id", 10
)
TOP_REGIONS_BY_ORDER_VALUE_SQL = _grouped(
    "region_id", f"{ORD} AS total_orders, {AOV} AS average_order_value", "average_order_value DESC, region_id", 10
)
TOP_REGIONS_BY_MARGIN_SQL = _grouped(
    "region_id", _MARGIN_COLUMNS, "profit_margin_pct DESC NULLS LAST, region_id", 10, "sum(total_revenue) > 0"
)

MONTHLY_REVENUE_SQL = _grouped("sales_month", f"{ORD} AS total_orders, {REV} AS monthly_revenue", "sales_month")
MONTHLY_PROFIT_SQL = _grouped(
    "sales_month", f"{ORD} AS total_orders, {PRO} AS monthly_profit, {MAR} AS monthly_profit_margin_pct", "sales_month"
)
BEST_MONTH_SQL = _grouped(
    "sales_month", f"{ORD} AS total_orders, {REV} AS monthly_revenue", "monthly_revenue DESC, sales_month", 1
)
MONTH_OVER_MONTH_SQL = (
    VIEW_CTE
    + """, m AS (SELECT sales_month, """ + REV + """ AS monthly_revenue FROM v GROUP BY sales_month),
p AS (SELECT *, lag(monthly_revenue) OVER (ORDER BY sales_month) AS previous_month_revenue FROM m)
SELECT sales_month, monthly_revenue, previous_month_revenue,
       """ + _ratio("100 * (monthly_revenue - previous_month_revenue)", "previous_month_revenue", 2) + """ AS mom_revenue_growth_pct
FROM p ORDER BY sales_month"""
)
CUMULATIVE_REVENUE_SQL = (
    VIEW_CTE
    + """, m AS (SELECT sales_month, """ + REV + """ AS monthly_revenue FROM v GROUP BY sales_month)
SELECT sales_month, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(36,2))
         AS cumulative_revenue
FROM m ORDER BY sales_month"""
)

MONTHLY_CHANNEL_REVENUE_SQL = _grouped(
    "sales_month, channel",
    f"{ORD} AS total_orders, {REV} AS total_revenue, {PRO} AS total_profit",
    "sales_month, channel",
)
QUARTERLY_REVENUE_PROFIT_SQL = _grouped(
    "order_year, order_quarter",
    f"{ORD} AS total_orders, {REV} AS total_revenue, {PRO} AS total_profit, {MAR} AS profit_margin_pct",
    "order_year, order_quarter",
)
REVENUE_BY_CURRENCY_SQL = _grouped(
    "currency_code", f"{ORD} AS total_orders, {REV} AS total_revenue", "total_revenue DESC, currency_code"
)
WAREHOUSE_DELAY_BANDS_SQL = (
    VIEW_CTE
    + f"""SELECT warehouse_code, delay_bucket, total_orders, total_revenue FROM (
  SELECT warehouse_code, {_BAND} AS delay_bucket, {_BAND_RANK} AS band,
         CAST(count(*) AS BIGINT) AS total_orders, {REV} AS total_revenue
  FROM v GROUP BY 1, 2, 3) ORDER BY warehouse_code, band"""
)
CUSTOMER_SCORECARD_SQL = (
    VIEW_CTE
    + """SELECT customer_id, """ + ORD + """ AS lifetime_orders, """ + REV + """ AS revenue_clv, """ + PRO + """ AS profit_clv,
       """ + AOV + """ AS avg_order_value, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM v)) AS INTEGER) AS days_since_last_order,
       """ + DAVG + """ AS avg_shipping_delay_days
FROM v GROUP BY customer_id ORDER BY revenue_clv DESC, customer_id"""
)
PRODUCT_MONTHLY_SALES_SQL = _grouped(
    "product_id, sales_month",
    f"{QTY} AS total_quantity_sold, {ORD} AS total_orders, {REV} AS total_revenue",
    "product_id, sales_month",
)

_VIEW_COLUMNS = """order_number, order_date, ship_date, customer_id, channel, currency_code, warehouse_code,
  region_id, product_id, order_quantity, unit_price, unit_cost, total_revenue, total_cost, profit,
  profit_using_pdf_formula, profit_margin, shipping_delay_days, month_start, order_year, order_quarter"""
ENRICHED_VIEW_SQL = f"{VIEW_CTE}SELECT {_VIEW_COLUMNS} FROM v"
VIEW_TOTAL_COST_SQL = f"{VIEW_CTE}SELECT order_number, total_cost FROM v"
VIEW_PROFIT_SQL = f"{VIEW_CTE}SELECT order_number, profit FROM v"
VIEW_LITERAL_PROFIT_SQL = f"{VIEW_CTE}SELECT order_number, profit_using_pdf_formula FROM v"
VIEW_PROFIT_MARGIN_SQL = f"{VIEW_CTE}SELECT order_number, profit_margin FROM v"
VIEW_SHIPPING_DELAY_SQL = f"{VIEW_CTE}SELECT order_number, shipping_delay_days FROM v"
VIEW_MONTH_START_SQL = f"{VIEW_CTE}SELECT order_number, month_start FROM v"
VIEW_YEAR_QUARTER_SQL = f"{VIEW_CTE}SELECT order_number, order_year, order_quarter FROM v"

IMPORTED_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS imported_rows FROM order_book"
ORDER_DATE_RANGE_SQL = "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM order_book"
VIEW_PREVIEW_SQL = f"{VIEW_CTE}SELECT {_VIEW_COLUMNS} FROM v ORDER BY order_number LIMIT 5"

# Customers per month, those who also ordered the calendar month before, and the retention rate.
CUSTOMER_MONTHLY_RETENTION_SQL = """WITH cm AS (
  SELECT DISTINCT customer_name_index AS customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_book
), per AS (
  SELECT c.m, count(*) AS active, count(p.customer_id) AS returning
  FROM cm c LEFT JOIN cm p ON p.customer_id = c.customer_id AND p.m = CAST(c.m - INTERVAL 1 MONTH AS DATE)
  GROUP BY c.m
)
SELECT strftime(a.m, '%Y-%m') AS sales_month, CAST(a.active AS BIGINT) AS active_customers,
  CAST(a.returning AS BIGINT) AS returning_customers, CAST(coalesce(b.active, 0) AS BIGINT) AS previous_month_customers,
  """ + _ratio("100 * a.returning", "coalesce(b.active, 0)", 0) + """ AS retention_pct
FROM per a LEFT JOIN per b ON b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE) ORDER BY sales_month"""

# Totals for every subset of the four dimensions.
SALES_CUBE_SQL = f"""{VIEW_CTE}SELECT order_year, channel, region_id, warehouse_code, {ORD} AS total_orders, {REV} AS total_revenue,
  {PRO} AS total_profit, {MAR} AS profit_margin_pct
FROM v GROUP BY CUBE (order_year, channel, region_id, warehouse_code)"""

# Each order at the latest rate stated for its day or before.
MONTHLY_DOLLAR_REVENUE_SQL = f"""{VIEW_CTE}, daily AS (
  SELECT currency_code, rate_date, arg_max(usd_rate, rate_id) AS usd_rate FROM exchange_rates WHERE usd_rate IS NOT NULL GROUP BY ALL
), converted AS (
  SELECT v.*, CASE WHEN v.currency_code = 'USD' THEN 1 ELSE d.usd_rate END::DECIMAL(10,6) AS rate
  FROM v ASOF LEFT JOIN daily d ON v.currency_code = d.currency_code AND v.order_date >= d.rate_date
)
SELECT sales_month, count(*) AS total_orders, count(*) FILTER (WHERE rate IS NULL) AS unconverted_orders,
  CAST(coalesce(sum(round(total_revenue * rate, 2)), 0) AS DECIMAL(38,2)) AS revenue_usd,
  CAST(coalesce(sum(round(profit * rate, 2)), 0) AS DECIMAL(38,2)) AS profit_usd
FROM converted GROUP BY sales_month ORDER BY sales_month"""

# Orders outside three quartile distances of their product and currency.
UNUSUAL_UNIT_REVENUE_SQL = f"""{VIEW_CTE}, r AS (
  SELECT order_number, product_id, currency_code, CAST({_ratio("total_revenue", "order_quantity", 2, 4)} AS DECIMAL(18,4)) AS unit_revenue
  FROM v WHERE order_quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, currency_code ORDER BY unit_revenue) AS place,
    count(*) OVER (PARTITION BY product_id, currency_code) AS orders FROM r
), quartiles AS (
  SELECT product_id, currency_code, min(unit_revenue) FILTER (WHERE 4 * place >= orders) AS q1,
    min(unit_revenue) FILTER (WHERE 4 * place >= 3 * orders) AS q3
  FROM ranked GROUP BY ALL
), limits AS (
  SELECT product_id, currency_code, CAST(q1 - 3 * (q3 - q1) AS DECIMAL(22,4)) AS lower_limit, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(22,4)) AS upper_limit
  FROM quartiles
)
SELECT order_number, product_id, currency_code, unit_revenue, lower_limit, upper_limit
FROM r JOIN limits USING (product_id, currency_code) WHERE unit_revenue < lower_limit OR unit_revenue > upper_limit"""
