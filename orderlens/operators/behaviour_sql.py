"""Reference SQL (DuckDB) of the reports on customer behaviour and backlog, over the stored order table."""

BUYING_EPISODES_SQL = """WITH gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_name_index ORDER BY order_date) > 30 AS late FROM order_book
), numbered AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY customer_name_index ORDER BY order_date) AS episode FROM gaps
)
SELECT customer_name_index AS customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(*) AS total_orders, CAST(sum(total_revenue) AS DECIMAL(26,2)) AS total_revenue
FROM numbered GROUP BY customer_name_index, episode"""

TIME_TO_NEXT_ORDER_SQL = """WITH firsts AS (
  SELECT customer_name_index AS c, min(order_date) AS d FROM order_book GROUP BY ALL
), waits AS (
  SELECT c, min(order_date) FILTER (WHERE order_date > d) AS back,
    coalesce(min(order_date) FILTER (WHERE order_date > d), (SELECT max(order_date) FROM order_book)) - d AS days
  FROM firsts JOIN order_book ON c = customer_name_index GROUP BY c, d
), returns AS (
  SELECT days, count(*) AS returned, (SELECT count(*) FROM waits w WHERE w.days >= r.days) AS waiting FROM waits r WHERE back IS NOT NULL GROUP BY days
)
SELECT days, waiting, returned, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS share_returned FROM returns ORDER BY days"""

OPEN_ORDERS_BY_DAY_SQL = """SELECT warehouse_code, open_date, count(*) AS open_orders, CAST(sum(total_revenue) AS DECIMAL(26,2)) AS open_revenue
FROM (
  SELECT warehouse_code, total_revenue, CAST(unnest(generate_series(order_date, ship_date - 1, INTERVAL 1 DAY)) AS DATE) AS open_date
  FROM order_book WHERE ship_date > order_date
) GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH v AS (
  SELECT DISTINCT customer_name_index AS c, product_description_index AS p, order_date AS d FROM order_book
), shared AS (
  SELECT x.p AS product_a, y.p AS product_b, count(DISTINCT x.c) AS shared_customers
  FROM v x JOIN v y ON x.c = y.c AND x.p < y.p AND abs(x.d - y.d) <= 30 GROUP BY ALL
), customers AS (SELECT p, count(DISTINCT c) AS n FROM v GROUP BY p)
SELECT product_a, product_b, shared_customers, shared_customers * (SELECT count(DISTINCT c) FROM v)::DOUBLE / (a.n * b.n) AS lift
FROM shared JOIN customers a ON a.p = product_a JOIN customers b ON b.p = product_b
WHERE shared_customers >= 5 AND shared_customers * (SELECT count(DISTINCT c) FROM v) > a.n * b.n"""

MISTYPED_ORDER_NUMBERS_SQL = r"""WITH fields AS (
  SELECT trim(order_number, E' \t\r\n') AS number, trim(customer_name_index, E' \t\r\n') AS customer FROM order_extract
), delivered AS (
  SELECT number, CAST(customer AS INT) AS customer_id, count(*) AS delivered_lines FROM fields
  WHERE upper(number) NOT IN ('', '\N', 'NULL') AND regexp_full_match(customer, '[0-9]+') AND TRY_CAST(customer AS INT) IS NOT NULL
    AND number NOT IN (SELECT order_number FROM order_book)
  GROUP BY ALL
)
SELECT number AS delivered_number, order_number AS stored_number, customer_id, delivered_lines
FROM delivered JOIN order_book ON customer_id = customer_name_index AND abs(length(number) - length(order_number)) <= 1 AND levenshtein(number, order_number) = 1"""
