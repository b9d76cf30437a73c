"""Reference SQL (DuckDB dialect) stating what the extract typing and validation return, for tests.

The constants read ``order_extract``, ``load_batches`` and ``order_book`` registered as views and
return the same rows as the DataFrame jobs that type, validate and deduplicate extract lines.
"""

from __future__ import annotations

from orderlens.functions.parsing import CENTURY_PIVOT, MONTH_ABBREVIATIONS
from orderlens.operators.batches import LATE_AFTER_MONTHS
from orderlens.schema import AMOUNT_COLUMNS, DATE_COLUMNS, EXTRACT_FIELD_NAMES, INTEGER_COLUMNS, ORDER_VALUE_COLUMNS, TEXT_LIMITS


def _clean(field: str) -> str:
    return f"trim({field}, ' \t\r\n')"


def _present(field: str) -> str:
    clean = _clean(field)
    return f"(CASE WHEN upper({clean}) IN ('', '\\N', 'NULL') THEN NULL ELSE {clean} END)"


def _date(field: str) -> str:
    text = _present(field)
    pattern = "^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    months = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
    day = f"CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER)"
    month = f"list_position([{months}], upper(regexp_extract({text}, '{pattern}', 2)))"
    yy = f"CAST(regexp_extract({text}, '{pattern}', 3) AS INTEGER)"
    year = f"(CASE WHEN {yy} < {CENTURY_PIVOT} THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    iso = f"printf('%04d-%02d-%02d', {year}, {month}, {day})"
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') AND {month} IS NOT NULL THEN TRY_CAST({iso} AS DATE) END)"


def _integer(field: str) -> str:
    text = _present(field)
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def _amount(field: str, precision: int, scale: int) -> str:
    text = _present(field)
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({text} AS DECIMAL({precision},{scale})) END)"


TRIMMED_TEXT_SQL = f"""SELECT batch_id, line_number, {_clean('order_number')} AS order_number, {_clean('channel')} AS channel,
  {_clean('currency_code')} AS currency_code, {_clean('warehouse_code')} AS warehouse_code FROM order_extract"""

TYPED_DATES_SQL = f"""SELECT batch_id, line_number, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date
FROM order_extract"""

TYPED_INTEGERS_SQL = f"""SELECT batch_id, line_number, {_integer('customer_name_index')} AS customer_name_index,
  {_integer('delivery_region_index')} AS delivery_region_index,
  {_integer('product_description_index')} AS product_description_index, {_integer('order_quantity')} AS order_quantity
FROM order_extract"""

TYPED_AMOUNTS_SQL = f"""SELECT batch_id, line_number, {_amount('unit_price', 14, 2)} AS unit_price,
  {_amount('total_unit_cost', 14, 3)} AS unit_cost, {_amount('total_revenue', 16, 2)} AS total_revenue
FROM order_extract"""


def _typed_cte(lines: str) -> str:
    """Every line with typed values and a validity flag."""
    return f"""WITH t AS (
  SELECT batch_id, line_number, order_number AS delivered_order_number, corrupt_line,
    {_present('order_number')} AS order_number, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date,
    {_integer('customer_name_index')} AS customer_name_index, {_present('channel')} AS channel,
    {_present('currency_code')} AS currency_code, {_present('warehouse_code')} AS warehouse_code,
    {_integer('delivery_region_index')} AS delivery_region_index,
    {_integer('product_description_index')} AS product_description_index,
    {_integer('order_quantity')} AS order_quantity, {_amount('unit_price', 14, 2)} AS unit_price,
    {_amount('total_unit_cost', 14, 3)} AS unit_cost, {_amount('total_revenue', 16, 2)} AS total_revenue
  FROM {lines}
), checked AS (
  SELECT *, (corrupt_line IS NULL AND order_number IS NOT NULL AND length(order_number) <= 30
    AND order_date IS NOT NULL AND ship_date IS NOT NULL AND customer_name_index IS NOT NULL
    AND channel IS NOT NULL AND length(channel) <= 50 AND currency_code IS NOT NULL AND length(currency_code) <= 10
    AND warehouse_code IS NOT NULL AND length(warehouse_code) <= 20 AND delivery_region_index IS NOT NULL
    AND product_description_index IS NOT NULL AND order_quantity IS NOT NULL AND unit_price IS NOT NULL
    AND unit_cost IS NOT NULL AND total_revenue IS NOT NULL) AS valid
  FROM t
)
"""


_TYPED_CTE = _typed_cte("order_extract")

_VALUES = """order_number, order_date, ship_date, customer_name_index, channel, currency_code, warehouse_code,
  delivery_region_index, product_description_index, order_quantity, unit_price, unit_cost, total_revenue"""

VALID_LINES_SQL = f"{_TYPED_CTE}SELECT batch_id, line_number, {_VALUES} FROM checked WHERE valid"

# Rejected lines by key; the wording of the reasons is the job's own.
REJECTED_LINE_KEYS_SQL = f"{_TYPED_CTE}SELECT batch_id, line_number, delivered_order_number AS order_number FROM checked WHERE NOT valid"

UNIQUE_ORDERS_SQL = f"""{_TYPED_CTE}, ranked AS (
  SELECT c.*, row_number() OVER (
    PARTITION BY c.order_number ORDER BY b.received_at NULLS LAST, c.batch_id, c.line_number) AS pick
  FROM checked c LEFT JOIN load_batches b USING (batch_id) WHERE c.valid
)
SELECT {_VALUES}, batch_id, line_number FROM ranked WHERE pick = 1"""

# The order table after adding the kept orders not stored yet (load time left out).
MERGED_ORDERS_SQL = f"""SELECT {_VALUES} FROM order_book
UNION ALL
SELECT {_VALUES} FROM ({UNIQUE_ORDERS_SQL}) k WHERE k.order_number NOT IN (SELECT order_number FROM order_book)"""

BATCH_CHECK_SQL = """SELECT b.batch_id, b.file_name, b.declared_rows, CAST(coalesce(n.lines_read, 0) AS BIGINT) AS lines_read,
  b.declared_rows = coalesce(n.lines_read, 0) AS matches,
  CASE WHEN first_value(b.batch_id) OVER (PARTITION BY b.file_name ORDER BY b.received_at, b.batch_id) <> b.batch_id
       THEN first_value(b.batch_id) OVER (PARTITION BY b.file_name ORDER BY b.received_at, b.batch_id) END AS redelivery_of
FROM load_batches b LEFT JOIN (SELECT batch_id, count(*) AS lines_read FROM order_extract GROUP BY batch_id) n USING (batch_id)
ORDER BY b.batch_id"""

# Per-file log of a load applying files in arrival order on top of order_book.
LOAD_LOG_SQL = f"""{_TYPED_CTE}, arrival AS (
  SELECT c.*, b.received_at FROM checked c JOIN load_batches b USING (batch_id)
), firsts AS (
  SELECT order_number, min(struct_pack(r := received_at, b := batch_id, l := line_number)) AS first_line
  FROM arrival WHERE valid GROUP BY order_number
), inserted AS (
  SELECT a.batch_id, count(*) AS lines_inserted FROM arrival a JOIN firsts f
    ON a.order_number = f.order_number AND a.batch_id = f.first_line.b AND a.line_number = f.first_line.l
  WHERE a.valid AND a.order_number NOT IN (SELECT order_number FROM order_book)
  GROUP BY a.batch_id
)
SELECT b.batch_id, CAST(count(a.line_number) AS BIGINT) AS lines_read,
  CAST(count(a.line_number) FILTER (WHERE a.valid) AS BIGINT) AS lines_valid,
  CAST(count(a.line_number) FILTER (WHERE NOT a.valid) AS BIGINT) AS lines_rejected,
  CAST(coalesce(max(i.lines_inserted), 0) AS BIGINT) AS lines_inserted,
  CAST(count(a.line_number) FILTER (WHERE a.valid) - coalesce(max(i.lines_inserted), 0) AS BIGINT) AS lines_duplicate
FROM load_batches b LEFT JOIN arrival a USING (batch_id) LEFT JOIN inserted i USING (batch_id)
GROUP BY b.batch_id ORDER BY b.batch_id"""

# Monthly totals over order_book plus the kept orders it does not hold.
MERGED_MONTHLY_SUMMARY_SQL = f"""WITH m AS ({MERGED_ORDERS_SQL})
SELECT strftime(order_date, '%Y-%m') AS sales_month, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
  CAST(sum(total_revenue) AS DECIMAL(26,2)) AS monthly_revenue,
  CAST(sum(round(total_revenue - unit_cost * order_quantity, 2)) AS DECIMAL(36,2)) AS monthly_profit
FROM m GROUP BY 1 ORDER BY 1"""

MERGED_MONTHLY_REVENUE_SQL = f"""WITH m AS ({MERGED_ORDERS_SQL})
SELECT strftime(order_date, '%Y-%m') AS sales_month, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
  CAST(sum(total_revenue) AS DECIMAL(26,2)) AS monthly_revenue
FROM m GROUP BY 1 ORDER BY 1"""

# The stored table as it is: a layout rewrite must return exactly these rows.
STORED_ORDERS_SQL = f"SELECT {_VALUES}, created_at FROM order_book"

# Kept orders the stored table does not hold, with the line each came from.
NEW_KEPT_ORDERS_SQL = f"""SELECT * FROM ({UNIQUE_ORDERS_SQL}) k
WHERE k.order_number NOT IN (SELECT order_number FROM order_book)"""


def _rule_checks() -> list[tuple[str, str]]:
    """(reason, SQL condition over order_extract) for every validation rule, in rule order."""
    rules = [("line does not have 13 fields", "corrupt_line IS NOT NULL")]
    for name in ORDER_VALUE_COLUMNS:
        source = AMOUNT_COLUMNS[name][0] if name in AMOUNT_COLUMNS else name
        text = _present(source)
        rules.append((f"{source} is missing", f"{text} IS NULL"))
        if name in TEXT_LIMITS:
            limit = TEXT_LIMITS[name]
            rules.append((f"{source} is longer than {limit} characters", f"length({text}) > {limit}"))
        elif name in DATE_COLUMNS:
            rules.append((f"{source} is not a d-Mon-yy calendar date", f"{text} IS NOT NULL AND {_date(source)} IS NULL"))
        elif name in INTEGER_COLUMNS:
            rules.append((f"{source} is not an unsigned integer within int", f"{text} IS NOT NULL AND {_integer(source)} IS NULL"))
        else:
            _, precision, scale = AMOUNT_COLUMNS[name]
            rules.append((
                f"{source} is not an amount that fits decimal({precision},{scale})",
                f"{text} IS NOT NULL AND {_amount(source, precision, scale)} IS NULL",
            ))
    return rules


# Rejected lines per file and broken rule; a line breaking several rules counts under each.
REJECTED_REASONS_SQL = "WITH r AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT batch_id, '{reason}' AS reason FROM order_extract WHERE {condition}" for reason, condition in _rule_checks()
) + """
)
SELECT r.batch_id, b.file_name, r.reason, CAST(count(*) AS BIGINT) AS rejected_lines
FROM r JOIN load_batches b USING (batch_id) GROUP BY r.batch_id, b.file_name, r.reason ORDER BY r.batch_id, r.reason"""

# Valid lines per file, with those ordered more than LATE_AFTER_MONTHS months before the file's extract date.
LATE_LINES_SQL = f"""WITH v AS ({VALID_LINES_SQL}), a AS (
  SELECT v.batch_id, count(*) AS valid_lines,
    count(*) FILTER (WHERE v.order_date < b.extract_date - INTERVAL {LATE_AFTER_MONTHS} MONTH) AS late_lines,
    sum(v.total_revenue) FILTER (WHERE v.order_date < b.extract_date - INTERVAL {LATE_AFTER_MONTHS} MONTH) AS late_revenue,
    min(v.order_date) AS oldest_order_date,
    count(*) FILTER (WHERE v.order_date > b.extract_date) AS future_lines
  FROM v JOIN load_batches b USING (batch_id) GROUP BY v.batch_id
)
SELECT b.batch_id, b.file_name, b.extract_date, CAST(coalesce(a.valid_lines, 0) AS BIGINT) AS valid_lines,
  CAST(coalesce(a.late_lines, 0) AS BIGINT) AS late_lines, CAST(coalesce(a.late_revenue, 0) AS DECIMAL(26,2)) AS late_revenue,
  a.oldest_order_date, CAST(coalesce(a.future_lines, 0) AS BIGINT) AS future_lines
FROM load_batches b LEFT JOIN a USING (batch_id) ORDER BY b.batch_id"""

_COMPARED = [c for c in ORDER_VALUE_COLUMNS if c != "order_number"]

# Valid lines repeating a stored order number with different values, and the differing columns.
RESENT_ORDER_CHANGES_SQL = f"""WITH v AS ({VALID_LINES_SQL}), d AS (
  SELECT v.batch_id, v.line_number, v.order_number,
    list_filter([{", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL)
      AS changed_fields
  FROM v JOIN order_book s ON v.order_number = s.order_number
)
SELECT * FROM d WHERE len(changed_fields) > 0 ORDER BY batch_id, line_number"""

# All delivered files and their lines, those that wait to be loaded included.
_ALL_LINES = "(SELECT * FROM order_extract UNION ALL SELECT * FROM pending_extract)"
_ALL_BATCHES = "(SELECT * FROM load_batches UNION ALL SELECT * FROM pending_batches)"

# Unpaired lines of each re-delivery and the delivery before it.
REDELIVERY_DIFFERENCES_SQL = f"""WITH pairs AS (
  SELECT file_name, lag(batch_id) OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS old_batch_id, batch_id AS new_batch_id
  FROM {_ALL_BATCHES}
), sides AS (
  SELECT *, 'old' AS found_in, old_batch_id AS batch_id FROM pairs WHERE old_batch_id IS NOT NULL
  UNION ALL SELECT *, 'new', new_batch_id FROM pairs WHERE old_batch_id IS NOT NULL
), told AS (
  SELECT s.file_name, s.old_batch_id, s.new_batch_id, s.found_in, l.line_number, {_present('order_number')} AS order_number,
    [{", ".join(_present(name) for name in EXTRACT_FIELD_NAMES)}, corrupt_line] AS content
  FROM {_ALL_LINES} l JOIN sides s USING (batch_id)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY new_batch_id, found_in, content ORDER BY line_number) AS use FROM told
), unpaired AS (
  SELECT * FROM numbered n WHERE NOT EXISTS (SELECT 1 FROM numbered o WHERE o.new_batch_id = n.new_batch_id
    AND o.found_in <> n.found_in AND o.content IS NOT DISTINCT FROM n.content AND o.use = n.use)
)
SELECT file_name, old_batch_id, new_batch_id, found_in, line_number, order_number,
  CASE WHEN EXISTS (SELECT 1 FROM unpaired o WHERE o.new_batch_id = u.new_batch_id AND o.found_in <> u.found_in
    AND o.order_number = u.order_number) THEN 'changed' ELSE 'only_here' END AS difference
FROM unpaired u"""

# The stored orders, then the first valid line of every other order in the latest delivery of each file.
CORRECTED_ORDERS_SQL = f"""{_typed_cte(_ALL_LINES)}, counting AS (
  SELECT * FROM {_ALL_BATCHES} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, batch_id DESC) = 1
)
SELECT {_VALUES}, CAST(NULL AS BIGINT) AS batch_id FROM order_book
UNION ALL
SELECT {_VALUES}, batch_id FROM (
  SELECT c.*, row_number() OVER (PARTITION BY order_number ORDER BY received_at, batch_id, line_number) AS pick
  FROM checked c JOIN counting USING (batch_id) WHERE valid AND order_number NOT IN (SELECT order_number FROM order_book)
) WHERE pick = 1"""

# Months of the order table that change when the latest delivery of each file replaces the earlier ones.
RESTATED_MONTHS_SQL = f"""WITH old AS (
  SELECT strftime(order_date, '%Y-%m') AS sales_month, count(*) AS n, sum(total_revenue) AS revenue FROM ({MERGED_ORDERS_SQL}) GROUP BY 1
), new AS (
  SELECT strftime(order_date, '%Y-%m') AS sales_month, count(*) AS n, sum(total_revenue) AS revenue FROM ({CORRECTED_ORDERS_SQL}) GROUP BY 1
)
SELECT sales_month, coalesce(old.n, 0) AS orders_before, coalesce(new.n, 0) AS orders_after,
  CAST(coalesce(old.revenue, 0) AS DECIMAL(26,2)) AS revenue_before, CAST(coalesce(new.revenue, 0) AS DECIMAL(26,2)) AS revenue_after
FROM old FULL JOIN new USING (sales_month)
WHERE old.n IS DISTINCT FROM new.n OR old.revenue IS DISTINCT FROM new.revenue ORDER BY sales_month"""

# Log of all files loaded in arrival order on top of order_book.
SHARED_LOAD_SQL = f"""{_typed_cte(_ALL_LINES)}, firsts AS (
  SELECT batch_id FROM checked JOIN {_ALL_BATCHES} b USING (batch_id)
  WHERE valid AND order_number NOT IN (SELECT order_number FROM order_book)
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY b.received_at, batch_id, line_number) = 1
), files AS (
  SELECT batch_id, received_at, (SELECT count(*) FROM checked c WHERE c.batch_id = b.batch_id) AS lines_read,
    (SELECT count(*) FROM firsts f WHERE f.batch_id = b.batch_id) AS orders_added
  FROM {_ALL_BATCHES} b
)
SELECT batch_id, lines_read, orders_added, CAST((SELECT count(*) FROM order_book)
  + sum(orders_added) OVER (ORDER BY received_at, batch_id) AS BIGINT) AS table_orders
FROM files"""

# The stored row and the valid lines of each order in turn, without those that repeat the values before them.
ORDER_HISTORY_SQL = f"""{_TYPED_CTE}, versions AS (
  SELECT {_VALUES}, NULL AS batch_id, NULL AS line_number, NULL AS received_at, 0 AS delivered FROM order_book
  UNION ALL
  SELECT {_VALUES}, batch_id, line_number, received_at, 1 FROM checked LEFT JOIN load_batches USING (batch_id) WHERE valid
), compared AS (
  SELECT *, row({_VALUES}) IS NOT DISTINCT FROM lag(row({_VALUES})) OVER turns AS repeats FROM versions
  WINDOW turns AS (PARTITION BY order_number ORDER BY delivered, received_at NULLS LAST, batch_id, line_number)
)
SELECT order_number, CAST(row_number() OVER turns AS INTEGER) AS version_number, {", ".join(_COMPARED)}, batch_id, line_number,
  received_at, lead(received_at) OVER turns AS replaced_at
FROM compared WHERE NOT repeats
WINDOW turns AS (PARTITION BY order_number ORDER BY delivered, received_at NULLS LAST, batch_id, line_number)"""
