"""Reference SQL for DuckDB, stating what the read-only jobs return.

Each constant is one DuckDB query over the snapshot tables registered as views
under their table names.  The tests run the Spark job and the query on the
same tables and compare the rows.  DuckDB differs from Spark in two places the
text spells out: its one-argument ``trim`` strips more than spaces (so
``trim(x, ' ')`` is used), and it upper-cases ``ß`` to ``ẞ`` where Spark gives
``SS``.
"""

from __future__ import annotations


def _date(col: str) -> str:
    """Tolerant date parse of ``col``: four whole-text shapes, real dates only."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d-%b-%Y') AS DATE) END"
    )


def _upper(expr: str) -> str:
    return f"replace(upper({expr}), 'ẞ', 'SS')"


STG_CUSTOMER_CTE = f"""
stg_customer AS (
    SELECT id AS customer_id, trim(custcode, ' ') AS customer_code,
           {_upper("trim(custname, ' ')")} AS customer_name,
           trim(address, ' ') AS address, last_updated
    FROM bronze_customer WHERE custcode IS NOT NULL)"""

STG_INVOICE1_CTE = f"""
stg_invoice1 AS (
    SELECT id AS invoice_id, trim(invno, ' ') AS invoice_no, trim(custcode, ' ') AS customer_code,
           {_date('"date"')} AS invoice_date, last_updated
    FROM bronze_invoice_header WHERE invno IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(invno, ' ')
                               ORDER BY last_updated DESC NULLS FIRST, id DESC NULLS FIRST) = 1)"""

STG_INVOICE2_CTE = f"""
stg_invoice2 AS (
    SELECT id AS invoice_line_id, trim(invno, ' ') AS invoice_no, trim(itemcode, ' ') AS item_code,
           trim(barcodeno, ' ') AS barcode_no, {_upper("trim(itemname, ' ')")} AS item_name,
           qty AS quantity, unitprice AS unit_price, discount, amount,
           {_date('"date"')} AS invoice_date, last_updated
    FROM bronze_invoice_line WHERE invno IS NOT NULL)"""

DIM_CUSTOMER_CTE = """
dim_customer AS (
    SELECT customer_id, customer_code, customer_name, address, last_updated FROM stg_customer
    QUALIFY row_number() OVER (PARTITION BY customer_code
                               ORDER BY last_updated DESC NULLS FIRST, customer_id DESC NULLS FIRST) = 1)"""

DIM_ITEM_CTE = """
dim_item AS (
    SELECT CAST(row_number() OVER (ORDER BY item_code) AS BIGINT) AS item_key, item_code,
           max(barcode_no) AS barcode_no, max(item_name) AS item_name
    FROM stg_invoice2 WHERE item_code IS NOT NULL GROUP BY item_code)"""

FACT_SALES_CTE = """
fact_sales AS (
    SELECT l.invoice_line_id, h.invoice_id, h.invoice_no, h.invoice_date, c.customer_id, c.customer_code,
           i.item_key, l.item_code, l.quantity, l.unit_price, l.discount, l.amount, l.last_updated
    FROM stg_invoice2 l
    JOIN stg_invoice1 h ON l.invoice_no = h.invoice_no
    LEFT JOIN dim_customer c ON h.customer_code = c.customer_code
    LEFT JOIN dim_item i ON l.item_code = i.item_code)"""

MODELS = "WITH " + ",".join(
    [STG_CUSTOMER_CTE, STG_INVOICE1_CTE, STG_INVOICE2_CTE, DIM_CUSTOMER_CTE, DIM_ITEM_CTE, FACT_SALES_CTE]
)

STG_CUSTOMER_SQL = MODELS + "\nSELECT * FROM stg_customer"
STG_INVOICE1_SQL = MODELS + "\nSELECT * FROM stg_invoice1"
STG_INVOICE2_SQL = MODELS + "\nSELECT * FROM stg_invoice2"
DIM_CUSTOMER_SQL = MODELS + "\nSELECT * FROM dim_customer"
DIM_ITEM_SQL = MODELS + "\nSELECT * FROM dim_item"
FACT_SALES_SQL = MODELS + "\nSELECT * FROM fact_sales"

SELECT_RENAME_CUSTOMERS_SQL = """
SELECT id AS customer_id, custcode AS customer_code, custname AS customer_name, address, last_updated
FROM bronze_customer"""

LINES_WITH_INVOICE_NUMBER_SQL = "SELECT * FROM bronze_invoice_line WHERE invno IS NOT NULL"

TRIMMED_CUSTOMER_TEXT_SQL = "SELECT id, trim(custcode, ' ') AS custcode, trim(address, ' ') AS address FROM bronze_customer"

STANDARDIZED_ITEM_NAMES_SQL = f"""
SELECT id, {_upper("trim(itemname, ' ')")} AS item_name FROM bronze_invoice_line"""

PARSED_HEADER_DATES_SQL = f"""
SELECT id, "date", {_date('"date"')} AS invoice_date FROM bronze_invoice_header"""

LATEST_HEADER_CHANGES_SQL = """
SELECT trim(invno, ' ') AS invoice_no, id, custcode, "date", last_updated
FROM invoice_header WHERE invno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(invno, ' ')
                           ORDER BY last_updated DESC NULLS FIRST, id DESC NULLS FIRST) = 1"""

ITEM_SURROGATE_KEYS_SQL = """
SELECT item_code, CAST(row_number() OVER (ORDER BY item_code) AS BIGINT) AS item_key
FROM (SELECT DISTINCT trim(itemcode, ' ') AS item_code FROM bronze_invoice_line WHERE itemcode IS NOT NULL)"""

ITEM_ATTRIBUTES_SQL = MODELS + """
SELECT item_code, max(barcode_no) AS barcode_no, max(item_name) AS item_name
FROM stg_invoice2 WHERE item_code IS NOT NULL GROUP BY item_code"""

HEADER_LINE_JOIN_SQL = MODELS + """
SELECT l.invoice_line_id, l.invoice_no, h.invoice_id, h.invoice_date
FROM stg_invoice2 l JOIN stg_invoice1 h ON l.invoice_no = h.invoice_no"""

CUSTOMER_LOOKUP_SQL = MODELS + """
SELECT h.invoice_id, h.invoice_no, h.customer_code, c.customer_id, c.customer_code AS dim_customer_code
FROM stg_invoice1 h LEFT JOIN dim_customer c ON h.customer_code = c.customer_code"""


# ---------------------------------------------------------------- loads and scans


def _cursor(target: str) -> str:
    """The saved cursor of ``target`` as a timestamp; 1900-01-01 when absent."""
    return (
        "(SELECT coalesce(max(CAST(last_watermark_value AS TIMESTAMP)), TIMESTAMP '1900-01-01 00:00:00') "
        f"FROM load_cursor WHERE upper(table_name) = '{target}')"
    )


def _cursor_text(expr: str) -> str:
    """Saved-cursor text of a timestamp: seconds, plus .ffffff when microseconds are not zero."""
    return (
        f"strftime({expr}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({expr}) % 1000000 <> 0 "
        f"THEN '.' || lpad(CAST(epoch_us({expr}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END"
    )


# (target, source name, source table, bronze table)
_PAIRS = [
    ("CUSTOMER", "customer", "customer_master", "bronze_customer"),
    ("INVOICE1", "invoice1", "invoice_header", "bronze_invoice_header"),
    ("INVOICE2", "invoice2", "invoice_line", "bronze_invoice_line"),
]


def _gated_load(target: str, source: str, bronze: str, lower: str | None = None) -> str:
    """Bronze after a gated load: unchanged on a NULL or repeated batch id, else upserted by id."""
    bound = lower or _cursor(target)
    return f"""
WITH batch AS (SELECT * FROM {source} WHERE last_updated > {bound}),
gate AS (SELECT count(*) = count(id) AND count(id) = count(DISTINCT id) AS ok FROM batch)
SELECT * FROM {bronze} t
WHERE NOT (SELECT ok FROM gate) OR NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
UNION ALL
SELECT * FROM batch WHERE (SELECT ok FROM gate)"""


BRONZE_LOAD_CUSTOMER_SQL = _gated_load("CUSTOMER", "customer_master", "bronze_customer")
BRONZE_LOAD_INVOICE_HEADER_SQL = _gated_load("INVOICE1", "invoice_header", "bronze_invoice_header")
BRONZE_LOAD_INVOICE_LINE_SQL = _gated_load("INVOICE2", "invoice_line", "bronze_invoice_line")
LOOKBACK_HEADER_LOAD_SQL = _gated_load(
    "INVOICE1", "invoice_header", "bronze_invoice_header", f"({_cursor('INVOICE1')} - INTERVAL 3 DAY)"
)

KEYED_HEADER_UPSERT_SQL = f"""
WITH batch AS (SELECT * FROM invoice_header WHERE last_updated > {_cursor('INVOICE1')})
SELECT * FROM bronze_invoice_header t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
UNION ALL SELECT * FROM batch"""

INCREMENTAL_LINE_SCAN_SQL = f"SELECT * FROM invoice_line WHERE last_updated > {_cursor('INVOICE2')}"
SNAPSHOT_CUSTOMER_SCAN_SQL = "SELECT * FROM customer_master"
FOLDED_CUSTOMER_COLUMNS_SQL = """
SELECT id AS "ID", custcode AS "CUSTCODE", custname AS "CUSTNAME", address AS "ADDRESS",
       last_updated AS "LAST_UPDATED", updated_at AS "UPDATED_AT" FROM customer_master"""
LAYER_SCAN_HEADERS_SQL = "SELECT * FROM bronze_invoice_header"
STAGE_HEADER_BATCH_SQL = f"""
SELECT 'STG_INVOICE1_INCREMENTAL' AS stage_table, count(*) AS rows
FROM invoice_header WHERE last_updated > {_cursor('INVOICE1')}"""
APPLY_HEADER_BATCH_SQL = f"""
SELECT 'INVOICE1' AS target_table, count(*) AS rows_loaded
FROM invoice_header WHERE last_updated > {_cursor('INVOICE1')}"""

_GATE_STATS = " UNION ALL ".join(
    f"""SELECT '{t}' AS target, '{s}' AS source_name, {i} AS ord, count(*) AS n,
       count(*) - count(DISTINCT id) - CASE WHEN count(*) > count(id) THEN 1 ELSE 0 END AS dup,
       count(*) - count(id) AS nulls, max(last_updated) AS mx
FROM {src} WHERE last_updated > {_cursor(t)}"""
    for i, (t, s, src, _) in enumerate(_PAIRS)
)

_ATTEMPTS = f"""
WITH g AS ({_GATE_STATS}),
v AS (SELECT *, (n = 0 OR (dup = 0 AND nulls = 0)) AS ok FROM g),
att AS (SELECT *, coalesce(bool_and(ok) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
                  AS attempted FROM v)"""

BATCH_SUMMARY_SQL = f"""
WITH g AS ({_GATE_STATS})
SELECT target AS table_name, n AS rows, n = 0 AS is_empty, mx AS max_cursor FROM g"""

KEY_GATE_SQL = f"""
WITH g AS ({_GATE_STATS})
SELECT source_name AS table_name, n AS rows, dup AS duplicate_keys, nulls AS null_keys,
       n = 0 OR (dup = 0 AND nulls = 0) AS valid,
       CASE WHEN n = 0 THEN ['No new records found']
            WHEN dup = 0 AND nulls = 0 THEN ['Validation passed']
            ELSE list_filter([CASE WHEN dup > 0 THEN CAST(dup AS VARCHAR) || ' duplicate primary keys found in ' || source_name END,
                              CASE WHEN nulls > 0 THEN CAST(nulls AS VARCHAR) || ' null primary keys found in ' || source_name END],
                             lambda x: x IS NOT NULL) END AS messages
FROM g"""

BRONZE_LOAD_ALL_SQL = (
    _ATTEMPTS
    + """
SELECT CASE WHEN ok THEN target ELSE source_name END AS table_name, n AS rows_extracted,
       CASE WHEN ok THEN n ELSE 0 END AS rows_loaded, CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM att WHERE attempted"""
)

SAVED_CURSOR_AFTER_LOAD_SQL = (
    _ATTEMPTS
    + f""",
adv AS (SELECT target, {_cursor_text('mx')} AS val FROM att WHERE attempted AND ok AND n > 0)
SELECT coalesce(c.table_name, adv.target) AS table_name,
       CASE WHEN adv.target IS NULL THEN c.watermark_column ELSE 'LAST_UPDATED' END AS watermark_column,
       coalesce(adv.val, c.last_watermark_value) AS last_watermark_value
FROM load_cursor c FULL OUTER JOIN adv ON upper(c.table_name) = adv.target"""
)

QUARANTINE_LINES_SQL = f"""
WITH batch AS (SELECT * FROM invoice_line WHERE last_updated > {_cursor('INVOICE2')})
SELECT *, 'null_id' AS reason FROM batch WHERE id IS NULL
UNION ALL
SELECT *, 'duplicate_id' AS reason FROM batch
WHERE id IN (SELECT id FROM batch WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"""

STANDALONE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded, {_cursor_text('max(updated_at)')} AS last_value, "
    f"'updated_at' AS load_type FROM {src}"
    for t, _, src, _ in _PAIRS
)

BACKFILL_HEADERS_SQL = """
WITH b AS (SELECT min(last_updated) AS lo FROM invoice_header),
rows AS (SELECT h.*, greatest(0, CAST(ceil((epoch_us(h.last_updated) - epoch_us(b.lo)) / (7 * 86400 * 1000000.0)) AS BIGINT) - 1)
                AS slice FROM invoice_header h, b WHERE h.last_updated IS NOT NULL),
bad AS (SELECT min(slice) AS first_bad FROM (
          SELECT slice FROM rows GROUP BY slice HAVING count(*) > count(id) OR count(id) > count(DISTINCT id))),
kept AS (SELECT * FROM rows WHERE slice < coalesce((SELECT first_bad FROM bad), 9223372036854775807))
SELECT id, invno, custcode, "date", last_updated, updated_at FROM kept
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slice DESC) = 1"""


# ---------------------------------------------------------------- checks


def _not_null(model: str, column: str) -> str:
    return f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS check_name, count(*) - count({column}) AS failures FROM {model}"


def _unique(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {column} FROM {model} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))"
    )


def _relationship(model: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'relationships', count(*) FROM {model} c WHERE c.{column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"
    )


_SILVER_CHECK_ROWS = [
    _not_null("stg_customer", "customer_id"),
    _not_null("stg_customer", "customer_code"),
    _not_null("stg_customer", "customer_name"),
    _unique("stg_customer", "customer_id"),
    _not_null("stg_invoice1", "invoice_id"),
    _not_null("stg_invoice1", "invoice_no"),
    _not_null("stg_invoice1", "customer_code"),
    _unique("stg_invoice1", "invoice_id"),
    _not_null("stg_invoice2", "invoice_line_id"),
    _not_null("stg_invoice2", "invoice_no"),
    _not_null("stg_invoice2", "item_code"),
    _not_null("stg_invoice2", "quantity"),
    _not_null("stg_invoice2", "amount"),
    _unique("stg_invoice2", "invoice_line_id"),
]
_GOLD_CHECK_ROWS = [
    _not_null("dim_customer", "customer_id"),
    _not_null("dim_customer", "customer_code"),
    _not_null("dim_customer", "customer_name"),
    _unique("dim_customer", "customer_id"),
    _not_null("dim_item", "item_key"),
    _not_null("dim_item", "item_code"),
    _not_null("dim_item", "item_name"),
    _unique("dim_item", "item_key"),
    _unique("dim_item", "item_code"),
    _not_null("fact_sales", "invoice_line_id"),
    _not_null("fact_sales", "invoice_no"),
    _not_null("fact_sales", "amount"),
    _unique("fact_sales", "invoice_line_id"),
    _relationship("fact_sales", "customer_id", "dim_customer", "customer_id"),
    _relationship("fact_sales", "item_key", "dim_item", "item_key"),
]


def _report(rows: list[str]) -> str:
    body = "\nUNION ALL ".join(rows)
    return MODELS + f""",
checks AS ({body})
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks"""


QUALITY_REPORT_SQL = _report(_SILVER_CHECK_ROWS + _GOLD_CHECK_ROWS)
SILVER_CHECKS_SQL = _report(_SILVER_CHECK_ROWS)
GOLD_CHECKS_SQL = _report(_GOLD_CHECK_ROWS)

LINE_NOT_NULL_CHECKS_SQL = MODELS + """,
c AS (SELECT 'invoice_line_id' AS column_name, count(*) - count(invoice_line_id) AS failures FROM stg_invoice2
      UNION ALL SELECT 'invoice_no', count(*) - count(invoice_no) FROM stg_invoice2
      UNION ALL SELECT 'item_code', count(*) - count(item_code) FROM stg_invoice2
      UNION ALL SELECT 'quantity', count(*) - count(quantity) FROM stg_invoice2
      UNION ALL SELECT 'amount', count(*) - count(amount) FROM stg_invoice2)
SELECT column_name, CAST(failures AS BIGINT), CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END FROM c"""

REPEATED_CUSTOMER_CODES_SQL = MODELS + """
SELECT customer_code, count(*) AS occurrences FROM stg_customer
WHERE customer_code IS NOT NULL GROUP BY customer_code HAVING count(*) > 1"""

HEADERS_WITHOUT_CUSTOMER_SQL = MODELS + """
SELECT invoice_id, invoice_no, customer_code FROM stg_invoice1 h
WHERE customer_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = h.customer_code)"""

SILVER_REFRESH_SQL = MODELS + """
SELECT 'stg_customer' AS model, count(*) AS rows FROM stg_customer
UNION ALL SELECT 'stg_invoice1', count(*) FROM stg_invoice1
UNION ALL SELECT 'stg_invoice2', count(*) FROM stg_invoice2"""

GOLD_REFRESH_SQL = MODELS + """
SELECT 'dim_customer' AS model, count(*) AS rows FROM dim_customer
UNION ALL SELECT 'dim_item', count(*) FROM dim_item
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

STREAMING_LATEST_CUSTOMER_SQL = f"""
WITH clean AS (
    SELECT id AS customer_id, trim(custcode, ' ') AS customer_code, {_upper("trim(custname, ' ')")} AS customer_name,
           trim(address, ' ') AS address, last_updated
    FROM customer_master WHERE custcode IS NOT NULL)
SELECT * FROM clean
QUALIFY row_number() OVER (PARTITION BY customer_code
                           ORDER BY last_updated DESC NULLS FIRST, customer_id DESC NULLS FIRST) = 1"""


# ---------------------------------------------------------------- diagnostics

ORPHAN_LINES_SQL = MODELS + """
SELECT invoice_line_id, invoice_no, item_code, amount FROM stg_invoice2 l
WHERE NOT EXISTS (SELECT 1 FROM stg_invoice1 h WHERE h.invoice_no = l.invoice_no)"""

UNKNOWN_CUSTOMERS_SQL = MODELS + """,
unknown AS (SELECT * FROM stg_invoice1 h WHERE customer_code IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_code = h.customer_code))
SELECT u.customer_code, count(DISTINCT u.invoice_no) AS invoices, count(l.invoice_line_id) AS lines,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS amount
FROM unknown u LEFT JOIN stg_invoice2 l ON l.invoice_no = u.invoice_no
GROUP BY u.customer_code"""

UNPARSED_DATES_SQL = f"""
SELECT 'INVOICE1' AS source, id, "date" FROM bronze_invoice_header
WHERE "date" IS NOT NULL AND ({_date('"date"')}) IS NULL
UNION ALL
SELECT 'INVOICE2', id, "date" FROM bronze_invoice_line
WHERE "date" IS NOT NULL AND ({_date('"date"')}) IS NULL"""

ITEM_ATTRIBUTE_CONFLICTS_SQL = MODELS + """
SELECT item_code, count(DISTINCT barcode_no) AS barcodes, count(DISTINCT item_name) AS names, count(*) AS lines
FROM stg_invoice2 WHERE item_code IS NOT NULL GROUP BY item_code
HAVING count(DISTINCT barcode_no) > 1 OR count(DISTINCT item_name) > 1"""

REISSUED_INVOICES_SQL = """
WITH r AS (SELECT trim(invno, ' ') AS invoice_no, id, last_updated, trim(custcode, ' ') AS code
           FROM bronze_invoice_header WHERE invno IS NOT NULL),
k AS (SELECT invoice_no, id AS kept_id FROM r
      QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY last_updated DESC NULLS FIRST, id DESC NULLS FIRST) = 1)
SELECT r.invoice_no, count(*) AS versions, max(k.kept_id) AS kept_id, count(DISTINCT r.code) AS customer_codes
FROM r JOIN k ON r.invoice_no = k.invoice_no GROUP BY r.invoice_no HAVING count(*) >= 2"""

CUSTOMER_CODE_COLLISIONS_SQL = MODELS + """,
codes AS (SELECT customer_code, count(*) AS rows FROM stg_customer WHERE customer_code IS NOT NULL GROUP BY customer_code),
k AS (SELECT *, count(*) OVER (PARTITION BY lower(customer_code)) AS variants FROM codes)
SELECT customer_code, CASE WHEN customer_code = '' THEN 'blank' ELSE 'case' END AS kind, rows
FROM k WHERE customer_code = '' OR variants > 1"""

FACT_COVERAGE_SQL = MODELS + """
SELECT (SELECT count(*) FROM stg_invoice2) AS clean_lines, count(*) AS fact_lines,
       (SELECT count(*) FROM stg_invoice2) - count(*) AS lost_lines,
       count(*) - count(customer_id) AS no_customer, count(*) - count(item_key) AS no_item,
       count(*) - count(invoice_date) AS no_date, count(*) - count(amount) AS no_amount
FROM fact_sales"""

MISSED_LATE_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, s.id, max(s.last_updated) AS last_updated FROM {src} s
WHERE s.id IS NOT NULL AND s.last_updated IS NOT NULL AND s.last_updated <= {_cursor(t)}
  AND NOT EXISTS (SELECT 1 FROM {bronze} b WHERE b.id = s.id) GROUP BY s.id"""
    for t, _, src, bronze in _PAIRS
)

DELETED_AT_SOURCE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, b.id, b.last_updated FROM {bronze} b
WHERE NOT EXISTS (SELECT 1 FROM {src} s WHERE s.id = b.id)"""
    for t, _, src, bronze in _PAIRS
)

_COLUMNS = {
    "customer_master": ["id", "custcode", "custname", "address", "last_updated", "updated_at"],
    "invoice_header": ["id", "invno", "custcode", '"date"', "last_updated", "updated_at"],
    "invoice_line": [
        "id", "invno", "itemcode", "barcodeno", "itemname", "qty", "unitprice", "discount", "amount", '"date"',
        "last_updated", "updated_at",
    ],
}


def _change_counts(target: str, source: str, bronze: str) -> str:
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM t.{c}" for c in _COLUMNS[source])
    return f"""SELECT '{target}' AS table_name,
       (SELECT count(*) FROM {source} WHERE last_updated > {_cursor(target)}) AS batch_rows,
       count(*) AS batch_ids,
       count(*) FILTER (WHERE NOT in_target) AS inserted,
       count(*) FILTER (WHERE in_target AND NOT all_same) AS updated,
       count(*) FILTER (WHERE in_target AND all_same) AS unchanged
FROM (SELECT b.id, bool_or(t.id IS NOT NULL) AS in_target, bool_and(coalesce({same}, false)) AS all_same
      FROM (SELECT * FROM {source} WHERE last_updated > {_cursor(target)} AND id IS NOT NULL) b
      LEFT JOIN {bronze} t ON t.id = b.id GROUP BY b.id)"""


MERGE_CHANGE_COUNTS_SQL = " UNION ALL ".join(_change_counts(t, src, bronze) for t, _, src, bronze in _PAIRS)

AUDIT_RUN_SUMMARY_SQL = """
SELECT upper(table_name) AS table_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded, max(end_time) FILTER (WHERE status = 'SUCCESS') AS last_success
FROM load_audit GROUP BY upper(table_name)"""

CURSOR_LAG_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {_cursor(t)} AS saved_cursor, max(last_updated) AS source_max,
       count(*) FILTER (WHERE last_updated > {_cursor(t)}) AS pending_rows,
       count(*) FILTER (WHERE last_updated IS NULL) AS null_cursor_rows FROM {src}"""
    for t, _, src, _ in _PAIRS
)

REPEATED_LINE_ROWS_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT ({", ".join(_COLUMNS["invoice_line"])})) AS versions
FROM invoice_line WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""


# ---------------------------------------------------------------- reports

DAILY_SALES_SQL = MODELS + """
SELECT invoice_date, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(quantity) AS DECIMAL(28,2)) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM fact_sales GROUP BY invoice_date"""

INVOICE_TOTALS_SQL = MODELS + """
SELECT invoice_no, max(invoice_id) AS invoice_id, max(invoice_date) AS invoice_date, max(customer_code) AS customer_code,
       count(*) AS lines, CAST(sum(quantity) AS DECIMAL(28,2)) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(*) - count(amount) AS null_amount_lines
FROM fact_sales GROUP BY invoice_no"""

CUSTOMER_REVENUE_RANK_SQL = MODELS + """,
c AS (SELECT customer_id, max(customer_code) AS customer_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
             count(*) AS lines FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, customer_code, amount, lines, CAST(rank() OVER (ORDER BY amount DESC) AS BIGINT) AS rank FROM c"""

ITEM_SALES_RANK_SQL = MODELS + """,
i AS (SELECT item_key, max(item_code) AS item_code, CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,2)) AS quantity,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount FROM fact_sales WHERE item_key IS NOT NULL GROUP BY item_key),
r AS (SELECT *, CAST(rank() OVER (ORDER BY quantity DESC) AS BIGINT) AS rank FROM i)
SELECT * FROM r WHERE rank <= 20"""

GATE_OFFENDERS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS table_name, id, count(*) AS rows, count(DISTINCT ({", ".join(_COLUMNS[src])})) AS versions,
       min(last_updated) AS first_cursor, max(last_updated) AS last_cursor
FROM {src} WHERE last_updated > {_cursor(t)} GROUP BY id HAVING id IS NULL OR count(*) > 1"""
    for t, s, src, _ in _PAIRS
)

ITEMS_BOUGHT_TOGETHER_SQL = MODELS + """,
basket AS (SELECT DISTINCT invoice_no, item_code FROM fact_sales WHERE item_code IS NOT NULL),
per_item AS (SELECT item_code, count(*) AS n FROM basket GROUP BY item_code)
SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS baskets, any_value(pa.n) AS baskets_a, any_value(pb.n) AS baskets_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT invoice_no) FROM basket) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM basket a JOIN basket b ON a.invoice_no = b.invoice_no AND a.item_code < b.item_code
JOIN per_item pa ON pa.item_code = a.item_code JOIN per_item pb ON pb.item_code = b.item_code
GROUP BY a.item_code, b.item_code HAVING count(*) >= 2"""

CUSTOMER_RETENTION_SQL = MODELS + """,
active AS (SELECT DISTINCT customer_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month
           FROM fact_sales WHERE customer_code IS NOT NULL AND invoice_date IS NOT NULL),
cohort AS (SELECT customer_code, min(month) AS cohort_month FROM active GROUP BY customer_code)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS customers,
       (SELECT count(*) FROM cohort c WHERE c.cohort_month = cohort.cohort_month) AS cohort_size
FROM active JOIN cohort USING (customer_code) GROUP BY cohort_month, month"""

UNBACKED_RETURNS_SQL = MODELS + """,
known AS (SELECT * FROM fact_sales
          WHERE customer_code IS NOT NULL AND item_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL),
balanced AS (SELECT *, CAST(sum(quantity) OVER (PARTITION BY customer_code, item_code ORDER BY invoice_date
                                                RANGE UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS balance FROM known)
SELECT invoice_line_id, customer_code, item_code, invoice_date, quantity, balance FROM balanced WHERE quantity < 0 AND balance < 0"""

CUSTOMER_HISTORY_SQL = MODELS + """,
version AS (
    SELECT *, lag(last_updated) OVER w AS earlier, lead(last_updated) OVER w AS valid_to FROM stg_customer
    WHERE last_updated IS NOT NULL WINDOW w AS (PARTITION BY customer_code ORDER BY last_updated, customer_id))
SELECT v.customer_id, v.customer_code, v.customer_name, v.address,
       CASE WHEN earlier IS NOT NULL THEN v.last_updated END AS valid_from, valid_to,
       count(f.invoice_line_id) AS lines, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(28,2)) AS amount
FROM version v LEFT JOIN fact_sales f ON f.customer_code = v.customer_code AND f.invoice_date IS NOT NULL
 AND (earlier IS NULL OR f.invoice_date >= v.last_updated) AND (valid_to IS NULL OR f.invoice_date < valid_to)
GROUP BY ALL"""

# ---------------------------------------------------------------- changes and repairs


def _exported_batch(target: str, source: str) -> str:
    table = "line_changes" if target == "INVOICE2" else source
    return f"(SELECT * FROM {table} WHERE last_updated > {_cursor(target)})"


_ALL_GATES_PASS = " AND ".join(
    f"(SELECT count(*) = count(id) AND count(id) = count(DISTINCT id) FROM {_exported_batch(t, src)})" for t, _, src, _ in _PAIRS
)
_LOADED = ", ".join(
    f"""{bronze.replace("bronze", "loaded")} AS (
    SELECT * FROM {bronze} t WHERE NOT ({_ALL_GATES_PASS}) OR t.id NOT IN (SELECT id FROM {_exported_batch(t, src)} WHERE id IS NOT NULL)
    UNION ALL SELECT * FROM {_exported_batch(t, src)} WHERE {_ALL_GATES_PASS})"""
    for t, _, src, bronze in _PAIRS
)


def _after_load(models: str) -> str:
    """The model definitions once more, under other names and over the loaded tables."""
    for old, new in (("bronze_", "loaded_"), ("stg_", "new_stg_"), ("dim_", "new_dim_"), ("fact_sales", "new_fact_sales")):
        models = models.replace(old, new)
    return models


_BEFORE_AND_AFTER = MODELS + ", " + _LOADED + "," + _after_load(MODELS.removeprefix("WITH "))
_FEED = "invoice_id, invoice_no, invoice_date, customer_id, customer_code, item_code, quantity, unit_price, discount, amount, last_updated"

FACT_CHANGE_FEED_SQL = _BEFORE_AND_AFTER + f""",
gone AS (SELECT invoice_line_id, {_FEED} FROM fact_sales EXCEPT SELECT invoice_line_id, {_FEED} FROM new_fact_sales),
come AS (SELECT invoice_line_id, {_FEED} FROM new_fact_sales EXCEPT SELECT invoice_line_id, {_FEED} FROM fact_sales)
SELECT invoice_line_id, CASE WHEN invoice_line_id IN (SELECT invoice_line_id FROM gone) THEN 'update' ELSE 'insert' END AS change, {_FEED}
FROM come
UNION ALL
SELECT invoice_line_id, 'delete', {_FEED} FROM gone WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM come)"""

ITEM_KEY_DRIFT_SQL = _BEFORE_AND_AFTER.replace(_ALL_GATES_PASS, "true") + """
SELECT o.item_code, o.item_key AS old_key, n.item_key AS new_key,
       (SELECT count(*) FROM fact_sales f WHERE f.item_code = o.item_code) AS fact_rows
FROM dim_item o JOIN new_dim_item n ON n.item_code = o.item_code WHERE o.item_key <> n.item_key"""


def _reconciled(target: str, source: str, bronze: str) -> str:
    return f"""
SELECT '{target}' AS table_name, id, action FROM (
    SELECT coalesce(s.id, b.id) AS id,
           CASE WHEN s.id IS NULL THEN 'delete' WHEN s.versions > 1 THEN 'conflict' WHEN b.id IS NULL THEN 'insert'
                WHEN s.content IS DISTINCT FROM b.content THEN 'update' END AS action
    FROM (SELECT id, count(DISTINCT content) AS versions, any_value(content) AS content
          FROM (SELECT id, CAST(t AS VARCHAR) AS content FROM {source} t WHERE id IS NOT NULL) GROUP BY id) s
    FULL JOIN (SELECT id, CAST(t AS VARCHAR) AS content FROM {bronze} t) b ON s.id = b.id)
WHERE action IS NOT NULL"""


RECONCILE_WITH_SOURCE_SQL = " UNION ALL ".join(_reconciled(t, src, bronze) for t, _, src, bronze in _PAIRS)

LATE_CHANGE_REPLAY_SQL = (
    "WITH late AS ("
    + " UNION ALL ".join(
        f"""SELECT {i} AS ord, '{t}' AS table_name, id, last_updated FROM {src} s
    WHERE last_updated <= {_cursor(t)} AND id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {bronze} b WHERE b.id = s.id)"""
        for i, (t, _, src, bronze) in enumerate(_PAIRS)
    )
    + """),
failed AS (SELECT min(ord) AS ord FROM (SELECT ord FROM late GROUP BY ord, id HAVING count(*) > 1))
SELECT table_name, id, last_updated, ord < coalesce((SELECT ord FROM failed), 9) AS loaded,
       (SELECT max(last_watermark_value) FROM load_cursor c WHERE upper(c.table_name) = late.table_name) AS saved_cursor
FROM late WHERE ord <= coalesce((SELECT ord FROM failed), 9)"""
)

ITEM_MASTER_SQL = (
    "WITH RECURSIVE "
    + STG_INVOICE2_CTE.replace("bronze_invoice_line", "(SELECT * FROM bronze_invoice_line UNION ALL BY NAME SELECT * FROM line_changes)")
    + """,
coded AS (SELECT DISTINCT item_code, barcode_no FROM stg_invoice2 WHERE item_code IS NOT NULL AND barcode_no <> ''),
reach AS (SELECT DISTINCT item_code, item_code AS other FROM stg_invoice2 WHERE item_code IS NOT NULL
          UNION SELECT r.item_code, b.item_code FROM reach r JOIN coded a ON a.item_code = r.other JOIN coded b ON b.barcode_no = a.barcode_no),
product AS (SELECT item_code, min(other) AS product_code FROM reach GROUP BY item_code)
SELECT p.item_code, p.product_code,
       (SELECT count(*) FROM product q WHERE q.product_code = p.product_code) AS codes,
       (SELECT count(DISTINCT barcode_no) FROM coded JOIN product q USING (item_code) WHERE q.product_code = p.product_code) AS barcodes,
       (SELECT max(item_name) FROM stg_invoice2 s JOIN product q USING (item_code) WHERE q.product_code = p.product_code) AS item_name
FROM product p"""
)


def _trusted_failures(model: str, row_id: str, not_null: list[str], unique: list[str], more: str = "") -> str:
    """A model's failed checks row by row, and the ids of the rows without any."""
    parts = [f"SELECT {row_id} AS row_id, '{c}' AS column_name, 'not_null' AS check_name FROM {model} WHERE {c} IS NULL" for c in not_null]
    parts += [
        f"SELECT {row_id}, '{c}', 'unique' FROM {model} WHERE {c} IN (SELECT {c} FROM {model} GROUP BY {c} HAVING count(*) > 1)" for c in unique
    ]
    return f"bad_{model} AS (" + " UNION ALL ".join(parts) + more + ")"


TRUSTED_GOLD_SQL = (
    MODELS
    + ", "
    + _trusted_failures("dim_customer", "customer_id", ["customer_id", "customer_code", "customer_name"], ["customer_id"])
    + ", "
    + _trusted_failures("dim_item", "item_key", ["item_key", "item_code", "item_name"], ["item_key", "item_code"])
    + ", "
    + _trusted_failures(
        "fact_sales",
        "invoice_line_id",
        ["invoice_line_id", "invoice_no", "amount"],
        ["invoice_line_id"],
        """
UNION ALL SELECT invoice_line_id, 'customer_id', 'relationships' FROM fact_sales WHERE customer_id IN (SELECT row_id FROM bad_dim_customer)
UNION ALL SELECT invoice_line_id, 'item_key', 'relationships' FROM fact_sales WHERE item_key IN (SELECT row_id FROM bad_dim_item)""",
    )
    + "".join(
        f"{' UNION ALL' if i else ''} SELECT '{m}' AS model, row_id, column_name, check_name FROM bad_{m}"
        for i, m in enumerate(("dim_customer", "dim_item", "fact_sales"))
    )
)

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST) = 1"
STREAMING_SALES_FACT_SQL = (
    "WITH "
    + ", ".join(
        f"streamed_{name} AS (SELECT * FROM {table} WHERE id IS NOT NULL {_NEWEST})"
        for name, table in (("customer", "customer_master"), ("invoice_header", "invoice_header"), ("invoice_line", "line_changes"))
    )
    + ","
    + MODELS.removeprefix("WITH ").replace("bronze_", "streamed_")
    + f"SELECT invoice_line_id, {_FEED} FROM fact_sales"
)
