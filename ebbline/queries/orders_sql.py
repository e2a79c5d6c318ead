"""DuckDB SQL for the order queries."""

PRICED_LINES = """
SELECT *, CASE WHEN isnan(quantity * unit_price) THEN 0 ELSE coalesce(quantity * unit_price, 0) END + 0 AS sales_amount
FROM order_lines
"""

CLEAN_ORDERS = f"""
SELECT * FROM ({PRICED_LINES}) WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND sales_amount >= 0
"""

REFERENCE_TIME = f"(SELECT max(invoice_date) + INTERVAL 1 DAY FROM ({CLEAN_ORDERS}))"
CUTOFF_TIME = f"({REFERENCE_TIME} - INTERVAL 90 DAY)"
HISTORY = f"SELECT * FROM ({CLEAN_ORDERS}) WHERE invoice_date <= {CUTOFF_TIME}"
EXACT_SPEND = "sum(sales_amount::DECIMAL(28, 6))::DOUBLE"

SPLIT_BY_CUTOFF = f"""
WITH anchored AS (
    SELECT customer_id, invoice_date, sales_amount, {REFERENCE_TIME} AS reference_time,
           {CUTOFF_TIME} AS cutoff_time, {CUTOFF_TIME} - INTERVAL 90 DAY AS lookback_time
    FROM ({CLEAN_ORDERS})
)
SELECT customer_id, invoice_date, sales_amount,
       CASE WHEN invoice_date > cutoff_time THEN 'future'
            WHEN invoice_date >= lookback_time THEN 'recent' ELSE 'earlier' END AS period,
       reference_time, cutoff_time, lookback_time
FROM anchored
"""

NEGATIVE_AMOUNT_TREATMENTS = f"""
WITH placed AS (SELECT * FROM ({PRICED_LINES}) WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
treated AS (
    SELECT 'drop' AS treatment, customer_id, invoice_date, sales_amount FROM placed WHERE sales_amount >= 0
    UNION ALL SELECT 'keep', customer_id, invoice_date, sales_amount FROM placed
    UNION ALL SELECT 'clip', customer_id, invoice_date, greatest(sales_amount, 0) FROM placed
)
SELECT treatment, customer_id, count(*) AS frequency, round({EXACT_SPEND}, 4) AS monetary,
       max(invoice_date) AS last_purchase
FROM treated GROUP BY ALL
"""

STAGE_COUNTS = f"""
SELECT 'loaded' AS stage, count(*) AS row_count, count(DISTINCT customer_id) AS customers FROM order_lines
UNION ALL SELECT 'cleaned', count(*), count(DISTINCT customer_id) FROM ({CLEAN_ORDERS})
UNION ALL SELECT 'features', count(DISTINCT customer_id), count(DISTINCT customer_id) FROM ({HISTORY})
"""

INPUT_CHECKS = f"""
WITH known AS (SELECT customer_id FROM ({HISTORY})),
scored AS (SELECT customer_id FROM model_outputs),
cells AS (SELECT unnest([f0, f1, f2, f3, f4, f5, f6]) AS cell FROM model_inputs),
checks AS (
    SELECT 'no_transactions' AS check_name, (count(*) = 0)::BIGINT AS violations FROM ({CLEAN_ORDERS})
    UNION ALL SELECT 'no_inputs', (count(*) = 0)::BIGINT FROM model_inputs
    UNION ALL SELECT 'missing_columns', 9 - count(*) FROM (DESCRIBE model_inputs)
              WHERE regexp_full_match(column_name, 'customer_id|f[0-6]|churned')
    UNION ALL SELECT 'repeated_ids', count(*) - count(DISTINCT customer_id) FROM model_inputs
    UNION ALL SELECT 'bad_labels', count(*) FROM model_inputs WHERE churned IS NULL OR churned NOT IN (0, 1)
    UNION ALL SELECT 'missing_features', count(*) FROM cells WHERE cell IS NULL OR isnan(cell)
    UNION ALL SELECT 'unscored_customers', count(*) FROM (FROM known EXCEPT FROM scored)
    UNION ALL SELECT 'unknown_customers', count(*) FROM (FROM scored EXCEPT FROM known)
)
SELECT *, violations = 0 AS passed FROM checks
"""

_CLASSIFIED_PAGES = """
SELECT pull_id, page_no, records,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed' WHEN records IS NULL THEN 'malformed'
            WHEN len(records) = 0 THEN 'empty' WHEN len(records) < page_limit THEN 'short' ELSE 'full' END AS verdict
FROM (
    SELECT *, if(json_valid(response_body), response_body, NULL)::JSON AS body,
           if(json_type(body) = 'ARRAY', body, body -> 'data') AS listed,
           if(json_type(listed) = 'ARRAY', json_extract(listed, '$[*]'), NULL) AS records
    FROM (SELECT DISTINCT * FROM order_api_pages WHERE page_no BETWEEN 1 AND 10000)
)
"""

API_PULL_AUDIT = f"""
WITH judged AS ({_CLASSIFIED_PAGES}),
asked AS (
    SELECT pull_id, 1 AS page_no FROM order_api_pages
    UNION SELECT pull_id, page_no + 1 FROM judged WHERE verdict = 'full'
),
stops AS (
    SELECT pull_id, arg_min(coalesce(verdict, 'missing'), page_no) AS reason, min(page_no) AS stop
    FROM asked LEFT JOIN judged USING (pull_id, page_no) WHERE verdict IS DISTINCT FROM 'full' GROUP BY ALL
)
SELECT stops.pull_id, if(stop > 10000, 'max_pages', reason) AS stop_reason, least(stop, 10000) AS stop_page,
       count(page_no) AS pages_accepted, coalesce(sum(len(judged.records)), 0)::BIGINT AS records
FROM stops LEFT JOIN judged ON stops.pull_id = judged.pull_id AND page_no < stop + (reason = 'short')::INT
GROUP BY ALL
"""

API_TRANSACTIONS = rf"""
WITH accepted AS (
    SELECT pull_id, unnest(judged.records) AS record
    FROM ({_CLASSIFIED_PAGES}) AS judged JOIN ({API_PULL_AUDIT}) USING (pull_id) WHERE page_no <= pages_accepted
),
texts AS (
    SELECT pull_id,
           trim(coalesce(record ->> '$.customer.id', record ->> '$."customer.id"', record ->> 'customer_id')) AS id,
           trim(coalesce(record ->> 'created_at', record ->> 'order_date')) AS written,
           try_cast(coalesce(record ->> 'total', record ->> 'amount') AS DOUBLE) AS amount
    FROM accepted
),
typed AS (
    SELECT *, try_cast(id AS DECIMAL(38, 19)) AS number, regexp_extract(written, '[+-]\d\d:\d\d$') AS zone,
           try_cast(regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           - to_minutes(if(zone = '', 0, zone[1:3]::INT * 60 + (zone[1] || zone[5:6])::INT)) AS invoice_date
    FROM texts WHERE regexp_full_match(written, '\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
)
SELECT pull_id, try_cast(number AS BIGINT) AS customer_id, invoice_date,
       if(isfinite(amount) AND amount > 0, amount, 0) AS sales_amount
FROM typed WHERE number = customer_id AND invoice_date IS NOT NULL
"""
