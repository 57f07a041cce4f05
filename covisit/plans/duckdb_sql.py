"""Reference SQL for DuckDB, stating what the report queries return.

Each constant is a complete query over views named after the tables
(``event_lines``, ``web_sessions``, ``ratings``). They are written
independently of the Spark plans, with DuckDB's own JSON functions, and the
tests compare the two engines row by row. The run date is the midnight after
the newest filed day, as in the Spark jobs.
"""

from __future__ import annotations

# ------------------------------------------------------------------ events

# Typed fields of every line; extraction only for lines that are one object.
_TYPED = r"""
lines AS (
  SELECT dt, line, row_number() OVER () AS line_id,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM event_lines
),
typed0 AS (
  SELECT dt, line, line_id, ok,
    CASE WHEN ok THEN json_extract_string(line, '$.event.type') END AS event_type,
    CASE WHEN ok THEN json_extract_string(line, '$.event.source.tracker') END AS tracker,
    CASE WHEN ok AND json_type(json_extract(line, '$.event.identifiers.djUCID.value')) = 'VARCHAR'
         THEN json_extract_string(line, '$.event.identifiers.djUCID.value') END AS usr,
    CASE WHEN ok THEN json_extract(line, '$.event.local_timestamp') END AS ts_json,
    CASE WHEN ok THEN json_extract_string(line, '$.event.details.order_id') END AS order_id,
    CASE WHEN ok THEN json_extract_string(line, '$.event.details.product.group_id') END AS view_item,
    CASE WHEN ok THEN json_extract(line, '$.event.details.products') END AS products,
    CASE WHEN ok THEN json_extract(line, '$.event.details.quantities') END AS quantities,
    CASE WHEN ok THEN json_extract_string(line, '$.event.details.query') END AS query
  FROM lines
),
typed AS (
  SELECT *,
    coalesce(ts_json IS NOT NULL AND json_type(ts_json) <> 'NULL', false) AS ts_present,
    CASE json_type(ts_json)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(ts_json ->> '$', '[+-]?[0-9]+')
                               THEN TRY_CAST(ts_json ->> '$' AS BIGINT) END
      WHEN 'UBIGINT' THEN TRY_CAST(CAST(ts_json AS VARCHAR) AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST(CAST(ts_json AS VARCHAR) AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(ts_json AS VARCHAR) AS DOUBLE)) AS BIGINT)
    END AS local_ms
  FROM typed0
),
checked AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'not_json'
         WHEN tracker IS DISTINCT FROM 'fish' THEN 'wrong_tracker'
         WHEN usr IS NULL OR usr = '' THEN 'no_user'
         WHEN NOT ts_present THEN 'no_timestamp'
         WHEN local_ms IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM typed
),
valid AS (SELECT * FROM checked WHERE reason IS NULL)
"""

_RUN = r"""
run AS (
  SELECT CAST(max(dt) + 1 AS DATE) AS as_of_day,
         epoch_ms(CAST(max(dt) + 1 AS TIMESTAMP)) AS as_of_ms
  FROM event_lines
)
"""

# Neighbour entries: the viewed group, or an order's products before the
# first one without a group id.
_ENTRIES = r"""
order_elems AS (
  SELECT v.line_id, v.dt, v.usr, v.order_id, v.local_ms, r.i,
         json_extract_string(json_extract(v.products, '$[' || r.i || ']'), '$.group_id') AS grp
  FROM valid v, range(CAST(CASE WHEN json_type(v.products) = 'ARRAY'
                                THEN json_array_length(v.products) ELSE 0 END AS BIGINT)) r(i)
  WHERE v.event_type = 'orderconfirmation'
),
order_cut AS (
  SELECT line_id, min(i) FILTER (WHERE grp IS NULL) AS first_bad FROM order_elems GROUP BY line_id
),
order_lines AS (
  SELECT e.dt, e.usr, e.order_id, CAST(e.i + 1 AS INTEGER) AS position, e.grp AS item_key, e.local_ms
  FROM order_elems e JOIN order_cut c USING (line_id)
  WHERE c.first_bad IS NULL OR e.i < c.first_bad
),
entries AS (
  SELECT dt, usr, view_item AS item_key, local_ms, 0.5 AS w FROM valid
  WHERE event_type = 'productview' AND view_item IS NOT NULL
  UNION ALL
  SELECT dt, usr, item_key, local_ms, 6.0 AS w FROM order_lines
),
scored AS (
  SELECT e.dt, e.usr, e.item_key,
         CAST(floor((run.as_of_ms - e.local_ms) / 86400000.0) AS BIGINT) AS age_days,
         e.w * exp(-0.03 * floor((run.as_of_ms - e.local_ms) / 86400000.0)) AS score
  FROM entries e, run
)
"""

PARSE_EVENT_LINES = "WITH " + _TYPED + r"""
SELECT dt, event_type, tracker, usr AS "user", local_ms, order_id, view_item,
       CAST(CASE WHEN json_type(products) = 'ARRAY' THEN json_array_length(products) END AS INTEGER) AS n_products,
       CAST(CASE WHEN json_type(quantities) = 'ARRAY' THEN json_array_length(quantities) END AS INTEGER) AS n_quantities,
       query
FROM typed WHERE ok
"""

EVENT_LINE_QUARANTINE = "WITH " + _TYPED + r"""
SELECT dt, line, reason FROM checked WHERE reason IS NOT NULL
"""

VALID_EVENTS = "WITH " + _TYPED + r"""
SELECT dt, usr AS "user", event_type, local_ms FROM valid
"""

VIEW_INTERACTIONS = "WITH " + _TYPED + r"""
SELECT dt, usr AS "user", view_item AS item_key, local_ms FROM valid
WHERE event_type = 'productview' AND view_item IS NOT NULL
"""

ORDER_INTERACTIONS = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
SELECT dt, usr AS "user", order_id, position, item_key, local_ms FROM order_lines
"""

SCORED_INTERACTIONS = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
SELECT dt, usr AS "user", item_key, age_days, score FROM scored
"""

DAILY_USER_SCORES = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
SELECT dt, usr AS "user", item_key, sum(score) AS score FROM scored GROUP BY ALL
"""

# Merged matrix of the run's day range (7..3 days back) and its kept users.
_MATRIX = r"""
merged AS (
  SELECT s.usr, s.item_key, sum(s.score) AS score
  FROM scored s, run
  WHERE s.dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3
  GROUP BY ALL
),
sizes AS (SELECT usr, count(*) AS n_items FROM merged GROUP BY usr),
kept AS (
  SELECT m.* FROM merged m JOIN sizes s USING (usr) WHERE s.n_items BETWEEN 2 AND 20
),
norms AS (
  SELECT item_key, sqrt(sum(score * score)) AS norm, count(*) AS users FROM kept GROUP BY item_key
),
pairs AS (
  SELECT a.item_key AS item_a, b.item_key AS item_b, count(*) AS users,
         sum(a.score * b.score) AS dot
  FROM kept a JOIN kept b ON a.usr = b.usr AND a.item_key < b.item_key
  GROUP BY ALL
),
cosines AS (
  SELECT p.item_a, p.item_b, p.dot / (na.norm * nb.norm) AS cosine
  FROM pairs p JOIN norms na ON na.item_key = p.item_a JOIN norms nb ON nb.item_key = p.item_b
)
"""

_NEIGHBOR = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + "," + _MATRIX

MERGED_USER_SCORES = _NEIGHBOR + r"""
SELECT usr AS "user", item_key, score FROM merged
"""

ACTIVE_USERS = _NEIGHBOR + r"""
SELECT usr AS "user", CAST(n_items AS INTEGER) AS n_items FROM sizes WHERE n_items BETWEEN 2 AND 20
"""

ITEM_NORMS = _NEIGHBOR + r"""
SELECT item_key, norm, users FROM norms
"""

OVERSAMPLING_FACTOR = _NEIGHBOR + r"""
SELECT count(*) AS n_items, 0.1 AS threshold,
       CASE WHEN count(*) > 0 THEN sqrt(10 * ln(count(*)) / 0.1) END AS gamma
FROM norms
"""

ITEM_SAMPLING_STATS = _NEIGHBOR + r"""
SELECT item_key, norm, g.gamma / norm AS p, least(g.gamma, norm) AS q, g.n AS n_items
FROM norms, (SELECT count(*) AS n, sqrt(10 * ln(count(*)) / 0.1) AS gamma
             FROM norms WHERE norm > 0) g
WHERE norm > 0
"""

ITEM_PAIR_PRODUCTS = _NEIGHBOR + r"""
SELECT item_a, item_b, users, dot FROM pairs
"""

ITEM_COSINE_PAIRS = _NEIGHBOR + r"""
SELECT item_a, item_b, cosine FROM cosines
"""

DIRECTED_NEIGHBOR_PAIRS = _NEIGHBOR + r"""
SELECT item_a AS item_key, item_b AS neighbor_key, cosine AS score FROM cosines
UNION ALL
SELECT item_b AS item_key, item_a AS neighbor_key, cosine AS score FROM cosines
"""

# --------------------------------------------------------------------- sales

_SALES = r"""
sales_orders AS (
  SELECT * FROM typed
  WHERE ok AND tracker = 'fish' AND event_type = 'orderconfirmation'
    AND usr IS NOT NULL AND usr <> '' AND ts_present
    AND json_type(products) = 'ARRAY' AND json_type(quantities) = 'ARRAY'
),
prod AS (
  SELECT o.line_id, r.i,
         json_extract_string(json_extract(o.products, '$[' || r.i || ']'), '$.group_id') AS grp
  FROM sales_orders o, range(CAST(json_array_length(o.products) AS BIGINT)) r(i)
),
qty AS (
  SELECT o.line_id, r.i, json_extract(o.quantities, '$[' || r.i || ']') AS q
  FROM sales_orders o, range(CAST(json_array_length(o.quantities) AS BIGINT)) r(i)
),
qty_conv AS (
  SELECT line_id, i,
    CASE json_type(q)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(q ->> '$', '[+-]?[0-9]+')
                               THEN TRY_CAST(q ->> '$' AS BIGINT) END
      WHEN 'UBIGINT' THEN TRY_CAST(CAST(q AS VARCHAR) AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST(CAST(q AS VARCHAR) AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(q AS VARCHAR) AS DOUBLE)) AS BIGINT)
    END AS quantity
  FROM qty
),
bad AS (
  SELECT line_id FROM prod WHERE grp IS NULL
  UNION SELECT line_id FROM qty_conv WHERE quantity IS NULL
),
sold AS (
  SELECT o.dt, o.order_id, CAST(p.i + 1 AS INTEGER) AS position, p.grp AS item_key,
         q.quantity, o.local_ms
  FROM sales_orders o JOIN prod p USING (line_id) JOIN qty_conv q ON q.line_id = p.line_id AND q.i = p.i
  WHERE o.line_id NOT IN (SELECT line_id FROM bad)
)
"""

_SALES_Q = "WITH " + _TYPED + "," + _RUN + "," + _SALES

ORDER_LINE_QUANTITIES = _SALES_Q + r"""
SELECT dt, order_id, position, item_key, quantity FROM sold
"""

DAILY_UNITS = _SALES_Q + r"""
SELECT dt, item_key, sum(quantity) AS units FROM sold GROUP BY ALL
"""

TOP_SELLERS = _SALES_Q + r"""
SELECT item_key, CAST(sum(quantity) AS INTEGER) AS value FROM sold, run
WHERE dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3
GROUP BY item_key ORDER BY value DESC, item_key
"""

TRAILING_TOP_SELLERS = _SALES_Q + r"""
, daily AS (SELECT dt, item_key, sum(quantity) AS units FROM sold GROUP BY ALL),
span AS (SELECT min(dt) AS lo, max(dt) AS hi FROM event_lines),
ends AS (SELECT CAST(d AS DATE) AS window_end
         FROM span, generate_series(span.lo + 4, span.hi, INTERVAL 1 DAY) g(d)),
win AS (
  SELECT e.window_end, d.item_key, sum(d.units) AS units
  FROM ends e JOIN daily d ON d.dt BETWEEN e.window_end - 4 AND e.window_end
  GROUP BY ALL HAVING sum(d.units) > 0
)
SELECT window_end, item_key, units,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY units DESC, item_key) AS INTEGER) AS rank
FROM win
"""

RUNNING_TOP_SELLERS = _SALES_Q + r"""
, totals AS (SELECT item_key, sum(quantity) AS value FROM sold GROUP BY item_key HAVING sum(quantity) > 0)
SELECT item_key, value,
       CAST(row_number() OVER (ORDER BY value DESC, item_key) AS INTEGER) AS rank
FROM totals
"""

EVENT_TIME_DAILY_UNITS = _SALES_Q + r"""
SELECT CAST(make_timestamp(local_ms * 1000) AS DATE) AS event_day, item_key, sum(quantity) AS units
FROM sold WHERE local_ms IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0
"""

LATE_EVENT_LAG = "WITH " + _TYPED + r"""
SELECT dt, CAST(dt - CAST(make_timestamp(local_ms * 1000) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS events, count(DISTINCT usr) AS users
FROM valid GROUP BY ALL
"""

DAY_RANGE_LINES = "WITH " + _RUN + r"""
SELECT dt, count(*) AS lines, strftime(dt, '%Y-%m-%d') AS label
FROM event_lines, run WHERE dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3
GROUP BY dt
"""

# ------------------------------------------------------------------ sessions

_SESSION_RUN = r"""
srun AS (SELECT CAST(max(dt) + 1 AS DATE) AS as_of_day FROM web_sessions)
"""

_HITS = r"""
hits AS (
  SELECT s.dt, s.fullvisitorid, s.visitid, h.hit
  FROM web_sessions s, unnest(s.hits) AS h(hit)
)
"""

SESSION_HITS = "WITH " + _HITS + r"""
SELECT dt, fullvisitorid, visitid, hit.hitNumber AS hit_number,
       hit.ecommerceaction.action_type AS action_type, hit.page.pagePath AS page_path,
       CAST(coalesce(len(hit.product), 0) AS INTEGER) AS n_products
FROM hits
"""

PRODUCT_VIEW_HITS = "WITH " + _HITS + r"""
SELECT dt, fullvisitorid, visitid, hit.hitNumber AS hit_number,
       CASE WHEN len(hit.product) >= 1 THEN hit.product[1].productSKU END AS sku
FROM hits WHERE hit.ecommerceaction.action_type = '2'
"""

_COMPLETE = r"""
flags AS (
  SELECT s.dt, s.fullvisitorid, s.visitid, s.hits,
    (SELECT count(*) FROM unnest(s.hits) AS u(h) WHERE h.ecommerceaction.action_type = '6') AS purchase_hits,
    EXISTS (SELECT 1 FROM unnest(s.hits) AS u(h), unnest(h.product) AS v(p)
            WHERE p.productSKU IS NULL OR p.productQuantity IS NULL) AS bad
  FROM web_sessions s
)
"""

COMPLETE_PURCHASE_SESSIONS = "WITH " + _COMPLETE + r"""
SELECT dt, fullvisitorid, visitid, CAST(purchase_hits AS INTEGER) AS purchase_hits
FROM flags WHERE purchase_hits > 0 AND NOT bad
"""

EXPORT_SEARCH_EVENTS = "WITH " + _SESSION_RUN + "," + _HITS + r"""
SELECT dt, fullvisitorid AS "user", hit.page.pagePath AS url,
       substr(hit.page.pagePath, instr(hit.page.pagePath, '/?q=') + 4) AS query,
       'keyword' AS query_type
FROM hits, srun
WHERE dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3
  AND instr(hit.page.pagePath, '/?q=') > 0
"""

SEARCH_TERM_COUNTS = "WITH " + _HITS + r"""
SELECT dt, substr(hit.page.pagePath, instr(hit.page.pagePath, '/?q=') + 4) AS query,
       count(*) AS searches, count(DISTINCT fullvisitorid) AS users
FROM hits WHERE instr(hit.page.pagePath, '/?q=') > 0 GROUP BY ALL
"""

ORDER_SKU_GROUPS = "WITH " + _HITS + r"""
, skus AS (
  SELECT DISTINCT p.productSKU AS sku
  FROM hits, unnest(hit.product) AS v(p)
  WHERE hit.ecommerceaction.action_type = '6' AND p.productSKU IS NOT NULL
)
SELECT sku,
       CASE WHEN regexp_matches(sku, '-[0-9]') THEN regexp_extract(sku, '(.*)-[0-9]+', 1) END AS group_id,
       [coalesce(CASE WHEN regexp_matches(sku, '-[0-9]') THEN regexp_extract(sku, '(.*)-[0-9]+', 1) END, sku), sku] AS aliases
FROM skus
"""

EXPORT_ORDER_EVENTS = "WITH " + _SESSION_RUN + "," + _COMPLETE + r"""
, ok AS (
  SELECT f.* FROM flags f, srun
  WHERE f.purchase_hits > 0 AND NOT f.bad AND f.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3
)
SELECT ok.dt, ok.fullvisitorid AS "user", h.transaction.transactionId AS order_id,
       coalesce(list_transform(h.product, lambda p: CASE WHEN regexp_matches(p.productSKU, '-[0-9]')
                 THEN regexp_extract(p.productSKU, '(.*)-[0-9]+', 1) END), []) AS group_ids,
       coalesce(list_transform(h.product, lambda p: [coalesce(CASE WHEN regexp_matches(p.productSKU, '-[0-9]')
                 THEN regexp_extract(p.productSKU, '(.*)-[0-9]+', 1) END, p.productSKU), p.productSKU]), []) AS skus,
       coalesce(list_transform(h.product, lambda p: p.productQuantity), []) AS quantities,
       coalesce(list_transform(h.product, lambda p: p.productPrice / 10000000.0), []) AS prices
FROM ok, unnest(ok.hits) AS u(h)
WHERE h.ecommerceaction.action_type = '6'
"""

TOP_SELLERS_FROM_SESSIONS = "WITH " + _SESSION_RUN + "," + _COMPLETE + r"""
, ok AS (
  SELECT f.* FROM flags f, srun
  WHERE f.purchase_hits > 0 AND NOT f.bad AND f.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3
),
orders AS (
  SELECT row_number() OVER () AS oid, h.product AS product
  FROM ok, unnest(ok.hits) AS u(h) WHERE h.ecommerceaction.action_type = '6'
),
lines AS (
  SELECT oid, CASE WHEN regexp_matches(p.productSKU, '-[0-9]')
                   THEN regexp_extract(p.productSKU, '(.*)-[0-9]+', 1) END AS grp,
         p.productQuantity AS quantity
  FROM orders, unnest(orders.product) AS v(p)
)
SELECT grp AS item_key, CAST(sum(quantity) AS INTEGER) AS value FROM lines
WHERE oid NOT IN (SELECT oid FROM lines WHERE grp IS NULL)
GROUP BY grp ORDER BY value DESC, item_key
"""

# ------------------------------------------------------------------- ratings

_RATINGS = r"""
r AS (SELECT fv, sku, score FROM ratings WHERE fv IS NOT NULL AND sku IS NOT NULL AND score IS NOT NULL),
m AS (SELECT fv, sku, sum(CAST(score AS DOUBLE)) AS score FROM r GROUP BY ALL),
sz AS (SELECT fv, count(*) AS n_items FROM m GROUP BY fv),
nm AS (SELECT sku, sqrt(sum(score * score)) AS norm FROM m GROUP BY sku)
"""

RATINGS_ITEM_STATS = "WITH " + _RATINGS + r"""
, g AS (SELECT count(*) AS n, sqrt(10 * ln(count(*)) / 0.1) AS gamma FROM nm WHERE norm > 0)
SELECT sku AS item_key, norm, g.n AS n_items, g.gamma, g.gamma / norm AS p, least(g.gamma, norm) AS q
FROM nm, g WHERE norm > 0
"""

RATINGS_ACTIVE_USERS = "WITH " + _RATINGS + r"""
SELECT fv AS "user", CAST(count(DISTINCT sku) AS INTEGER) AS n_items, count(*) AS n_rows
FROM r GROUP BY fv HAVING count(DISTINCT sku) BETWEEN 2 AND 200
"""

RATINGS_SIMILARITY_EXACT = "WITH " + _RATINGS + r"""
, k AS (SELECT m.* FROM m JOIN sz USING (fv) WHERE sz.n_items BETWEEN 2 AND 200)
SELECT a.sku AS item_a, b.sku AS item_b, sum(a.score * b.score / (na.norm * nb.norm)) AS score
FROM k a JOIN k b ON a.fv = b.fv AND a.sku < b.sku
JOIN nm na ON na.sku = a.sku JOIN nm nb ON nb.sku = b.sku
WHERE na.norm > 0 AND nb.norm > 0
GROUP BY ALL
"""

RATINGS_FOR_ITEM = r"""
WITH top AS (
  SELECT sku FROM ratings WHERE sku IS NOT NULL GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1
)
SELECT fv, score FROM ratings WHERE sku = (SELECT sku FROM top)
"""

RATINGS_ITEM_INDEX = r"""
WITH c AS (SELECT sku AS item_key, count(*) AS n_rows FROM ratings WHERE sku IS NOT NULL GROUP BY sku)
SELECT item_key, n_rows, row_number() OVER (ORDER BY n_rows, item_key) - 1 AS idx FROM c
"""

# -------------------------------------------------------- nested and stores

USER_VECTORS = _NEIGHBOR + r"""
SELECT usr AS user_id,
       list(struct_pack(key := item_key, score := CAST(score AS FLOAT)) ORDER BY item_key) AS interacted_items
FROM merged GROUP BY usr
"""

MERGED_USER_MATRIX = _NEIGHBOR + r"""
SELECT usr AS user_id,
       list(struct_pack(key := item_key, score := CAST(score AS FLOAT)) ORDER BY item_key) AS interacted_items
FROM kept GROUP BY usr
"""

DAILY_USER_MATRIX = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
, daily AS (SELECT dt, usr, item_key, sum(score) AS score FROM scored GROUP BY ALL)
SELECT dt, usr AS user_id,
       list(struct_pack(key := item_key, score := CAST(score AS FLOAT)) ORDER BY item_key) AS interacted_items
FROM daily GROUP BY dt, usr
"""

ITEM_NEIGHBORS = _NEIGHBOR + r"""
, directed AS (
  SELECT item_a AS item_key, item_b AS nb, CAST(cosine AS FLOAT) AS score FROM cosines
  UNION ALL
  SELECT item_b AS item_key, item_a AS nb, CAST(cosine AS FLOAT) AS score FROM cosines
)
SELECT item_key, list(struct_pack(key := nb, score := score) ORDER BY score DESC, nb) AS similarity_items
FROM directed GROUP BY item_key
"""

POPULATED_DAYS = _NEIGHBOR + r"""
SELECT DISTINCT s.dt FROM scored s, run WHERE s.dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3
"""

REFRESH_USER_SCORE_PARTIALS = _NEIGHBOR + r"""
, days AS (SELECT CAST(d AS DATE) AS dt FROM run, generate_series(run.as_of_day - 7, run.as_of_day - 3, INTERVAL 1 DAY) g(d)),
per_day AS (SELECT dt, count(DISTINCT usr) AS users, count(DISTINCT (usr, item_key)) AS entries FROM scored GROUP BY dt)
SELECT d.dt, 'built' AS status, coalesce(p.users, 0) AS users, coalesce(p.entries, 0) AS entries
FROM days d LEFT JOIN per_day p USING (dt)
"""

REFRESH_UNIT_PARTIALS = _SALES_Q + r"""
, days AS (SELECT CAST(d AS DATE) AS dt FROM run, generate_series(run.as_of_day - 7, run.as_of_day - 3, INTERVAL 1 DAY) g(d)),
per_day AS (SELECT dt, count(DISTINCT item_key) AS items, sum(quantity) AS units FROM sold GROUP BY dt)
SELECT d.dt, 'built' AS status, coalesce(p.items, 0) AS items, CAST(coalesce(p.units, 0) AS BIGINT) AS units
FROM days d LEFT JOIN per_day p USING (dt)
"""

VISITOR_EVENT_SESSIONS = "WITH " + _TYPED + r"""
, ev AS (SELECT usr, local_ms, CASE WHEN event_type = 'productview' THEN view_item END AS item FROM valid),
flagged AS (
  SELECT *, CASE WHEN lag(local_ms) OVER (PARTITION BY usr ORDER BY local_ms) IS NULL
                   OR local_ms - lag(local_ms) OVER (PARTITION BY usr ORDER BY local_ms) > 1800000
                 THEN 1 ELSE 0 END AS opens
  FROM ev
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY usr ORDER BY local_ms, opens DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged
)
SELECT usr AS "user", min(local_ms) AS start_ms, max(local_ms) AS end_ms, count(*) AS events,
       count(DISTINCT item) AS items
FROM numbered GROUP BY usr, session
"""

CATEGORY_PATHS = "WITH " + _HITS + r"""
, cats AS (
  SELECT DISTINCT p.v2productCategory AS category,
         CASE hit.ecommerceaction.action_type WHEN '2' THEN ',' ELSE '|' END AS separator
  FROM hits, unnest(hit.product) AS v(p)
  WHERE hit.ecommerceaction.action_type IN ('2', '6') AND p.v2productCategory IS NOT NULL
)
SELECT category, separator,
       list_transform(string_split(category, separator),
                      lambda v: struct_pack(name := v, slug := replace(v, ' ', '-'))) AS path
FROM cats
"""

EXPORT_VIEW_EVENTS = "WITH " + _SESSION_RUN + r"""
, s AS (
  SELECT w.* FROM web_sessions w, srun WHERE w.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3
)
SELECT s.dt, s.fullvisitorid AS "user", h.page.pagePath AS url, h.referer AS referrer,
       h.product[1].productSKU AS group_id, h.product[1].v2ProductName AS title,
       h.product[1].productBrand AS brand, h.product[1].productPrice / 10000000.0 AS price,
       coalesce(list_transform(string_split(h.product[1].v2productCategory, ','),
                               lambda v: struct_pack(name := v, slug := replace(v, ' ', '-'))), []) AS categories,
       s.hits[1].page.pagePath AS first_page
FROM s, unnest(s.hits) AS u(h)
WHERE h.ecommerceaction.action_type = '2'
"""

SESSIONS_TO_EVENTS = "WITH " + _SESSION_RUN + "," + _COMPLETE + r"""
, s AS (SELECT f.* FROM flags f, srun WHERE f.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3),
h AS (SELECT s.dt, s.fullvisitorid, s.purchase_hits, s.bad, u.hit FROM s, unnest(s.hits) AS u(hit))
SELECT dt, 'productview' AS kind, fullvisitorid AS "user", hit.page.pagePath AS url,
       hit.product[1].productSKU AS item_key, NULL AS order_id, NULL AS query,
       CAST(coalesce(len(hit.product), 0) AS INTEGER) AS n_products
FROM h WHERE hit.ecommerceaction.action_type = '2'
UNION ALL
SELECT dt, 'search', fullvisitorid, hit.page.pagePath, NULL, NULL,
       substr(hit.page.pagePath, instr(hit.page.pagePath, '/?q=') + 4), 0
FROM h WHERE instr(hit.page.pagePath, '/?q=') > 0
UNION ALL
SELECT dt, 'orderconfirmation', fullvisitorid, hit.page.pagePath, NULL, hit.transaction.transactionId, NULL,
       CAST(coalesce(len(hit.product), 0) AS INTEGER)
FROM h WHERE hit.ecommerceaction.action_type = '6' AND purchase_hits > 0 AND NOT bad
"""

ITEM_NEIGHBORS_FROM_SESSIONS = "WITH " + _SESSION_RUN + "," + _COMPLETE + r"""
, s AS (SELECT f.* FROM flags f, srun WHERE f.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3),
h AS (SELECT s.dt, s.fullvisitorid AS usr, s.purchase_hits, s.bad, u.hit FROM s, unnest(s.hits) AS u(hit)),
views AS (
  SELECT usr, hit.product[1].productSKU AS item_key, 0.5 AS w FROM h
  WHERE hit.ecommerceaction.action_type = '2' AND hit.product[1].productSKU IS NOT NULL
),
orders AS (
  SELECT row_number() OVER () AS oid, usr, hit.product AS product FROM h
  WHERE hit.ecommerceaction.action_type = '6' AND purchase_hits > 0 AND NOT bad
),
order_items AS (
  SELECT oid, usr, g.i,
         CASE WHEN regexp_matches(product[g.i].productSKU, '-[0-9]')
              THEN regexp_extract(product[g.i].productSKU, '(.*)-[0-9]+', 1) END AS grp
  FROM orders, generate_series(1, CAST(coalesce(len(product), 0) AS BIGINT)) g(i)
),
cut AS (SELECT oid, min(i) FILTER (WHERE grp IS NULL) AS first_bad FROM order_items GROUP BY oid),
entries AS (
  SELECT usr, item_key, w FROM views
  UNION ALL
  SELECT o.usr, o.grp, 6.0 FROM order_items o JOIN cut c USING (oid)
  WHERE c.first_bad IS NULL OR o.i < c.first_bad
),
merged AS (SELECT usr, item_key, sum(w) AS score FROM entries GROUP BY ALL),
sizes AS (SELECT usr, count(*) AS n FROM merged GROUP BY usr),
kept AS (SELECT m.* FROM merged m JOIN sizes z USING (usr) WHERE z.n BETWEEN 2 AND 20),
norms AS (SELECT item_key, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item_key),
cosines AS (
  SELECT a.item_key AS item_a, b.item_key AS item_b, sum(a.score * b.score) / (na.norm * nb.norm) AS cosine
  FROM kept a JOIN kept b ON a.usr = b.usr AND a.item_key < b.item_key
  JOIN norms na ON na.item_key = a.item_key JOIN norms nb ON nb.item_key = b.item_key
  GROUP BY a.item_key, b.item_key, na.norm, nb.norm
),
directed AS (
  SELECT item_a AS item_key, item_b AS nb, CAST(cosine AS FLOAT) AS score FROM cosines
  UNION ALL
  SELECT item_b, item_a, CAST(cosine AS FLOAT) FROM cosines
)
SELECT item_key, list(struct_pack(key := nb, score := score) ORDER BY score DESC, nb) AS similarity_items
FROM directed GROUP BY item_key
"""

RATINGS_USER_VECTORS = "WITH " + _RATINGS + r"""
SELECT fv AS user_id,
       list(struct_pack(key := sku, score := CAST(score AS FLOAT)) ORDER BY sku) AS interacted_items
FROM m JOIN sz USING (fv) WHERE sz.n_items BETWEEN 2 AND 200 GROUP BY fv
"""


RATINGS_NEIGHBOR_LISTS = "WITH " + _RATINGS + r"""
, k AS (SELECT m.* FROM m JOIN sz USING (fv) WHERE sz.n_items BETWEEN 2 AND 200),
pairs AS (
  SELECT a.sku AS item_a, b.sku AS item_b, sum(a.score * b.score / (na.norm * nb.norm)) AS score
  FROM k a JOIN k b ON a.fv = b.fv AND a.sku < b.sku
  JOIN nm na ON na.sku = a.sku JOIN nm nb ON nb.sku = b.sku
  WHERE na.norm > 0 AND nb.norm > 0
  GROUP BY ALL
),
directed AS (
  SELECT item_a AS item_key, item_b AS nb, CAST(score AS FLOAT) AS score FROM pairs
  UNION ALL
  SELECT item_b, item_a, CAST(score AS FLOAT) FROM pairs
)
SELECT item_key, list(struct_pack(key := nb, score := score) ORDER BY score DESC, nb) AS similarity_items
FROM directed GROUP BY item_key
"""

ITEM_VIEW_CONVERSION = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
, ranged AS (
  SELECT e.* FROM entries e, run WHERE e.dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3
),
per_user AS (
  SELECT item_key, usr, count(*) FILTER (WHERE w = 0.5) AS views,
         count(*) FILTER (WHERE w = 6.0) AS order_lines
  FROM ranged GROUP BY ALL
)
SELECT item_key, sum(views) AS views, count(*) FILTER (WHERE views > 0) AS viewers,
       sum(order_lines) AS order_lines, count(*) FILTER (WHERE order_lines > 0) AS buyers,
       count(*) FILTER (WHERE views > 0 AND order_lines > 0) AS converted,
       CASE WHEN count(*) FILTER (WHERE views > 0) > 0
            THEN (count(*) FILTER (WHERE views > 0 AND order_lines > 0))::DOUBLE
                 / count(*) FILTER (WHERE views > 0) END AS conversion
FROM per_user GROUP BY item_key
"""

EXPORTED_EVENT_COUNTS = "WITH " + _SESSION_RUN + "," + _COMPLETE + r"""
, s AS (SELECT f.* FROM flags f, srun WHERE f.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3),
h AS (SELECT s.dt, s.fullvisitorid AS usr, s.purchase_hits, s.bad, u.hit FROM s, unnest(s.hits) AS u(hit)),
orders AS (
  SELECT row_number() OVER () AS oid, dt, usr, hit.product AS product FROM h
  WHERE hit.ecommerceaction.action_type = '6' AND purchase_hits > 0 AND NOT bad
),
items AS (
  SELECT oid, g.i,
         CASE WHEN regexp_matches(product[g.i].productSKU, '-[0-9]')
              THEN regexp_extract(product[g.i].productSKU, '(.*)-[0-9]+', 1) END AS grp,
         product[g.i].productQuantity AS quantity
  FROM orders, generate_series(1, CAST(coalesce(len(product), 0) AS BIGINT)) g(i)
),
per_order AS (
  SELECT o.oid, o.dt, o.usr,
         coalesce(min(i.i) FILTER (WHERE i.grp IS NULL) - 1, count(i.i)) AS prefix,
         count(i.i) FILTER (WHERE i.grp IS NULL) AS broken,
         sum(i.quantity) AS units
  FROM orders o LEFT JOIN items i USING (oid) GROUP BY o.oid, o.dt, o.usr
),
ev AS (
  SELECT dt, 'productview' AS kind, usr, CASE WHEN hit.product[1].productSKU IS NOT NULL THEN 1 ELSE 0 END AS entries, 0 AS units
  FROM h WHERE hit.ecommerceaction.action_type = '2'
  UNION ALL
  SELECT dt, 'search', usr, 0, 0 FROM h WHERE instr(hit.page.pagePath, '/?q=') > 0
  UNION ALL
  SELECT dt, 'orderconfirmation', usr, prefix, CASE WHEN broken = 0 THEN coalesce(units, 0) ELSE 0 END FROM per_order
)
SELECT dt, kind, count(*) AS lines, count(*) FILTER (WHERE usr <> '') AS valid_lines,
       CAST(sum(CASE WHEN usr <> '' THEN entries ELSE 0 END) AS BIGINT) AS entries,
       CAST(sum(CASE WHEN usr <> '' THEN units ELSE 0 END) AS BIGINT) AS units
FROM ev GROUP BY dt, kind
"""

VISITOR_RECOMMENDATIONS = _NEIGHBOR + r"""
, near AS (
  SELECT item_a AS item_key, item_b AS neighbor_key, cosine FROM cosines
  UNION ALL SELECT item_b, item_a, cosine FROM cosines
),
candidates AS (
  SELECT k.usr, n.neighbor_key AS item_key, sum(k.score * n.cosine) AS score
  FROM kept k JOIN near n USING (item_key)
  WHERE NOT EXISTS (SELECT 1 FROM kept o WHERE o.usr = k.usr AND o.item_key = n.neighbor_key)
  GROUP BY ALL
)
SELECT usr AS "user", CAST(row_number() OVER (PARTITION BY usr ORDER BY round(score, 6) DESC, item_key) AS INTEGER) AS rank,
       item_key, score
FROM candidates QUALIFY rank <= 10
"""

RECOMMENDATION_BACKTEST = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + "," + _SALES + r"""
, days AS (SELECT DISTINCT dt FROM event_lines),
runs AS (
  SELECT CAST(d.dt + 1 AS DATE) AS r FROM days d
  WHERE (SELECT count(*) FROM days b WHERE b.dt BETWEEN d.dt - 6 AND d.dt) = 7
),
learned AS (
  SELECT r, usr, item_key,
         sum(w * exp(-0.03 * floor((epoch_ms(CAST(r AS TIMESTAMP)) - local_ms) / 86400000.0))) AS score
  FROM runs JOIN entries ON dt BETWEEN r - 7 AND r - 3 GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY r, usr) AS n FROM learned),
kept AS (SELECT r, usr, item_key, score FROM sized WHERE n BETWEEN 2 AND 20),
scaled AS (SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY r, item_key)) AS value FROM kept),
near AS (
  SELECT a.r, a.item_key, b.item_key AS neighbor_key, sum(a.value * b.value) AS cosine
  FROM scaled a JOIN scaled b ON a.r = b.r AND a.usr = b.usr AND a.item_key <> b.item_key GROUP BY ALL
),
candidates AS (
  SELECT k.r, k.usr, n.neighbor_key AS item_key, sum(k.score * n.cosine) AS score
  FROM kept k JOIN near n ON n.r = k.r AND n.item_key = k.item_key
  WHERE (k.r, k.usr, n.neighbor_key) NOT IN (SELECT (r, usr, item_key) FROM kept)
  GROUP BY ALL
),
by_neighbor AS (
  SELECT r, usr, item_key, 'neighbor' AS method FROM candidates
  QUALIFY row_number() OVER (PARTITION BY r, usr ORDER BY round(score, 6) DESC, item_key) <= 10
),
units AS (SELECT r, item_key, sum(quantity) AS units FROM runs JOIN sold ON dt BETWEEN r - 7 AND r - 3 GROUP BY ALL),
by_seller AS (
  SELECT u.r, t.usr, u.item_key, 'top_seller' AS method
  FROM units u JOIN (SELECT DISTINCT r, usr FROM kept) t ON t.r = u.r
  WHERE (u.r, t.usr, u.item_key) NOT IN (SELECT (r, usr, item_key) FROM kept)
  QUALIFY row_number() OVER (PARTITION BY u.r, t.usr ORDER BY u.units DESC, u.item_key) <= 10
),
fresh AS (
  SELECT DISTINCT r, usr, item_key FROM runs JOIN entries ON dt BETWEEN r - 2 AND r - 1
  WHERE (r, usr) IN (SELECT (r, usr) FROM kept) AND (r, usr, item_key) NOT IN (SELECT (r, usr, item_key) FROM kept)
),
tried AS (
  SELECT f.r, m.method, f.usr, f.item_key, b.item_key IS NOT NULL AS hit
  FROM fresh f CROSS JOIN (VALUES ('neighbor'), ('top_seller')) m(method)
  LEFT JOIN (SELECT * FROM by_neighbor UNION ALL SELECT * FROM by_seller) b
    ON b.r = f.r AND b.usr = f.usr AND b.item_key = f.item_key AND b.method = m.method
)
SELECT runs.r AS run_date, m.method, count(DISTINCT t.usr) AS users, count(t.usr) AS new_items,
       count(*) FILTER (WHERE t.hit) AS hits, count(DISTINCT t.usr) FILTER (WHERE t.hit) AS users_hit,
       CASE WHEN count(t.usr) > 0 THEN count(*) FILTER (WHERE t.hit) / count(t.usr) END AS recall
FROM runs CROSS JOIN (VALUES ('neighbor'), ('top_seller')) m(method)
LEFT JOIN tried t ON t.r = runs.r AND t.method = m.method
GROUP BY ALL
"""

BOUGHT_TOGETHER = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
, basket AS (SELECT DISTINCT order_id, item_key FROM order_lines WHERE order_id IS NOT NULL),
alone AS (SELECT item_key, count(*) AS orders FROM basket GROUP BY item_key),
pair AS (
  SELECT a.item_key AS item_a, b.item_key AS item_b, count(*) AS orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_key < b.item_key GROUP BY ALL
)
SELECT item_a, item_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders * (SELECT count(DISTINCT order_id) FROM basket) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pair p JOIN alone a ON a.item_key = item_a JOIN alone b ON b.item_key = item_b
"""

SEARCH_TERM_PRODUCTS = r"""
WITH s AS (SELECT row_number() OVER () AS id, fullvisitorid, hits FROM web_sessions),
h AS (SELECT id, fullvisitorid, i, hits[i] AS hit FROM s, range(1, len(hits) + 1) r(i)),
q AS (
  SELECT *, CASE WHEN instr(hit.page.pagePath, '/?q=') > 0
                 THEN substr(hit.page.pagePath, instr(hit.page.pagePath, '/?q=') + 4) END AS query
  FROM h
),
after AS (
  SELECT fullvisitorid, hit, last_value(query IGNORE NULLS) OVER (
    PARTITION BY id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM q
)
SELECT latest AS query, hit.product[1].productSKU AS sku, count(*) AS views,
       count(DISTINCT fullvisitorid) AS visitors, any_value(n.searches) AS searches
FROM after JOIN (SELECT query, count(*) AS searches FROM q WHERE query IS NOT NULL GROUP BY query) n ON n.query = latest
WHERE hit.ecommerceaction.action_type = '2' AND hit.product[1].productSKU IS NOT NULL
GROUP BY ALL
"""

_EXPORTED = r"""
dt, kind, CAST(1 AS BIGINT) AS schema_version, '' AS gender, '11' AS bid, '_392' AS customer_user_id,
fullvisitorid AS djucid, 'bid' AS bid_type, 'customer_user_id' AS customer_user_id_type, 'djUCID' AS djucid_type,
device.browser AS client, device.operatingSystem AS os, device.deviceCategory AS origin, 'fish' AS tracker,
hit.page.pagePath AS url, hit.referer AS url_referrer, now AS created_at, now AS local_timestamp, now AS sent_at
"""

EXPORTED_EVENT_SCHEMA = "WITH " + _SESSION_RUN + r"""
, s AS (
  SELECT w.*, epoch_ms(CAST(srun.as_of_day AS TIMESTAMP)) AS now,
    (SELECT count(*) FROM unnest(w.hits) AS u(h) WHERE h.ecommerceaction.action_type = '6') > 0
    AND NOT EXISTS (SELECT 1 FROM unnest(w.hits) AS u(h), unnest(h.product) AS v(p)
                    WHERE p.productSKU IS NULL OR p.productQuantity IS NULL) AS complete
  FROM web_sessions w, srun WHERE w.dt BETWEEN srun.as_of_day - 7 AND srun.as_of_day - 3
),
h AS (SELECT dt, fullvisitorid, device, now, complete, hits[1].page.pagePath AS first_page, u.hit FROM s, unnest(hits) AS u(hit)),
v AS (SELECT *, 'productview' AS kind FROM h WHERE hit.ecommerceaction.action_type = '2'),
o AS (SELECT *, 'orderconfirmation' AS kind FROM h WHERE hit.ecommerceaction.action_type = '6' AND complete),
q AS (SELECT *, 'search' AS kind FROM h WHERE instr(hit.page.pagePath, '/?q=') > 0),
found AS (
  SELECT """ + _EXPORTED + r""", hit.product[1].v2ProductName AS title, hit.product[1].productBrand AS brand,
    hit.product[1].productPrice / 10000000.0 AS price_current, hit.product[1].productPrice / 10000000.0 AS price_previous,
    hit.product[1].productSKU AS group_id, coalesce(list_transform(hit.product, lambda p: p.productSKU), []) AS skus,
    coalesce(list_transform(string_split(hit.product[1].v2productCategory, ','),
             lambda c: struct_pack(name := c, slug := replace(c, ' ', '-'))), []) AS categories,
    categories AS main_category_path, hit.page.pagePath AS product_url, [first_page] AS images
  FROM v
  UNION ALL BY NAME
  SELECT """ + _EXPORTED + r""", hit.transaction.transactionId AS order_id,
    coalesce(list_transform(hit.product, lambda p: struct_pack(
      brand := p.productBrand, price_current := p.productPrice / 10000000.0, price_previous := p.productPrice / 10000000.0,
      group_id := CASE WHEN regexp_matches(p.productSKU, '-[0-9]') THEN regexp_extract(p.productSKU, '(.*)-[0-9]+', 1) END,
      skus := [coalesce(CASE WHEN regexp_matches(p.productSKU, '-[0-9]') THEN regexp_extract(p.productSKU, '(.*)-[0-9]+', 1) END,
                        p.productSKU), p.productSKU],
      main_category_path := coalesce(list_transform(string_split(p.v2productCategory, '|'),
                                     lambda c: struct_pack(name := c, slug := replace(c, ' ', '-'))), []))), []) AS products,
    coalesce(list_transform(hit.product, lambda p: p.productQuantity), []) AS quantities
  FROM o
  UNION ALL BY NAME
  SELECT """ + _EXPORTED + r""", substr(hit.page.pagePath, instr(hit.page.pagePath, '/?q=') + 4) AS query,
    'keyword' AS query_type
  FROM q
)
SELECT * FROM found
"""

_CATALOG = r"""
views AS (
  SELECT view_item AS item_key, local_ms, dt, line FROM valid WHERE event_type = 'productview' AND view_item IS NOT NULL
),
latest AS (
  SELECT item_key, local_ms AS last_seen_ms, json_extract(line, '$.event.details.product') AS p,
         min(local_ms) OVER (PARTITION BY item_key) AS first_seen_ms
  FROM views QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY local_ms DESC, dt DESC, line DESC) = 1
),
catalog AS (
  SELECT item_key, p ->> '$.title' AS title, p ->> '$.brand.name' AS brand,
         CASE WHEN json_type(p, '$.price.current') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(p ->> '$.price.current' AS DOUBLE) END AS price,
         p ->> '$.url' AS url, p ->> '$.images[0]' AS image,
         CASE WHEN json_type(p, '$.main_category_path') = 'ARRAY'
              THEN CAST(p ->> '$.main_category_path[*].name' AS VARCHAR[]) END AS category,
         first_seen_ms, last_seen_ms
  FROM latest
)
"""

PRODUCT_CATALOG = "WITH " + _TYPED + "," + _CATALOG + r"""
SELECT * FROM catalog
"""

PRODUCT_PAGE_FEED = _NEIGHBOR + "," + _SALES + "," + _CATALOG + r"""
, near AS (
  SELECT item_a AS page_key, item_b AS item_key, cosine FROM cosines
  UNION ALL SELECT item_b, item_a, cosine FROM cosines
),
units AS (
  SELECT item_key, sum(quantity) AS units FROM sold, run
  WHERE dt BETWEEN run.as_of_day - 7 AND run.as_of_day - 3 GROUP BY item_key
),
candidates AS (
  SELECT page_key, item_key, 'neighbor' AS source, round(cosine, 6) AS score FROM near
  UNION ALL
  SELECT c.item_key, u.item_key, 'top_seller', u.units FROM catalog c, units u
  WHERE c.item_key <> u.item_key AND (c.item_key, u.item_key) NOT IN (SELECT (page_key, item_key) FROM near)
)
SELECT page_key, CAST(row_number() OVER (PARTITION BY page_key ORDER BY source, score DESC, item_key) AS INTEGER) AS rank,
       item_key, source, f.title, f.price, f.url
FROM candidates JOIN catalog f USING (item_key) WHERE page_key IN (SELECT item_key FROM catalog)
QUALIFY rank <= 10
"""

BOUGHT_AFTER_VIEWING = "WITH " + _TYPED + "," + _RUN + "," + _ENTRIES + r"""
, viewed AS (SELECT usr, item_key, local_ms FROM entries WHERE w = 0.5),
viewers AS (SELECT item_key, count(DISTINCT usr) AS viewers FROM viewed GROUP BY item_key)
SELECT v.item_key AS viewed_key, o.item_key AS ordered_key, count(DISTINCT v.usr) AS buyers, n.viewers,
       count(DISTINCT v.usr) / n.viewers AS share
FROM viewed v JOIN order_lines o ON o.usr = v.usr AND o.local_ms > v.local_ms AND o.local_ms <= v.local_ms + 7 * 86400000
JOIN viewers n ON n.item_key = v.item_key
GROUP BY v.item_key, o.item_key, n.viewers
"""

ABANDONED_CARTS = r"""
WITH h AS (
  SELECT fullvisitorid, visitstarttime * 1000 + coalesce(hit.time, 0) AS ms, hit.ecommerceaction.action_type AS action,
         p.productSKU AS sku,
         coalesce(CASE WHEN regexp_matches(sku, '-[0-9]') THEN regexp_extract(sku, '(.*)-[0-9]+', 1) END, sku) AS item_key
  FROM (SELECT fullvisitorid, visitstarttime, unnest(hits) AS hit FROM web_sessions), unnest(hit.product) AS u(p)
  WHERE p.productSKU IS NOT NULL
),
added AS (SELECT *, max(ms) OVER (PARTITION BY fullvisitorid, item_key) AS last FROM h WHERE action = '3')
SELECT fullvisitorid, item_key, last AS last_added_ms, list_sort(list(DISTINCT sku)) AS skus
FROM added a WHERE ms = last AND NOT EXISTS (
  SELECT 1 FROM h b WHERE b.action = '6' AND b.fullvisitorid = a.fullvisitorid AND b.item_key = a.item_key AND b.ms >= a.last)
GROUP BY ALL
"""


# Query name -> reference SQL.
BY_QUERY = {
    "parse_event_lines": PARSE_EVENT_LINES,
    "event_line_quarantine": EVENT_LINE_QUARANTINE,
    "valid_events": VALID_EVENTS,
    "view_interactions": VIEW_INTERACTIONS,
    "order_interactions": ORDER_INTERACTIONS,
    "scored_interactions": SCORED_INTERACTIONS,
    "daily_user_scores": DAILY_USER_SCORES,
    "merged_user_scores": MERGED_USER_SCORES,
    "active_users": ACTIVE_USERS,
    "item_norms": ITEM_NORMS,
    "oversampling_factor": OVERSAMPLING_FACTOR,
    "item_sampling_stats": ITEM_SAMPLING_STATS,
    "item_pair_products": ITEM_PAIR_PRODUCTS,
    "item_cosine_pairs": ITEM_COSINE_PAIRS,
    "directed_neighbor_pairs": DIRECTED_NEIGHBOR_PAIRS,
    "order_line_quantities": ORDER_LINE_QUANTITIES,
    "daily_units": DAILY_UNITS,
    "top_sellers": TOP_SELLERS,
    "trailing_top_sellers": TRAILING_TOP_SELLERS,
    "event_time_daily_units": EVENT_TIME_DAILY_UNITS,
    "late_event_lag": LATE_EVENT_LAG,
    "day_range_lines": DAY_RANGE_LINES,
    "session_hits": SESSION_HITS,
    "product_view_hits": PRODUCT_VIEW_HITS,
    "complete_purchase_sessions": COMPLETE_PURCHASE_SESSIONS,
    "export_search_events": EXPORT_SEARCH_EVENTS,
    "search_term_counts": SEARCH_TERM_COUNTS,
    "order_sku_groups": ORDER_SKU_GROUPS,
    "export_order_events": EXPORT_ORDER_EVENTS,
    "top_sellers_from_sessions": TOP_SELLERS_FROM_SESSIONS,
    "ratings_item_stats": RATINGS_ITEM_STATS,
    "ratings_active_users": RATINGS_ACTIVE_USERS,
    "ratings_similarity_exact": RATINGS_SIMILARITY_EXACT,
    "ratings_for_item": RATINGS_FOR_ITEM,
    "ratings_item_index": RATINGS_ITEM_INDEX,
    "user_vectors": USER_VECTORS,
    "merged_user_matrix": MERGED_USER_MATRIX,
    "daily_user_matrix": DAILY_USER_MATRIX,
    "item_neighbors": ITEM_NEIGHBORS,
    "populated_days": POPULATED_DAYS,
    "refresh_user_score_partials": REFRESH_USER_SCORE_PARTIALS,
    "refresh_unit_partials": REFRESH_UNIT_PARTIALS,
    "visitor_event_sessions": VISITOR_EVENT_SESSIONS,
    "category_paths": CATEGORY_PATHS,
    "export_view_events": EXPORT_VIEW_EVENTS,
    "sessions_to_events": SESSIONS_TO_EVENTS,
    "item_neighbors_from_sessions": ITEM_NEIGHBORS_FROM_SESSIONS,
    "ratings_user_vectors": RATINGS_USER_VECTORS,
    "ratings_neighbor_lists": RATINGS_NEIGHBOR_LISTS,
    "item_view_conversion": ITEM_VIEW_CONVERSION,
    "exported_event_counts": EXPORTED_EVENT_COUNTS,
    "bought_together": BOUGHT_TOGETHER,
    "search_term_products": SEARCH_TERM_PRODUCTS,
    "exported_event_schema": EXPORTED_EVENT_SCHEMA,
    "product_catalog": PRODUCT_CATALOG,
    "product_page_feed": PRODUCT_PAGE_FEED,
    "bought_after_viewing": BOUGHT_AFTER_VIEWING,
    "abandoned_carts": ABANDONED_CARTS,
}
