"""Independent DuckDB formulations of the warehouse jobs.

Each constant states in plain SQL what one job returns, over the raw tables
registered as views under their own names. Tests run them on DuckDB and
compare with the Spark jobs; they are written separately from the Spark code
so that a shared mistake is unlikely. `CLEAN` is the common prefix: the
cleaned, constraint-checked sources as CTEs.
"""

from __future__ import annotations

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _dec(c: str, p: int, s: int) -> str:
    # through text, so that rounding is half up on the shortest decimal form
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{s}))"


CLEAN = f"""
WITH
tr_all AS (
  SELECT product_category_name, product_category_name_english FROM category_translation
  UNION ALL
  SELECT DISTINCT p.product_category_name, p.product_category_name FROM products p
  WHERE p.product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_translation t
                    WHERE t.product_category_name = p.product_category_name)),
tr_ok AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY product_category_name) AS k FROM tr_all)
  WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
    AND length(product_category_name) <= 100 AND length(product_category_name_english) <= 100
    AND k = 1),
prod_ok AS (
  SELECT product_id, product_category_name,
         TRY_CAST(product_name_lenght AS SMALLINT) AS product_name_length,
         CAST(product_description_lenght AS INTEGER) AS product_description_length,
         TRY_CAST(product_photos_qty AS SMALLINT) AS product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS k FROM products) p
  WHERE product_id IS NOT NULL AND length(product_id) <= 32
    AND (product_category_name IS NULL OR length(product_category_name) <= 100)
    AND k = 1
    AND (product_category_name IS NULL OR product_category_name IN (SELECT product_category_name FROM tr_ok))),
sel_ok AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
  FROM (SELECT *, count(*) OVER (PARTITION BY seller_id) AS k FROM sellers)
  WHERE seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL AND seller_city IS NOT NULL
    AND seller_state IS NOT NULL AND length(seller_id) <= 32 AND length(seller_zip_code_prefix) <= 5
    AND length(seller_city) <= 100 AND length(seller_state) <= 2 AND k = 1),
cust_ok AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS k FROM customers)
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    AND customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL
    AND customer_state IS NOT NULL AND length(customer_id) <= 32
    AND length(customer_unique_id) <= 32 AND length(customer_zip_code_prefix) <= 5
    AND length(customer_city) <= 100 AND length(customer_state) <= 2 AND k = 1),
geo_ok AS (
  SELECT * FROM (
    SELECT geolocation_zip_code_prefix, {_dec('geolocation_lat', 10, 7)} AS geolocation_lat,
           {_dec('geolocation_lng', 10, 7)} AS geolocation_lng, geolocation_city, geolocation_state
    FROM geolocation)
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
    AND geolocation_lng IS NOT NULL AND geolocation_city IS NOT NULL
    AND geolocation_state IS NOT NULL AND length(geolocation_zip_code_prefix) <= 5
    AND length(geolocation_city) <= 100 AND length(geolocation_state) <= 2),
ord_typed AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_ts('order_approved_at')} AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM market_orders),
ord_ok AS (
  SELECT * EXCLUDE (k) FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS k FROM ord_typed)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
    AND length(order_id) <= 32 AND length(customer_id) <= 32 AND length(order_status) <= 20
    AND k = 1 AND customer_id IN (SELECT customer_id FROM cust_ok)),
item_typed AS (
  SELECT order_id, TRY_CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_date,
         {_dec('price', 10, 2)} AS price, {_dec('freight_value', 10, 2)} AS freight_value
  FROM order_items),
item_ok AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS k FROM item_typed)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
    AND freight_value IS NOT NULL AND length(order_id) <= 32 AND length(product_id) <= 32
    AND length(seller_id) <= 32 AND k = 1
    AND order_id IN (SELECT order_id FROM ord_ok)
    AND product_id IN (SELECT product_id FROM prod_ok)
    AND seller_id IN (SELECT seller_id FROM sel_ok)),
pay_typed AS (
  SELECT order_id, TRY_CAST(payment_sequential AS SMALLINT) AS payment_sequential, payment_type,
         TRY_CAST(payment_installments AS SMALLINT) AS payment_installments,
         {_dec('payment_value', 10, 2)} AS payment_value
  FROM order_payments),
pay_ok AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS k FROM pay_typed)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
    AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
    AND length(order_id) <= 32 AND length(payment_type) <= 20 AND k = 1
    AND order_id IN (SELECT order_id FROM ord_ok)),
rev_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY source_line DESC) AS rn
                 FROM order_reviews) WHERE rn = 1),
rev_typed AS (
  SELECT review_id, order_id, TRY_CAST(review_score AS SMALLINT) AS review_score,
         review_comment_title, review_comment_message,
         {_ts('review_creation_date')} AS review_creation_date,
         {_ts('review_answer_timestamp')} AS review_answer_timestamp
  FROM rev_last),
rev_ok AS (
  SELECT * FROM rev_typed
  WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
    AND review_creation_date IS NOT NULL AND length(review_id) <= 32 AND length(order_id) <= 32
    AND (review_comment_title IS NULL OR length(review_comment_title) <= 255)
    AND review_score BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM ord_ok)),
pay_sum AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
         count(DISTINCT payment_type) AS payment_methods_count,
         max(payment_installments) AS max_installments
  FROM pay_ok GROUP BY order_id),
enriched AS (
  SELECT i.*, t.product_category_name_english AS product_category_name_en, s.seller_state
  FROM item_ok i LEFT JOIN prod_ok p USING (product_id)
  LEFT JOIN tr_ok t ON t.product_category_name = p.product_category_name
  LEFT JOIN sel_ok s USING (seller_id)),
fact AS (
  SELECT e.order_id, e.order_item_id, o.customer_id, e.product_id, e.seller_id,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_status,
         o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, ps.total_payment_value AS order_total_payment_value,
         ps.payment_methods_count, ps.max_installments, e.price, e.freight_value,
         e.price + e.freight_value AS item_total, e.product_category_name_en, e.seller_state
  FROM enriched e JOIN ord_ok o USING (order_id) LEFT JOIN pay_sum ps USING (order_id)),
centroids AS (
  SELECT zip_code_prefix, lat, lng, city, state FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           CAST(avg(geolocation_lat) AS DECIMAL(14,11)) AS lat,
           CAST(avg(geolocation_lng) AS DECIMAL(14,11)) AS lng
    FROM geo_ok GROUP BY 1) m
  JOIN (SELECT zip, city FROM (
          SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
                 row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                    ORDER BY count(*) DESC, geolocation_city) AS r
          FROM geo_ok GROUP BY 1, 2) WHERE r = 1) c ON c.zip = m.zip_code_prefix
  JOIN (SELECT zip, state FROM (
          SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
                 row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                    ORDER BY count(*) DESC, geolocation_state) AS r
          FROM geo_ok GROUP BY 1, 2) WHERE r = 1) s ON s.zip = m.zip_code_prefix),
rollup AS (
  SELECT order_id, customer_id, min(seller_id) AS seller_id, order_purchase_timestamp,
         order_delivered_customer_date, order_estimated_delivery_date,
         CAST(sum(price) AS DECIMAL(20,2)) AS order_price,
         CAST(sum(freight_value) AS DECIMAL(20,2)) AS order_freight_value,
         count(*) AS item_count, max(order_total_payment_value) AS order_total_payment_value,
         max(payment_methods_count) AS payment_methods_count,
         max(max_installments) AS max_installments,
         min(product_category_name_en) AS product_category_name_en
  FROM fact WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  GROUP BY order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
           order_estimated_delivery_date),
delivery AS (
  SELECT r.order_id, r.customer_id, r.seller_id,
         CAST(month(r.order_purchase_timestamp) AS INTEGER) AS month,
         CAST(dayofweek(r.order_purchase_timestamp) AS INTEGER) AS day_of_week,
         dayofweek(r.order_purchase_timestamp) IN (0, 6) AS is_weekend,
         c.customer_state, s.seller_state,
         2 * 6371 * asin(CASE WHEN h > 1 THEN 1 ELSE h END) AS seller_customer_distance_km,
         r.order_price, r.order_freight_value, r.item_count, r.order_total_payment_value,
         r.payment_methods_count, r.max_installments, r.product_category_name_en,
         CAST(r.order_delivered_customer_date > r.order_estimated_delivery_date AS INTEGER) AS is_late,
         r.order_purchase_timestamp, r.order_delivered_customer_date, r.order_estimated_delivery_date
  FROM rollup r LEFT JOIN cust_ok c USING (customer_id) LEFT JOIN sel_ok s ON s.seller_id = r.seller_id
  LEFT JOIN centroids cz ON cz.zip_code_prefix = c.customer_zip_code_prefix
  LEFT JOIN centroids sz ON sz.zip_code_prefix = s.seller_zip_code_prefix,
  LATERAL (SELECT sqrt(
             pow(sin(radians(CAST(cz.lat AS DOUBLE) - CAST(sz.lat AS DOUBLE)) / 2), 2)
             + cos(radians(CAST(sz.lat AS DOUBLE))) * cos(radians(CAST(cz.lat AS DOUBLE)))
               * pow(sin(radians(CAST(cz.lng AS DOUBLE) - CAST(sz.lng AS DOUBLE)) / 2), 2)) AS h)),
review AS (
  SELECT d.* EXCLUDE (is_late, order_purchase_timestamp, order_delivered_customer_date,
                      order_estimated_delivery_date),
         (epoch(d.order_delivered_customer_date) - epoch(d.order_purchase_timestamp)) / 86400.0 AS delivery_days,
         (epoch(d.order_delivered_customer_date) - epoch(d.order_estimated_delivery_date)) / 86400.0 AS delivery_delta_days,
         d.is_late AS was_late, m.review_score,
         CAST(m.review_score <= 2 AS INTEGER) AS is_negative_review,
         d.order_purchase_timestamp
  FROM delivery d JOIN (SELECT order_id, min(review_score) AS review_score FROM rev_ok GROUP BY 1) m
  USING (order_id)),
weekly AS (
  SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, product_category_name_en,
         count(DISTINCT order_id) AS orders, count(*) AS items_sold,
         CAST(sum(price) AS DECIMAL(20,2)) AS revenue
  FROM fact WHERE product_category_name_en IS NOT NULL GROUP BY 1, 2),
dates AS (
  SELECT CAST(d AS DATE) AS date_day FROM (
    SELECT unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)),
                                  max(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS d
    FROM ord_typed))
"""

PARSED_MARKET_ORDERS = CLEAN + "SELECT * FROM ord_typed"

UNPARSEABLE_TIME_VALUES = CLEAN + f"""
, melted AS (
  SELECT 'market_orders' AS source_table, c AS column_name, v AS raw_value FROM (
    UNPIVOT (SELECT order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                    order_delivered_customer_date, order_estimated_delivery_date FROM market_orders)
    ON COLUMNS(*) INTO NAME c VALUE v)
  UNION ALL SELECT 'order_items', 'shipping_limit_date', shipping_limit_date FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_creation_date', review_creation_date FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_answer_timestamp FROM order_reviews)
SELECT source_table, column_name, raw_value, count(*) AS rows FROM melted
WHERE raw_value IS NOT NULL AND raw_value <> '' AND ({_ts('raw_value')}) IS NULL
GROUP BY 1, 2, 3
"""

CLEAN_ORDER_REVIEWS = CLEAN + "SELECT * FROM rev_typed"

REPEATED_REVIEW_IDS = """
SELECT review_id, count(*) AS copies, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT review_score) AS distinct_scores, max(source_line) AS kept_source_line,
       CAST(arg_max(review_score, source_line) AS INTEGER) AS kept_score
FROM order_reviews GROUP BY review_id HAVING count(*) > 1
"""

PATCHED_CATEGORY_TRANSLATION = """
SELECT product_category_name, product_category_name_english, false AS added FROM category_translation
UNION ALL
SELECT DISTINCT product_category_name, product_category_name, true FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
"""

ZIP_CENTROIDS = CLEAN + "SELECT * FROM centroids"

ORDER_ITEMS_ENRICHED = CLEAN + "SELECT * FROM enriched"

ORDER_PAYMENT_SUMMARY = CLEAN + "SELECT * FROM pay_sum"

DIM_PRODUCT = CLEAN + """
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS product_category_name_en,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       p.product_photos_qty
FROM prod_ok p LEFT JOIN tr_ok t USING (product_category_name)
"""

DIM_DATE = CLEAN + """
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       monthname(date_day) AS month_name, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, CAST(quarter(date_day) AS INTEGER) AS quarter,
       dayofweek(date_day) IN (0, 6) AS is_weekend
FROM dates
"""

FACT_ORDERS = CLEAN + "SELECT * FROM fact"

DELIVERED_ORDER_ROLLUP = CLEAN + "SELECT * FROM rollup"

ML_DELIVERY_DELAY_FEATURES = CLEAN + """
SELECT * EXCLUDE (order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date)
FROM delivery
"""

ML_REVIEW_FEATURES = CLEAN + "SELECT * EXCLUDE (order_purchase_timestamp) FROM review"

ML_WEEKLY_DEMAND_FEATURES = CLEAN + "SELECT * FROM weekly"

TOP_CATEGORIES_BY_REVENUE = CLEAN + """
SELECT product_category_name_en, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY 1 ORDER BY revenue DESC, product_category_name_en ASC NULLS LAST LIMIT 10
"""

CATEGORY_REVENUE_IN_YEAR = CLEAN + """
SELECT product_category_name_en, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM fact WHERE year(order_date) = 2023
GROUP BY 1 ORDER BY revenue DESC, product_category_name_en ASC NULLS LAST LIMIT 10
"""

MONTHLY_REVENUE = CLEAN + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM fact JOIN dates ON dates.date_day = fact.order_date GROUP BY 1, 2
"""

TOP_SELLERS_BY_REVENUE = CLEAN + """
SELECT f.seller_id, s.seller_state, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.price) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN sel_ok s USING (seller_id)
GROUP BY 1, 2 ORDER BY revenue DESC, f.seller_id ASC NULLS LAST LIMIT 10
"""

DELIVERY_DAYS_BY_STATE = CLEAN + """
SELECT c.customer_state,
       CAST(round(CAST(sum(epoch(f.order_delivered_customer_date) - epoch(f.order_purchase_timestamp)) AS DECIMAL(38,6))
                  / (count(*) * 86400), 1) AS DECIMAL(10,1)) AS avg_delivery_days,
       count(*) AS delivered_orders
FROM fact f JOIN cust_ok c USING (customer_id)
WHERE f.order_delivered_customer_date IS NOT NULL GROUP BY 1
"""

DELIVERY_DAYS_BY_CATEGORY = CLEAN + """
SELECT product_category_name_en,
       CAST(round(CAST(sum(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) AS DECIMAL(38,6))
                  / (count(*) * 86400), 1) AS DECIMAL(10,1)) AS avg_delivery_days,
       count(*) AS items
FROM fact WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1
"""

ORDERS_BY_STATUS = CLEAN + """
SELECT order_status, count(DISTINCT order_id) AS orders FROM fact GROUP BY 1
"""

CUSTOMERS_BY_STATE = CLEAN + """
SELECT customer_state AS state, count(*) AS customers FROM cust_ok
GROUP BY 1 ORDER BY customers DESC, state ASC NULLS LAST LIMIT 10
"""

ORDER_VALUE_BY_PAYMENT_METHODS = CLEAN + """
SELECT payment_methods_count,
       CAST(round(avg(order_total_payment_value), 2) AS DECIMAL(20,2)) AS avg_order_value,
       count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT order_id, payment_methods_count, order_total_payment_value FROM fact)
GROUP BY 1
"""

BEST_SELLING_CATEGORIES = CLEAN + """
SELECT product_category_name_en, count(*) AS items_sold FROM fact
WHERE product_category_name_en IS NOT NULL
GROUP BY 1 ORDER BY items_sold DESC, product_category_name_en LIMIT 5
"""

REVIEW_SCORE_BY_LATENESS = CLEAN + """
SELECT was_late, count(*) AS orders, avg(review_score) AS avg_score,
       avg(is_negative_review) AS negative_share
FROM review GROUP BY 1
"""

CATEGORY_REVIEW_SCORES = CLEAN + """
SELECT product_category_name_en, count(*) AS orders, avg(review_score) AS avg_score,
       avg(is_negative_review) AS negative_share, avg(was_late) AS late_share
FROM review GROUP BY 1
"""

SELLER_SCORECARD = CLEAN + """
SELECT f.seller_id, s.seller_state, f.orders, f.revenue,
       coalesce(d.delivered_orders, 0) AS delivered_orders, d.late_share, r.avg_review_score
FROM (SELECT seller_id, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
      FROM fact GROUP BY 1) f
LEFT JOIN sel_ok s USING (seller_id)
LEFT JOIN (SELECT seller_id, count(*) AS delivered_orders, avg(is_late) AS late_share
           FROM delivery GROUP BY 1) d USING (seller_id)
LEFT JOIN (SELECT seller_id, avg(review_score) AS avg_review_score FROM review GROUP BY 1) r
  USING (seller_id)
"""

SELLER_HISTORY_AT_PURCHASE = CLEAN + """
, sold AS (SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d, order_status FROM fact),
reviewed AS (SELECT s.seller_id, s.t, r.review_creation_date AS c, r.review_score FROM sold s JOIN rev_ok r USING (order_id))
SELECT order_id, seller_id, t AS order_purchase_timestamp,
       (SELECT count(*) FROM sold o WHERE o.seller_id = s.seller_id AND o.t < s.t
          AND (o.d > s.t OR (o.d IS NULL AND o.order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')))) AS orders_under_way,
       CAST(coalesce((SELECT sum(f.price) FROM fact f WHERE f.seller_id = s.seller_id AND f.order_purchase_timestamp < s.t
                        AND f.order_purchase_timestamp >= s.t - INTERVAL 28 DAY), 0) AS DECIMAL(20,2)) AS revenue_28_days,
       CAST((SELECT arg_max(r.review_score, (r.c, -r.review_score)) FROM reviewed r
             WHERE r.seller_id = s.seller_id AND r.t < s.t AND r.c < s.t) AS SMALLINT) AS last_review_score
FROM sold s
"""

LATE_RATE_BY_ROUTE = CLEAN + """
SELECT seller_state, customer_state, count(*) AS orders, sum(is_late) AS late_orders,
       sum(is_late) / count(*) AS late_share, avg(seller_customer_distance_km) AS avg_distance_km
FROM delivery GROUP BY 1, 2
"""

DELIVERY_PROMISES = CLEAN + """
, timed AS (SELECT seller_state, customer_state, is_late,
                   (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS promised,
                   (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS taken
            FROM delivery)
SELECT seller_state, customer_state, count(*) AS orders,
       quantile_disc(promised, 0.5) AS promised_days, quantile_disc(taken, 0.5) AS typical_days,
       CAST(ceil(quantile_disc(taken, 0.9)) AS INTEGER) AS suggested_days,
       count(*) FILTER (is_late = 0) / count(*) AS on_time_share
FROM timed GROUP BY 1, 2
"""

COMPLAINT_WORDS = CLEAN + """
, said AS (SELECT review_score <= 2 AS negative,
                  list_distinct(list_transform(regexp_extract_all(review_comment_message, '[\\p{L}\\p{M}]+'), lambda w: lower(w))) AS words
           FROM rev_ok WHERE regexp_matches(review_comment_message, '[\\p{L}\\p{M}]')),
found AS (SELECT unnest(words) AS word, negative FROM said)
SELECT word, count(*) AS reviews, count(*) FILTER (negative) AS negative_reviews,
       count(*) FILTER (negative) / count(*) / nullif((SELECT avg(CAST(negative AS INTEGER)) FROM said), 0) AS lift
FROM found GROUP BY 1
"""

MONTHLY_LATE_SHARE = CLEAN + """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS orders, sum(is_late) AS late_orders, sum(is_late) / count(*) AS late_share,
       avg(CASE WHEN is_late = 1 THEN (epoch(order_delivered_customer_date)
                                       - epoch(order_estimated_delivery_date)) / 86400.0 END) AS avg_delay_days
FROM delivery GROUP BY 1, 2
"""

REPEAT_CUSTOMERS_BY_STATE = CLEAN + """
, rows_ AS (SELECT c.*, o.order_purchase_timestamp FROM cust_ok c JOIN ord_ok o USING (customer_id)),
people AS (
  SELECT customer_unique_id, arg_min(customer_state, (order_purchase_timestamp, customer_id)) AS state,
         count(*) AS n FROM rows_ GROUP BY 1)
SELECT r.state, r.customer_rows, coalesce(p.people, 0) AS people,
       coalesce(p.repeat_people, 0) AS repeat_people, p.repeat_people / p.people AS repeat_share
FROM (SELECT customer_state AS state, count(*) AS customer_rows FROM rows_ GROUP BY 1) r
FULL JOIN (SELECT state, count(*) AS people, count(*) FILTER (WHERE n >= 2) AS repeat_people
           FROM people GROUP BY 1) p USING (state)
"""

DEMAND_VOLUME_FILTER = CLEAN + """
SELECT product_category_name_en, CAST(sum(items_sold) AS BIGINT) AS total_items_sold,
       sum(items_sold) >= 200 AS kept
FROM weekly GROUP BY 1
"""

_DENSE = CLEAN + """
, kept AS (SELECT product_category_name_en FROM weekly GROUP BY 1 HAVING sum(items_sold) >= 200),
sparse AS (SELECT * FROM weekly WHERE product_category_name_en IN (SELECT * FROM kept)),
cal AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
        FROM sparse),
dense AS (
  SELECT c.week_start, k.product_category_name_en, coalesce(s.orders, 0) AS orders,
         coalesce(s.items_sold, 0) AS items_sold, CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM cal c, kept k
  LEFT JOIN sparse s ON s.week_start = c.week_start
                    AND s.product_category_name_en = k.product_category_name_en),
lagged AS (
  SELECT * FROM (
    SELECT week_start, product_category_name_en, items_sold,
           CAST(lag(items_sold, 1) OVER w AS DOUBLE) AS lag_1,
           CAST(lag(items_sold, 2) OVER w AS DOUBLE) AS lag_2,
           CAST(lag(items_sold, 3) OVER w AS DOUBLE) AS lag_3,
           CAST(lag(items_sold, 4) OVER w AS DOUBLE) AS lag_4
    FROM dense WINDOW w AS (PARTITION BY product_category_name_en ORDER BY week_start))
  WHERE lag_4 IS NOT NULL),
lag_rows AS (
  SELECT *, (lag_1 + lag_2 + lag_3 + lag_4) / 4 AS rolling_mean_4,
         CAST(month(week_start) AS INTEGER) AS month, CAST(weekofyear(week_start) AS INTEGER) AS week_of_year
  FROM lagged),
time_split AS (
  SELECT week_start, product_category_name_en,
         CASE WHEN week_start <= (SELECT max(week_start) FROM lag_rows) - INTERVAL 56 DAY
              THEN 'train' ELSE 'test' END AS split
  FROM lag_rows)
"""

DENSE_WEEKLY_DEMAND = _DENSE + "SELECT * FROM dense"

DEMAND_LAG_FEATURES = _DENSE + "SELECT * FROM lag_rows"

DEMAND_TIME_SPLIT = _DENSE + "SELECT * FROM time_split"

FORECAST_METRICS = _DENSE + """
, f AS (SELECT l.items_sold, greatest(0, 2 * l.lag_1 - l.lag_2) AS forecast
        FROM lag_rows l JOIN time_split t USING (week_start, product_category_name_en)
        WHERE t.split = 'test')
SELECT count(*) AS rows, avg(abs(forecast - items_sold)) AS mae,
       sqrt(avg((forecast - items_sold) * (forecast - items_sold))) AS rmse,
       CASE WHEN sum(items_sold) <> 0 THEN sum(abs(forecast - items_sold)) / sum(items_sold) END AS wape
FROM f
"""

_STANDIN = CLEAN + """
, standin AS (
  SELECT *, CAST(is_late AS INTEGER) AS label,
         CAST(customer_state <> seller_state AS INTEGER) AS prediction,
         order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AS is_baseline
  FROM delivery
  WHERE is_late IS NOT NULL AND customer_state IS NOT NULL AND seller_state IS NOT NULL)
"""

CLASSIFICATION_METRICS = _STANDIN + """
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
               count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE label = prediction) AS ok FROM standin),
r AS (SELECT n, CASE WHEN n > 0 THEN ok / n ELSE 0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT n AS rows, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

CONFUSION_MATRIX = _STANDIN + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM standin s WHERE s.label = a.actual AND s.prediction = p.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

PERFORMANCE_COMPARISON = _STANDIN + """
, t AS (SELECT CASE WHEN is_baseline THEN 'baseline' ELSE 'current' END AS dataset, label, prediction
        FROM standin),
cls AS (SELECT d.dataset, c.class FROM (SELECT DISTINCT dataset FROM t) d, (VALUES (0), (1)) c(class)),
m AS (
  SELECT cls.dataset, cls.class,
         (SELECT count(*) FROM t WHERE t.dataset = cls.dataset AND label = cls.class) AS support,
         (SELECT count(*) FROM t WHERE t.dataset = cls.dataset AND prediction = cls.class) AS predicted,
         (SELECT count(*) FROM t WHERE t.dataset = cls.dataset AND label = cls.class
                                   AND prediction = cls.class) AS correct,
         (SELECT avg(CAST(label = prediction AS INTEGER)) FROM t WHERE t.dataset = cls.dataset) AS accuracy
  FROM cls),
p AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall FROM m)
SELECT dataset, class, support, predicted, correct, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       accuracy
FROM p
"""

ROC_AUC = CLEAN + """
, s AS (SELECT CAST(is_late AS INTEGER) AS label, seller_customer_distance_km AS score FROM delivery
        WHERE is_late IS NOT NULL AND seller_customer_distance_km IS NOT NULL),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk
      FROM s),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
             sum(rk) FILTER (WHERE label = 1) AS rs FROM r)
SELECT p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM c
"""

_COMPLETE = """
  month IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL
  AND seller_customer_distance_km IS NOT NULL AND order_price IS NOT NULL
  AND order_freight_value IS NOT NULL AND item_count IS NOT NULL
  AND order_total_payment_value IS NOT NULL AND payment_methods_count IS NOT NULL
  AND max_installments IS NOT NULL AND customer_state IS NOT NULL AND seller_state IS NOT NULL
  AND product_category_name_en IS NOT NULL"""

INCOMPLETE_FEATURE_ROWS = CLEAN + f"""
SELECT 'ml_delivery_delay_features' AS feature_table, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({_COMPLETE} AND is_late IS NOT NULL)) AS incomplete_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT ({_COMPLETE} AND is_late IS NOT NULL)) / count(*) END
         AS incomplete_share
FROM delivery
UNION ALL
SELECT 'ml_review_features', count(*),
       count(*) FILTER (WHERE NOT ({_COMPLETE} AND delivery_days IS NOT NULL
                                   AND delivery_delta_days IS NOT NULL AND was_late IS NOT NULL
                                   AND is_negative_review IS NOT NULL)),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT ({_COMPLETE} AND delivery_days IS NOT NULL
                                   AND delivery_delta_days IS NOT NULL AND was_late IS NOT NULL
                                   AND is_negative_review IS NOT NULL)) / count(*) END
FROM review
"""

_SPLIT_SIZES = CLEAN + f"""
, complete AS (SELECT * FROM delivery WHERE {_COMPLETE} AND is_late IS NOT NULL),
sizes AS (SELECT is_late, count(*) AS n, floor((count(*) * 2 + 5) / 10) AS n_test FROM complete GROUP BY 1)
"""

BALANCED_CLASS_WEIGHTS = _SPLIT_SIZES + """
SELECT is_late, CAST(n - n_test AS BIGINT) AS train_rows,
       (SELECT sum(n - n_test) FROM sizes) / (2.0 * (n - n_test)) AS weight
FROM sizes
"""

ONE_HOT_VOCABULARY = _DENSE + f"""
, vocab_src AS (
  SELECT 'delivery_delay_classifier' AS model_name, c AS column_name, v AS level
  FROM (SELECT customer_state, seller_state, product_category_name_en FROM delivery
        WHERE {_COMPLETE} AND is_late IS NOT NULL)
  UNPIVOT (v FOR c IN (customer_state, seller_state, product_category_name_en))
  UNION
  SELECT 'review_negative_classifier', c, v
  FROM (SELECT customer_state, seller_state, product_category_name_en FROM review
        WHERE {_COMPLETE} AND delivery_days IS NOT NULL AND delivery_delta_days IS NOT NULL
          AND was_late IS NOT NULL AND is_negative_review IS NOT NULL)
  UNPIVOT (v FOR c IN (customer_state, seller_state, product_category_name_en))
  UNION
  SELECT 'weekly_demand_forecaster', 'product_category_name_en', product_category_name_en FROM lag_rows)
SELECT model_name, column_name, level,
       CAST(row_number() OVER (PARTITION BY model_name, column_name ORDER BY level) - 1 AS INTEGER) AS position,
       row_number() OVER (PARTITION BY model_name, column_name ORDER BY level) = 1 AS dropped,
       column_name || '_' || level AS feature_name
FROM vocab_src WHERE level IS NOT NULL
"""

_FORBIDDEN = ["insert", "update", "delete", "drop", "alter", "truncate", "grant", "revoke",
              "create", "exec", "copy", "call"]

SCREEN_SQL = """
WITH c AS (
  SELECT query_id,
         regexp_replace(trim(regexp_replace(sql_text, '(?m)^```sql\\s*|```$', '', 'g'), E' \\t\\n\\r\\x0b\\x0c'),
                        ';+$', '') AS t
  FROM sql_requests),
r AS (
  SELECT query_id, t, CASE
    WHEN NOT (lower(t) LIKE 'select%' OR lower(t) LIKE 'with%') THEN 'not_select'
    WHEN contains(t, ';') THEN 'multiple_statements'
""" + "".join(f"    WHEN regexp_matches(lower(t), '\\b{w}\\b') THEN 'forbidden:{w}'\n"
              for w in _FORBIDDEN) + """
  END AS reason FROM c)
SELECT query_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN contains(lower(t), 'limit') THEN t ELSE t || ' LIMIT 200' END END AS safe_sql
FROM r
"""

EMBEDDING_TOP_K = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 64),
d AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         list_sum(list_transform(list_zip(a.e, b.e), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS distance
  FROM v a JOIN v b ON a.vec_id <> b.vec_id)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id) AS rank FROM d)
WHERE rank <= 6
"""

PAYMENT_TYPE_MIX = CLEAN + """
SELECT payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS value,
       CAST(sum(payment_value) AS DOUBLE) / (SELECT CAST(sum(payment_value) AS DOUBLE) FROM pay_ok) AS value_share
FROM pay_ok GROUP BY 1
"""

# Required request fields and their kinds, per model.
_REQUEST_FIELDS = {
    "delivery_delay_classifier": {
        "month": "int", "day_of_week": "int", "is_weekend": "boolean",
        "seller_customer_distance_km": "double", "order_price": "double",
        "order_freight_value": "double", "item_count": "int", "order_total_payment_value": "double",
        "payment_methods_count": "int", "max_installments": "int", "customer_state": "string",
        "seller_state": "string", "product_category_name_en": "string"},
    "review_negative_classifier": {
        "month": "int", "day_of_week": "int", "is_weekend": "boolean",
        "seller_customer_distance_km": "double", "order_price": "double",
        "order_freight_value": "double", "item_count": "int", "order_total_payment_value": "double",
        "payment_methods_count": "int", "max_installments": "int", "delivery_days": "double",
        "delivery_delta_days": "double", "was_late": "int", "customer_state": "string",
        "seller_state": "string", "product_category_name_en": "string"},
    "weekly_demand_forecaster": {
        "lag_1": "double", "lag_2": "double", "lag_3": "double", "lag_4": "double",
        "rolling_mean_4": "double", "month": "int", "week_of_year": "int",
        "product_category_name_en": "string"},
}


def _field_check(name: str, kind: str) -> str:
    t = f"json_type(jbody, '$.\"{name}\"')"
    ok = {"string": f"{t} = 'VARCHAR'",
          "boolean": f"{t} = 'BOOLEAN'",
          "double": f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
          "int": (f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND "
                  f"TRY_CAST(json_extract(jbody, '$.\"{name}\"') AS DOUBLE) = "
                  f"floor(TRY_CAST(json_extract(jbody, '$.\"{name}\"') AS DOUBLE))))")}[kind]
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing:{name}' "
            f"WHEN NOT ({ok}) THEN 'type:{name}' END")


VALIDATE_SCORING_REQUESTS = """
WITH r0 AS (
  SELECT *, coalesce(json_valid(body), false) AS ok_json FROM scoring_requests),
r1 AS (
  SELECT *, CASE WHEN ok_json THEN body ELSE '[]' END AS vbody FROM r0),
r AS (
  SELECT *, ok_json AND json_type(vbody) = 'OBJECT' AS is_object,
         CASE WHEN ok_json AND json_type(vbody) = 'OBJECT' THEN vbody ELSE '{}' END AS jbody
  FROM r1),
e AS (
  SELECT request_id, received_at, model_name,
    list_sort(list_distinct(list_filter(
      [CASE WHEN model_name IS NULL OR model_name NOT IN ('delivery_delay_classifier',
            'review_negative_classifier', 'weekly_demand_forecaster') THEN 'unknown_model' END,
       CASE WHEN NOT is_object THEN 'invalid_json' END]
      || CASE WHEN NOT is_object THEN []
""" + "".join(
    f"              WHEN model_name = '{m}' THEN [{', '.join(_field_check(n, k) for n, k in f.items())}]\n"
    for m, f in _REQUEST_FIELDS.items()) + """
              ELSE [] END,
      lambda x: x IS NOT NULL))) AS errors
  FROM r)
SELECT request_id, received_at, model_name, len(errors) = 0 AS valid, errors FROM e
"""

LOAD_RAW_SOURCES = CLEAN + """
, counts AS (
  SELECT 'category_translation' AS source_table, (SELECT count(*) FROM category_translation) AS rows_read,
         0 AS rows_deduplicated, (SELECT count(*) FROM tr_all) - (SELECT count(*) FROM category_translation) AS rows_added,
         (SELECT count(*) FROM tr_ok) AS rows_written
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), 0, 0, (SELECT count(*) FROM prod_ok)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), 0, 0, (SELECT count(*) FROM sel_ok)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), 0, 0, (SELECT count(*) FROM cust_ok)
  UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), 0, 0, (SELECT count(*) FROM geo_ok)
  UNION ALL SELECT 'market_orders', (SELECT count(*) FROM market_orders), 0, 0, (SELECT count(*) FROM ord_ok)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), 0, 0, (SELECT count(*) FROM item_ok)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), 0, 0, (SELECT count(*) FROM pay_ok)
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
         (SELECT count(*) - count(DISTINCT review_id) FROM order_reviews), 0, (SELECT count(*) FROM rev_ok))
SELECT source_table, rows_read, rows_deduplicated, rows_added,
       rows_read - rows_deduplicated + rows_added - rows_written AS rows_quarantined, rows_written
FROM counts
"""

# (table CTE, not-null columns, max lengths, key, parents as (column, parent CTE, parent column))
_RULES = [
    ("category_translation", "tr_all",
     ["product_category_name", "product_category_name_english"],
     {"product_category_name": 100, "product_category_name_english": 100},
     ["product_category_name"], []),
    ("products", "prod_t", ["product_id"], {"product_id": 32, "product_category_name": 100},
     ["product_id"], [("product_category_name", "tr_all", "product_category_name")]),
    ("sellers", "sellers", ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
     {"seller_id": 32, "seller_zip_code_prefix": 5, "seller_city": 100, "seller_state": 2},
     ["seller_id"], []),
    ("customers", "customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                "customer_city", "customer_state"],
     {"customer_id": 32, "customer_unique_id": 32, "customer_zip_code_prefix": 5,
      "customer_city": 100, "customer_state": 2}, ["customer_id"], []),
    ("geolocation", "geo_t", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                              "geolocation_city", "geolocation_state"],
     {"geolocation_zip_code_prefix": 5, "geolocation_city": 100, "geolocation_state": 2}, [], []),
    ("market_orders", "ord_typed", ["order_id", "customer_id", "order_status",
                                    "order_purchase_timestamp", "order_estimated_delivery_date"],
     {"order_id": 32, "customer_id": 32, "order_status": 20}, ["order_id"],
     [("customer_id", "customers", "customer_id")]),
    ("order_items", "item_typed", ["order_id", "order_item_id", "product_id", "seller_id",
                                   "shipping_limit_date", "price", "freight_value"],
     {"order_id": 32, "product_id": 32, "seller_id": 32}, ["order_id", "order_item_id"],
     [("order_id", "ord_typed", "order_id"), ("product_id", "prod_t", "product_id"),
      ("seller_id", "sellers", "seller_id")]),
    ("order_payments", "pay_typed", ["order_id", "payment_sequential", "payment_type",
                                     "payment_installments", "payment_value"],
     {"order_id": 32, "payment_type": 20}, ["order_id", "payment_sequential"],
     [("order_id", "ord_typed", "order_id")]),
    ("order_reviews", "rev_typed", ["review_id", "order_id", "review_score", "review_creation_date"],
     {"review_id": 32, "order_id": 32, "review_comment_title": 255}, ["review_id"],
     [("order_id", "ord_typed", "order_id")]),
]


def _violations() -> str:
    parts = []
    for table, cte, not_null, lengths, key, parents in _RULES:
        parts += [f"SELECT '{table}' AS t, 'not_null:{c}' AS r FROM {cte} WHERE {c} IS NULL"
                  for c in not_null]
        parts += [f"SELECT '{table}', 'max_length:{c}' FROM {cte} WHERE length({c}) > {n}"
                  for c, n in lengths.items()]
        if table == "order_reviews":
            parts.append(f"SELECT '{table}', 'score_range' FROM {cte} "
                         "WHERE NOT (review_score BETWEEN 1 AND 5)")
        if key:
            cols = ", ".join(key)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{table}', 'duplicate_key' FROM (SELECT {cols}, count(*) OVER "
                         f"(PARTITION BY {cols}) AS k FROM {cte}) WHERE k > 1 AND {nn}")
        parts += [f"SELECT '{table}', 'missing_parent:{c}' FROM {cte} x WHERE {c} IS NOT NULL "
                  f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c})"
                  for c, p, pc in parents]
    return "\n  UNION ALL ".join(parts)


SOURCE_CONSTRAINT_VIOLATIONS = CLEAN + f"""
, prod_t AS (SELECT product_id, product_category_name FROM products),
geo_t AS (SELECT geolocation_zip_code_prefix, {_dec('geolocation_lat', 10, 7)} AS geolocation_lat,
                 {_dec('geolocation_lng', 10, 7)} AS geolocation_lng, geolocation_city,
                 geolocation_state FROM geolocation),
v AS (
  {_violations()})
SELECT t AS source_table, r AS rule, count(*) AS failing_rows FROM v GROUP BY 1, 2
"""
