"""DuckDB statements that state what the deterministic jobs return.

Each statement is a self-contained query over the raw tables registered as
views under their own names.  They are written in the literal, row-by-row
form (real fan-out joins, full outer joins, ranks) so that the
pre-aggregated Spark plans can be checked against them.  Builders take the
brand and run date; the constants at the end use the defaults of a
scheduled run (brand 'KW', run date 2025-06-30).
"""

from __future__ import annotations

import datetime as dt

from reachwise.functions.periods import Period, as_date, window_bounds
from reachwise.functions.rules import RULE_SETS
from reachwise.operators.audience import SUPPRESSION_POSITIONS
from reachwise.sources.tables import SCHEMAS


# Unicode's default lower-casing maps U+0130 to 'i' plus a combining dot
# above; DuckDB's lower() maps it to a bare 'i', so the statements spell it out.
def _lower(expr: str) -> str:
    return f"lower(replace({expr}, '\u0130', 'i\u0307'))"


def _key(expr: str) -> str:
    return _lower(f"trim({expr}, ' ')")


def _typed(expr: str, rule_set: str) -> str:
    rules = RULE_SETS[rule_set]

    def any_of(words):
        return " OR ".join(f"{_lower(expr)} LIKE '%{w}%'" for w in words)

    return (
        f"(CASE WHEN {any_of(rules['Promotional'])} THEN 'Promotional' "
        f"WHEN {any_of(rules['Trigger'])} THEN 'Trigger' END)"
    )


def _w_ts(as_of) -> str:
    if isinstance(as_of, Period):
        return f"BETWEEN TIMESTAMP '{as_of.after} 00:00:00.000001' AND TIMESTAMP '{as_of.through} 00:00:00'"
    start, end = window_bounds(as_of)
    return f"BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'"


def _w_date(as_of) -> str:
    if isinstance(as_of, Period):
        return f"BETWEEN DATE '{as_of.after + dt.timedelta(days=1)}' AND DATE '{as_of.through}'"
    start, end = window_bounds(as_of)
    return f"BETWEEN DATE '{start}' AND DATE '{end}'"


def _end(as_of) -> str:
    return f"DATE '{as_date(as_of)}'"


def _only(expr: str, only: str | None) -> str:
    """An extra condition keeping rows whose address key is in ``only``."""
    return "" if only is None else f" AND {_key(expr)} IN ({only})"


def active_customers(brand="KW", as_of="2025-06-30") -> str:
    return f"""
SELECT customer_id, sum(amount) AS net_sales
FROM sales_lines
WHERE brand = '{brand}' AND item_status IN ('S', 'R') AND txn_date {_w_date(as_of)} AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING sum(amount) > 0
"""


def customer_tenure(brand="KW", as_of="2025-06-30") -> str:
    return f"""
WITH seen AS (
  SELECT DISTINCT customer_id FROM sales_lines
  WHERE brand = '{brand}' AND item_status IN ('S', 'R') AND txn_date {_w_date(as_of)} AND customer_id IS NOT NULL),
first_sale AS (
  SELECT customer_id, min(txn_date) AS d FROM sales_lines
  WHERE brand = '{brand}' AND item_status = 'S' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, CAST({_end(as_of)} - f.d AS BIGINT) AS vintage_days
FROM seen s JOIN first_sale f USING (customer_id)
"""


def customer_profile(brand="KW", as_of="2025-06-30") -> str:
    return f"""
WITH y AS (
  SELECT * FROM sales_lines
  WHERE brand = '{brand}' AND item_status IN ('S', 'R') AND txn_date {_w_date(as_of)} AND customer_id IS NOT NULL),
m AS (
  SELECT customer_id,
    count(*) AS total_items,
    count(*) FILTER (WHERE item_status = 'R') AS returned_items,
    count(*) FILTER (WHERE channel = 'Online') AS online_items,
    count(*) FILTER (WHERE item_status = 'S' AND discount_amount > 0) AS discounted_items,
    round(avg(amount) FILTER (WHERE item_status = 'S'), 0) AS avg_price,
    sum(amount) AS l12m_net_sales,
    round(CAST({_end(as_of)} - max(txn_date) AS DECIMAL(20, 0)) / 30, 2) AS recency,
    count(DISTINCT txn_date) AS frequency
  FROM y GROUP BY customer_id),
t AS ({customer_tenure(brand, as_of)})
SELECT m.customer_id,
  CAST(total_items AS BIGINT) AS total_items,
  CAST(returned_items AS BIGINT) AS returned_items, returned_items / total_items AS return_percentage,
  CAST(online_items AS BIGINT) AS online_items, online_items / total_items AS online_percentage,
  CAST(discounted_items AS BIGINT) AS discounted_items, discounted_items / total_items AS discounted_percentage,
  CAST(avg_price AS DOUBLE) AS avg_item_price,
  CAST(l12m_net_sales AS DECIMAL(28, 2)) AS l12m_net_sales,
  CAST(recency AS DOUBLE) AS recency,
  CAST(frequency AS BIGINT) AS frequency,
  t.vintage_days
FROM m JOIN t USING (customer_id)
"""


def _active_ids(brand, as_of) -> str:
    """The audience of a run date, or that at the start of a later period."""
    as_of = as_of.after if isinstance(as_of, Period) else as_of
    return f"SELECT customer_id FROM ({active_customers(brand, as_of)})"


def sms_engagement(brand="KW", as_of="2025-06-30", only: str | None = None) -> str:
    w = _w_ts(as_of)
    return f"""
WITH conv AS (
  SELECT email, message_id, converted_at,
    row_number() OVER (PARTITION BY email, message_id ORDER BY converted_at) AS rn
  FROM sms_conversions WHERE converted_at {w} AND brand = '{brand}'),
sends AS (
  SELECT a.email, a.sent_at, c.converted_at, {_typed('a.message_name', 'sms')} AS message_type
  FROM sms_messages a LEFT JOIN conv c
    ON a.message_id = c.message_id AND a.email = c.email AND c.rn = 1
  WHERE a.sent_at {w} AND a.brand = '{brand}'{_only('a.email', only)})
SELECT b.customer_id, s.message_type,
  CAST(count(*) AS BIGINT) AS received,
  CAST(count(s.converted_at) AS BIGINT) AS clicked
FROM sends s JOIN customer_emails b ON {_key('b.email')} = {_key('s.email')}
WHERE s.message_type IS NOT NULL AND b.customer_id IN ({_active_ids(brand, as_of)})
GROUP BY 1, 2
"""


def delivery_engagement(brand="KW", as_of="2025-06-30", only: str | None = None) -> str:
    return f"""
WITH pairs AS (
  SELECT d.email, c.clicked_at, {_typed('d.subject', 'email')} AS message_type
  FROM email_deliveries d LEFT JOIN email_clicks c ON d.delivery_id = c.delivery_id
  WHERE d.delivered_at {_w_ts(as_of)}{_only('d.email', only)})
SELECT b.customer_id, p.message_type,
  CAST(count(*) AS BIGINT) AS received, CAST(count(p.clicked_at) AS BIGINT) AS clicked
FROM pairs p JOIN customer_emails b ON {_key('b.email')} = {_key('p.email')}
WHERE p.message_type IS NOT NULL AND b.customer_id IN ({_active_ids(brand, as_of)})
GROUP BY 1, 2
"""


def _outbound(as_of) -> str:
    return f"created_at {_w_ts(as_of)} AND source_id <> 'CCC' AND direction <> 'Inbound' AND medium = 'EMAIL'"


def conversation_engagement(brand="KW", as_of="2025-06-30", only: str | None = None) -> str:
    return f"""
WITH r AS (
  SELECT email, delivered_at, clicked_at, {_typed('subject', 'email')} AS message_type
  FROM conversation_log WHERE {_outbound(as_of)}{_only('email', only)})
SELECT b.customer_id, r.message_type,
  CAST(count(r.delivered_at) AS BIGINT) AS received, CAST(count(r.clicked_at) AS BIGINT) AS clicked
FROM r JOIN customer_emails b ON {_key('b.email')} = {_key('r.email')}
WHERE r.message_type IS NOT NULL AND b.customer_id IN ({_active_ids(brand, as_of)})
GROUP BY 1, 2
"""


def _campaign_pairs(brand, as_of, only: str | None = None) -> str:
    return f"""
  SELECT s.email, s.click_date
  FROM campaign_sends s JOIN campaign_activity a ON s.message_id = a.message_id
  WHERE s.send_date {_w_date(as_of)} AND a.brand = '{brand}' AND a.email_type = 'Promo' AND a.event_at {_w_ts(as_of)}
    {_only('s.email', only)}
"""


def campaign_engagement(brand="KW", as_of="2025-06-30", only: str | None = None) -> str:
    return f"""
WITH p AS ({_campaign_pairs(brand, as_of, only)})
SELECT b.customer_id, CAST(count(*) AS BIGINT) AS received, CAST(count(p.click_date) AS BIGINT) AS clicked
FROM p JOIN customer_emails b ON {_key('b.email')} = {_key('p.email')}
WHERE b.customer_id IN ({_active_ids(brand, as_of)})
GROUP BY 1
"""


def channels(message_type: str, brand="KW", as_of="2025-06-30", population: str = "both",
             only: str | None = None) -> str:
    """Email (summed over the email feeds) and SMS counts per customer."""
    email_parts = [
        f"SELECT customer_id, received, clicked FROM ({delivery_engagement(brand, as_of, only)}) WHERE message_type = '{message_type}'",
        f"SELECT customer_id, received, clicked FROM ({conversation_engagement(brand, as_of, only)}) WHERE message_type = '{message_type}'",
    ]
    if message_type == "Promotional":
        email_parts.append(f"SELECT customer_id, received, clicked FROM ({campaign_engagement(brand, as_of, only)})")
    email_union = " UNION ALL ".join(email_parts)
    join = "JOIN" if population == "both" else "FULL OUTER JOIN"
    return f"""
WITH e AS (
  SELECT customer_id, sum(received) AS er, sum(clicked) AS ec FROM ({email_union}) GROUP BY customer_id),
s AS (
  SELECT customer_id, received AS sr, clicked AS sc FROM ({sms_engagement(brand, as_of, only)}) WHERE message_type = '{message_type}')
SELECT coalesce(e.customer_id, s.customer_id) AS customer_id,
  CAST(coalesce(er, 0) AS BIGINT) AS email_received_count, CAST(coalesce(ec, 0) AS BIGINT) AS email_clicked_count,
  CAST(coalesce(sr, 0) AS BIGINT) AS sms_received, CAST(coalesce(sc, 0) AS BIGINT) AS sms_clicked
FROM e {join} s ON e.customer_id = s.customer_id
"""


def features(message_type: str, brand="KW", as_of="2025-06-30", population: str = "both",
             only: str | None = None) -> str:
    return f"""
WITH es AS ({channels(message_type, brand, as_of, population, only)}),
r AS (
  SELECT es.*,
    CASE WHEN email_received_count = 0 THEN 0.0 ELSE email_clicked_count / email_received_count END AS email_engagement_ratio,
    CASE WHEN sms_received = 0 THEN 0.0 ELSE sms_clicked / sms_received END AS sms_engagement_ratio,
    p.* EXCLUDE (customer_id)
  FROM es JOIN ({customer_profile(brand, as_of)}) p ON es.customer_id = p.customer_id),
l AS (
  SELECT r.*, CASE
    WHEN email_engagement_ratio = 0 AND sms_engagement_ratio = 0 THEN 'neither'
    WHEN email_engagement_ratio > 0 AND sms_engagement_ratio = 0 THEN 'email'
    WHEN email_engagement_ratio = 0 AND sms_engagement_ratio > 0 THEN 'sms'
    WHEN email_engagement_ratio > 0 AND sms_engagement_ratio > 0 THEN 'both'
    ELSE 'Unknown' END AS preferred_channel
  FROM r)
SELECT l.*, CAST(CASE preferred_channel WHEN 'neither' THEN 0 WHEN 'email' THEN 1 WHEN 'sms' THEN 2
  WHEN 'both' THEN 3 END AS INTEGER) AS preferred_channel_encoded
FROM l
"""


def first_conversion(brand="KW", as_of="2025-06-30") -> str:
    return f"""
SELECT email, message_id, min(converted_at) AS converted_at
FROM sms_conversions WHERE brand = '{brand}' AND converted_at {_w_ts(as_of)}
GROUP BY email, message_id
"""


def report(pairs: str, with_accuracy: bool = True) -> str:
    """Classification report of a (truth, prediction) statement, 0 on empty denominators."""
    acc = """
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (SELECT sum(tp) / sum(support) AS a, CAST(sum(support) AS BIGINT) AS n FROM m)
""" if with_accuracy else ""
    return f"""
WITH p AS ({pairs}),
labels AS (SELECT truth AS label FROM p UNION SELECT prediction FROM p),
c AS (
  SELECT l.label,
    (SELECT count(*) FROM p WHERE truth = l.label AND prediction = l.label) AS tp,
    (SELECT count(*) FROM p WHERE prediction = l.label) AS predicted,
    (SELECT count(*) FROM p WHERE truth = l.label) AS support
  FROM labels l),
m AS (
  SELECT label, tp, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
{acc}"""


def all_brand_profiles(as_of="2025-06-30") -> str:
    return f"""
WITH y AS (
  SELECT * FROM sales_lines
  WHERE brand IS NOT NULL AND item_status IN ('S', 'R') AND txn_date {_w_date(as_of)} AND customer_id IS NOT NULL),
fs AS (
  SELECT brand, customer_id, min(txn_date) AS d FROM sales_lines
  WHERE brand IS NOT NULL AND item_status = 'S' AND customer_id IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT brand, customer_id, count(*) AS total_items,
    count(*) FILTER (WHERE item_status = 'R') AS returned_items,
    count(*) FILTER (WHERE channel = 'Online') AS online_items,
    count(*) FILTER (WHERE item_status = 'S' AND discount_amount > 0) AS discounted_items,
    round(avg(amount) FILTER (WHERE item_status = 'S'), 0) AS avg_price,
    sum(amount) AS net, max(txn_date) AS last_date, count(DISTINCT txn_date) AS frequency
  FROM y GROUP BY 1, 2)
SELECT brand, customer_id, CAST(total_items AS BIGINT) AS total_items,
  CAST(returned_items AS BIGINT) AS returned_items, returned_items / total_items AS return_percentage,
  CAST(online_items AS BIGINT) AS online_items, online_items / total_items AS online_percentage,
  CAST(discounted_items AS BIGINT) AS discounted_items, discounted_items / total_items AS discounted_percentage,
  CAST(avg_price AS DOUBLE) AS avg_item_price, CAST(net AS DECIMAL(28, 2)) AS l12m_net_sales,
  CAST(round(CAST({_end(as_of)} - last_date AS DECIMAL(20, 0)) / 30, 2) AS DOUBLE) AS recency,
  CAST(frequency AS BIGINT) AS frequency, CAST({_end(as_of)} - fs.d AS BIGINT) AS vintage_days
FROM m JOIN fs USING (brand, customer_id)
"""


def suppressed_customers() -> str:
    tests = " OR ".join(f"lower(substr(flags, {p}, 1)) IN ('1', 'y', 't')" for p in SUPPRESSION_POSITIONS)
    return f"SELECT DISTINCT customer_id FROM customer_flags WHERE {tests}"


PROMOTIONAL_FEATURES = features("Promotional")
TRIGGER_FEATURES = features("Trigger")
SUPPRESSED_CUSTOMERS = suppressed_customers()

ANY_CHANNEL_FEATURES = f"""
SELECT customer_id, email_received_count, email_clicked_count, sms_received, sms_clicked,
  email_engagement_ratio, sms_engagement_ratio, preferred_channel, preferred_channel_encoded
FROM ({features("Promotional", population="any")})
"""

CLASSIFY_MESSAGES = f"""
WITH t AS (
  SELECT DISTINCT 'sms' AS rule_set, message_name AS text FROM sms_messages WHERE message_name IS NOT NULL
  UNION
  SELECT DISTINCT 'email', subject FROM email_deliveries WHERE subject IS NOT NULL
  UNION
  SELECT DISTINCT 'email', subject FROM conversation_log WHERE subject IS NOT NULL)
SELECT rule_set, text,
  CASE WHEN rule_set = 'sms' THEN {_typed('text', 'sms')} ELSE {_typed('text', 'email')} END AS message_type
FROM t
"""

ATTACH_CLICKS = """
WITH pairs AS (
  SELECT d.delivery_id, c.delivery_id AS c_id, c.clicked_at
  FROM email_deliveries d LEFT JOIN email_clicks c ON d.delivery_id = c.delivery_id),
dr AS (SELECT delivery_id, count(*) AS delivery_rows FROM email_deliveries GROUP BY 1),
cr AS (SELECT delivery_id, count(*) AS click_rows FROM email_clicks GROUP BY 1),
jr AS (SELECT delivery_id, count(*) AS joined_rows, count(clicked_at) AS clicked_rows FROM pairs GROUP BY 1)
SELECT dr.delivery_id, CAST(delivery_rows AS BIGINT) AS delivery_rows,
  CAST(coalesce(click_rows, 0) AS BIGINT) AS click_rows,
  CAST(joined_rows AS BIGINT) AS joined_rows, CAST(clicked_rows AS BIGINT) AS clicked_rows
FROM dr LEFT JOIN cr USING (delivery_id) JOIN jr USING (delivery_id)
"""

MATCH_CAMPAIGN_ACTIVITY = f"""
WITH s AS (SELECT * FROM campaign_sends WHERE send_date {_w_date('2025-06-30')}),
a AS (SELECT * FROM campaign_activity WHERE brand = 'KW' AND email_type = 'Promo' AND event_at {_w_ts('2025-06-30')}),
sc AS (SELECT message_id, count(*) AS sends FROM s GROUP BY 1),
ac AS (SELECT message_id, count(*) AS activity_rows FROM a GROUP BY 1),
p AS (SELECT s.message_id, count(*) AS pairs, count(s.click_date) AS clicked_pairs
      FROM s JOIN a ON s.message_id = a.message_id GROUP BY 1)
SELECT message_id, CAST(sends AS BIGINT) AS sends, CAST(activity_rows AS BIGINT) AS activity_rows,
  CAST(pairs AS BIGINT) AS pairs, CAST(clicked_pairs AS BIGINT) AS clicked_pairs
FROM sc JOIN ac USING (message_id) JOIN p USING (message_id)
"""

MERGE_EMAIL_FEEDS = f"""
WITH d AS (SELECT customer_id, received, clicked FROM ({delivery_engagement()}) WHERE message_type = 'Promotional'),
c AS (SELECT customer_id, received, clicked FROM ({conversation_engagement()}) WHERE message_type = 'Promotional'),
k AS ({campaign_engagement()}),
ids AS (SELECT customer_id FROM d UNION SELECT customer_id FROM c UNION SELECT customer_id FROM k)
SELECT ids.customer_id,
  CAST(coalesce(d.received, 0) AS BIGINT) AS delivery_received, CAST(coalesce(d.clicked, 0) AS BIGINT) AS delivery_clicked,
  CAST(coalesce(c.received, 0) AS BIGINT) AS conversation_received, CAST(coalesce(c.clicked, 0) AS BIGINT) AS conversation_clicked,
  CAST(coalesce(k.received, 0) AS BIGINT) AS campaign_received, CAST(coalesce(k.clicked, 0) AS BIGINT) AS campaign_clicked
FROM ids LEFT JOIN d USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN k USING (customer_id)
"""

RESOLVE_IDENTITY = f"""
SELECT DISTINCT s.email, b.customer_id
FROM sms_messages s JOIN customer_emails b ON {_key('s.email')} = {_key('b.email')}
"""

DISTINCT_ADDRESSES = "SELECT DISTINCT email FROM customer_emails"

UNION_EXTRACTS = """
SELECT email, message_id, message_name, brand, sent_at, CAST(NULL AS DATE) AS send_date, CAST(NULL AS DATE) AS click_date
FROM sms_messages
UNION ALL
SELECT email, message_id, NULL, NULL, CAST(NULL AS TIMESTAMP), send_date, click_date FROM campaign_sends
"""

UNMATCHED_MESSAGE_NAMES = f"""
WITH r AS (
  SELECT 'sms' AS feed, message_name AS text FROM sms_messages WHERE brand = 'KW' AND sent_at {_w_ts('2025-06-30')}
  UNION ALL SELECT 'delivery', subject FROM email_deliveries WHERE delivered_at {_w_ts('2025-06-30')}
  UNION ALL SELECT 'conversation', subject FROM conversation_log WHERE {_outbound('2025-06-30')})
SELECT feed, text, CAST(count(*) AS BIGINT) AS rows FROM r
WHERE text IS NOT NULL AND (CASE WHEN feed = 'sms' THEN {_typed('text', 'sms')} ELSE {_typed('text', 'email')} END) IS NULL
GROUP BY 1, 2
"""

FEED_ENGAGEMENT_SUMMARY = f"""
WITH u AS (
  SELECT 'sms' AS feed, message_type, received, clicked FROM ({sms_engagement()})
  UNION ALL SELECT 'delivery', message_type, received, clicked FROM ({delivery_engagement()})
  UNION ALL SELECT 'conversation', message_type, received, clicked FROM ({conversation_engagement()})
  UNION ALL SELECT 'campaign', 'Promotional', received, clicked FROM ({campaign_engagement()}))
SELECT feed, message_type, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(received) AS BIGINT) AS received, CAST(sum(clicked) AS BIGINT) AS clicked
FROM u GROUP BY 1, 2
"""

LABEL_DISTRIBUTION = f"""
WITH u AS (
  SELECT 'promotional' AS message_type, preferred_channel FROM ({PROMOTIONAL_FEATURES})
  UNION ALL SELECT 'trigger', preferred_channel FROM ({TRIGGER_FEATURES})),
c AS (SELECT message_type, preferred_channel, count(*) AS customers FROM u GROUP BY 1, 2)
SELECT message_type, preferred_channel, CAST(customers AS BIGINT) AS customers,
  customers / sum(customers) OVER (PARTITION BY message_type) AS share
FROM c
"""

UNIFIED_ENGAGEMENT_EVENTS = f"""
WITH conv AS (
  SELECT DISTINCT email, message_id FROM sms_conversions WHERE brand = 'KW' AND converted_at {_w_ts('2025-06-30')}),
sms AS (
  SELECT {_key('a.email')} AS address, 'sms' AS feed, {_typed('a.message_name', 'sms')} AS message_type,
    1 AS received, CASE WHEN c.email IS NULL THEN 0 ELSE 1 END AS clicked
  FROM sms_messages a LEFT JOIN conv c ON a.email = c.email AND a.message_id = c.message_id
  WHERE a.brand = 'KW' AND a.sent_at {_w_ts('2025-06-30')}),
dl AS (
  SELECT {_key('d.email')} AS address, 'delivery' AS feed, {_typed('d.subject', 'email')} AS message_type,
    1 AS received, CASE WHEN c.clicked_at IS NULL THEN 0 ELSE 1 END AS clicked
  FROM email_deliveries d LEFT JOIN email_clicks c ON d.delivery_id = c.delivery_id
  WHERE d.delivered_at {_w_ts('2025-06-30')}),
cv AS (
  SELECT {_key('email')} AS address, 'conversation' AS feed, {_typed('subject', 'email')} AS message_type,
    CASE WHEN delivered_at IS NULL THEN 0 ELSE 1 END AS received,
    CASE WHEN clicked_at IS NULL THEN 0 ELSE 1 END AS clicked
  FROM conversation_log WHERE {_outbound('2025-06-30')}),
cp AS (
  SELECT {_key('email')} AS address, 'campaign' AS feed, 'Promotional' AS message_type,
    1 AS received, CASE WHEN click_date IS NULL THEN 0 ELSE 1 END AS clicked
  FROM ({_campaign_pairs('KW', '2025-06-30')}))
SELECT address, feed, message_type, CAST(received AS INTEGER) AS received, CAST(clicked AS INTEGER) AS clicked
FROM (SELECT * FROM sms UNION ALL SELECT * FROM dl UNION ALL SELECT * FROM cv UNION ALL SELECT * FROM cp)
WHERE address IS NOT NULL AND message_type IS NOT NULL
"""

EXCLUDE_BY_KEYS = """
WITH keys AS (
  SELECT DISTINCT customer_id, brand FROM purchases WHERE purchased_at IS NULL
  UNION SELECT CAST(NULL AS BIGINT), 'KW')
SELECT s.txn_id, s.line_no, s.customer_id, s.brand FROM sales_lines s
WHERE NOT EXISTS (
  SELECT 1 FROM keys k
  WHERE k.customer_id IS NOT DISTINCT FROM s.customer_id AND k.brand IS NOT DISTINCT FROM s.brand)
"""

APPLY_SUPPRESSION = f"""
SELECT customer_id, preferred_channel FROM ({PROMOTIONAL_FEATURES})
WHERE customer_id NOT IN ({SUPPRESSED_CUSTOMERS})
"""

SUPPRESSION_AUDIT = f"""
SELECT
  (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM ({PROMOTIONAL_FEATURES})) AS customers_before,
  (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM ({SUPPRESSED_CUSTOMERS})) AS suppressed,
  (SELECT CAST(count(*) AS BIGINT) FROM ({APPLY_SUPPRESSION})) AS customers_after
"""

SUPPRESSED_AUDIENCE = f"""
WITH a AS (
  SELECT customer_id, min({_key('email')}) AS address FROM customer_emails
  WHERE {_key('email')} <> '' GROUP BY 1)
SELECT k.customer_id, a.address, k.preferred_channel FROM ({APPLY_SUPPRESSION}) k JOIN a USING (customer_id)
"""

MICROS_PER_DAY = "86400000000.0"


def _floor_days(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {a}, {b}) / {MICROS_PER_DAY}) AS BIGINT)"


NOW = "TIMESTAMP '2025-06-30 00:00:00'"

PURCHASE_SPAN = f"""
WITH t AS (SELECT DISTINCT customer_id, purchased_at FROM purchases WHERE purchased_at IS NOT NULL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS trips, min(purchased_at) AS first_purchase,
  max(purchased_at) AS last_purchase, {_floor_days('min(purchased_at)', 'max(purchased_at)')} AS active_days,
  {_floor_days('max(purchased_at)', NOW)} AS recency_days
FROM t GROUP BY customer_id
"""

DAYS_SINCE_PURCHASE = f"""
WITH r AS (
  SELECT customer_id, order_id, purchased_at,
    row_number() OVER (PARTITION BY customer_id ORDER BY purchased_at DESC, order_id DESC) AS rn
  FROM purchases WHERE purchased_at IS NOT NULL)
SELECT customer_id, order_id, purchased_at, {_floor_days('purchased_at', NOW)} AS days_since_purchase
FROM r WHERE rn = 1
"""

PURCHASE_TIMELINE = f"""
WITH t AS (SELECT DISTINCT customer_id, purchased_at FROM purchases WHERE purchased_at IS NOT NULL),
g AS (
  SELECT *, lag(purchased_at) OVER (PARTITION BY customer_id ORDER BY purchased_at) AS prev,
    count(*) OVER (PARTITION BY customer_id) AS frequency,
    min(purchased_at) OVER (PARTITION BY customer_id) AS first_purchase,
    max(purchased_at) OVER (PARTITION BY customer_id) AS last_purchase
  FROM t)
SELECT customer_id, purchased_at, CAST(year(purchased_at) AS INTEGER) AS year,
  CAST(month(purchased_at) AS INTEGER) AS month, CAST(weekofyear(purchased_at) AS INTEGER) AS week,
  CAST(isodow(purchased_at) - 1 AS INTEGER) AS weekday, CAST(frequency AS BIGINT) AS frequency,
  coalesce({_floor_days('prev', 'purchased_at')}, 0) AS interarrival_days,
  {_floor_days('last_purchase', NOW)} AS recency_days,
  {_floor_days('first_purchase', 'last_purchase')} AS active_days,
  last_purchase, first_purchase
FROM g
"""

ORDER_CLUSTERS = """
WITH r AS (SELECT * FROM customer_segments WHERE cluster_id IS NOT NULL),
m AS (SELECT cluster_id, avg(measure) AS mean FROM r GROUP BY 1),
k AS (SELECT cluster_id, CAST(row_number() OVER (ORDER BY mean ASC NULLS LAST, cluster_id) - 1 AS INTEGER) AS new_id FROM m)
SELECT r.customer_id, r.measure, k.new_id AS cluster_id FROM r JOIN k USING (cluster_id)
"""

REPORTING_PERIOD = """
SELECT txn_date,
  strftime(txn_date - INTERVAL 1 MONTH, '%b') AS last_month,
  strftime(txn_date - INTERVAL 1 MONTH, '%Y') AS last_month_year,
  strftime(txn_date - INTERVAL 13 MONTH, '%b') AS year_ago_month,
  strftime(txn_date - INTERVAL 13 MONTH, '%Y') AS year_ago_year
FROM (SELECT DISTINCT txn_date FROM sales_lines WHERE txn_date IS NOT NULL)
"""

PREVIEW_ROWS = "SELECT * FROM sales_lines ORDER BY txn_id, line_no LIMIT 5"

QUARANTINE_SALES_LINES = """
SELECT txn_id, line_no, CASE
  WHEN customer_id IS NULL THEN 'no_customer'
  WHEN item_status IS NULL OR item_status NOT IN ('S', 'R', 'O') THEN 'bad_status'
  WHEN amount IS NULL THEN 'no_amount'
  WHEN (item_status IN ('S', 'O') AND amount < 0) OR (item_status = 'R' AND amount > 0) THEN 'bad_sign'
  END AS reason
FROM sales_lines
WHERE customer_id IS NULL OR item_status IS NULL OR item_status NOT IN ('S', 'R', 'O') OR amount IS NULL
  OR (item_status IN ('S', 'O') AND amount < 0) OR (item_status = 'R' AND amount > 0)
"""

VALIDATE_SOURCES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({f.name}) AS BIGINT) AS null_count FROM {table}"
    for table, schema in SCHEMAS.items()
    for f in schema.fields
)

SCAN_AS_STRINGS = """
SELECT CAST(customer_id AS VARCHAR) AS CUSTOMER_ID, CAST(txn_id AS VARCHAR) AS TXN_ID,
  CAST(line_no AS VARCHAR) AS LINE_NO, brand AS BRAND, CAST(txn_date AS VARCHAR) AS TXN_DATE,
  item_status AS ITEM_STATUS, CAST(amount AS VARCHAR) AS AMOUNT, channel AS CHANNEL,
  CAST(discount_amount AS VARCHAR) AS DISCOUNT_AMOUNT
FROM sales_lines
"""

def model_inputs(as_of="2025-06-30") -> str:
    return f"""
SELECT customer_id, email_received_count, sms_received, total_items, returned_items, return_percentage,
  online_items, online_percentage, discounted_items, discounted_percentage, avg_item_price,
  CAST(l12m_net_sales AS DOUBLE) AS l12m_net_sales, recency, frequency, vintage_days,
  preferred_channel_encoded AS target
FROM ({features("Promotional", as_of=as_of)})
"""


MODEL_INPUTS = model_inputs()

ALL_BRAND_FEATURES = "\nUNION ALL\n".join(
    f"SELECT '{brand}' AS brand, '{name}' AS message_type, customer_id, email_received_count, email_clicked_count, "
    f"sms_received, sms_clicked, preferred_channel_encoded FROM ({features(mt, brand)})"
    for brand in ("KW", "LX", "QP")
    for mt, name in (("Promotional", "promotional"), ("Trigger", "trigger"))
)

LABEL_AGREEMENT_REPORT = report(f"""
  SELECT p.preferred_channel AS truth, t.preferred_channel AS prediction
  FROM ({PROMOTIONAL_FEATURES}) p JOIN ({TRIGGER_FEATURES}) t USING (customer_id)""")

LABEL_STABILITY_REPORT = report(f"""
  SELECT l.preferred_channel AS truth, e.preferred_channel AS prediction
  FROM ({PROMOTIONAL_FEATURES}) l JOIN ({features("Promotional", "KW", "2024-12-31")}) e USING (customer_id)""")

BRAND_STAGE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS stage_table, 'KW' AS brand, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (
        ("sms_engagement", sms_engagement()), ("delivery_engagement", delivery_engagement()),
        ("conversation_engagement", conversation_engagement()), ("campaign_engagement", campaign_engagement()),
        ("customer_profile", customer_profile()), ("trigger_features", TRIGGER_FEATURES),
        ("promotional_features", PROMOTIONAL_FEATURES),
    )
)

REPLACE_TABLE = f"""
SELECT 'KW' AS brand, CAST(count(*) AS BIGINT) AS row_count FROM ({customer_profile('KW')})
UNION ALL SELECT 'LX', CAST(count(*) AS BIGINT) FROM ({customer_profile('LX')})
UNION ALL SELECT 'QP', CAST(0 AS BIGINT)
"""

FEATURE_SNAPSHOT_HISTORY = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS as_of, customer_id, email_received_count, sms_received, preferred_channel_encoded "
    f"FROM ({features('Promotional', 'KW', d)})"
    for d in ("2025-03-31", "2025-06-30")
)

PROFILE = customer_profile()
CODE_PAIRS = f"""
  SELECT CAST(p.preferred_channel_encoded AS VARCHAR) AS truth, CAST(t.preferred_channel_encoded AS VARCHAR) AS prediction
  FROM ({PROMOTIONAL_FEATURES}) p JOIN ({TRIGGER_FEATURES}) t USING (customer_id)"""
_CODE_REPORT = report(CODE_PAIRS, with_accuracy=True)

PARTS = {
    "scan_table": "SELECT * FROM sales_lines",
    "trailing_year": f"SELECT * FROM sms_messages WHERE sent_at {_w_ts('2025-06-30')}",
    "scope_filter": "SELECT * FROM sales_lines WHERE brand = 'KW' AND item_status IN ('S', 'R')",
    "outbound_email": f"SELECT * FROM conversation_log WHERE {_outbound('2025-06-30')}",
    "presence_flags": f"""
SELECT email, subject, created_at, CAST(delivered_at IS NOT NULL AS INTEGER) AS received,
  CAST(clicked_at IS NOT NULL AS INTEGER) AS clicked
FROM conversation_log WHERE {_outbound('2025-06-30')}""",
    "attribute_conversions": f"""
SELECT a.email, a.message_id, a.message_name, a.sent_at, c.converted_at
FROM sms_messages a LEFT JOIN ({first_conversion()}) c ON a.email = c.email AND a.message_id = c.message_id
WHERE a.brand = 'KW' AND a.sent_at {_w_ts('2025-06-30')}""",
    "keep_active_customers": f"SELECT * FROM customer_emails WHERE customer_id IN ({_active_ids('KW', '2025-06-30')})",
    "engagement_counts": f"""
SELECT 'sms' AS feed, customer_id, message_type, received, clicked FROM ({sms_engagement()})
UNION ALL SELECT 'delivery', customer_id, message_type, received, clicked FROM ({delivery_engagement()})
UNION ALL SELECT 'conversation', customer_id, message_type, received, clicked FROM ({conversation_engagement()})
UNION ALL SELECT 'campaign', customer_id, 'Promotional', received, clicked FROM ({campaign_engagement()})""",
    "combine_channels": channels("Promotional"),
    "engagement_ratios": f"""
SELECT customer_id, email_received_count, email_clicked_count, sms_received, sms_clicked,
  email_engagement_ratio, sms_engagement_ratio FROM ({PROMOTIONAL_FEATURES})""",
    "attach_profile": f"""
SELECT c.*, p.* EXCLUDE (customer_id) FROM ({channels("Promotional")}) c JOIN ({PROFILE}) p USING (customer_id)""",
    "preference_label": f"SELECT customer_id, preferred_channel FROM ({PROMOTIONAL_FEATURES})",
    "encode_label": f"SELECT customer_id, preferred_channel, preferred_channel_encoded FROM ({PROMOTIONAL_FEATURES})",
    "purchase_mix": f"""
SELECT customer_id, total_items, returned_items, return_percentage, online_items, online_percentage,
  discounted_items, discounted_percentage FROM ({PROFILE})""",
    "avg_item_price": f"SELECT customer_id, avg_item_price FROM ({PROFILE})",
    "rfm": f"SELECT customer_id, recency, frequency, l12m_net_sales FROM ({PROFILE})",
    "interarrival_days": f"SELECT customer_id, purchased_at, interarrival_days FROM ({PURCHASE_TIMELINE})",
    "sort_rows": "SELECT DISTINCT customer_id, purchased_at FROM purchases WHERE purchased_at IS NOT NULL",
    "distinct_rows": "SELECT DISTINCT customer_id, purchased_at FROM purchases",
    "string_functions": f"""
SELECT customer_id, email, {_lower('email')} AS lowered, trim(email, ' ') AS trimmed, {_key('email')} AS address,
  {_lower('email')} LIKE '%example%' AS mentions_example, substr(email, 1, 1) AS first_character
FROM customer_emails""",
    "null_functions": """
SELECT txn_id, line_no, customer_id IS NULL AS guest, coalesce(channel, 'unknown') AS channel,
  coalesce(discount_amount, 0) AS discount_amount,
  CASE WHEN item_status = 'R' THEN 'return' WHEN item_status = 'S' THEN 'sale' ELSE 'other' END AS kind
FROM sales_lines""",
    "math_functions": """
SELECT txn_id, line_no, amount + discount_amount AS gross, round(amount, 0) AS whole, round(amount, 1) AS one_place,
  CASE WHEN amount = 0 THEN 0.0 ELSE CAST(discount_amount AS DOUBLE) / CAST(amount AS DOUBLE) END AS discount_share
FROM sales_lines""",
    "date_arithmetic": f"""
SELECT txn_date, CAST(txn_date - INTERVAL 12 MONTH AS DATE) AS year_earlier,
  CAST(DATE '2025-06-30' - txn_date AS INTEGER) AS days_to_run_date, txn_date {_w_date('2025-06-30')} AS in_window
FROM (SELECT DISTINCT txn_date FROM sales_lines WHERE txn_date IS NOT NULL)""",
    "calendar_parts": """
SELECT order_id, purchased_at, CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
  CAST(weekofyear(purchased_at) AS INTEGER) AS week, CAST(isodow(purchased_at) - 1 AS INTEGER) AS weekday
FROM purchases WHERE purchased_at IS NOT NULL""",
    "gate_target": f"""
SELECT customer_id, CASE WHEN preferred_channel_encoded = 0 THEN 0 ELSE 1 END AS target FROM ({PROMOTIONAL_FEATURES})""",
    "channel_target": f"""
SELECT customer_id, CASE preferred_channel_encoded WHEN 3 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2 END AS target
FROM ({PROMOTIONAL_FEATURES}) WHERE preferred_channel_encoded IN (1, 2, 3)""",
    "summary_metrics": f"""
WITH r AS ({_CODE_REPORT})
SELECT (SELECT support FROM r WHERE label = 'accuracy') AS test_rows,
  (SELECT precision FROM r WHERE label = 'accuracy') AS accuracy,
  (SELECT f1 FROM r WHERE label = 'weighted avg') AS f1_weighted""",
    "classification_report": report(CODE_PAIRS, with_accuracy=False),
}


CHANNEL_ENGAGEMENT_TREND = f"""
WITH conv AS (
  SELECT DISTINCT email, message_id FROM sms_conversions WHERE brand = 'KW' AND converted_at {_w_ts('2025-06-30')}),
u AS (
  SELECT strftime(a.sent_at, '%Y-%m') AS month, 'sms' AS feed, {_typed('a.message_name', 'sms')} AS message_type,
    1 AS received, CASE WHEN c.email IS NULL THEN 0 ELSE 1 END AS clicked
  FROM sms_messages a LEFT JOIN conv c ON a.email = c.email AND a.message_id = c.message_id
  WHERE a.brand = 'KW' AND a.sent_at {_w_ts('2025-06-30')} AND a.email IS NOT NULL
  UNION ALL
  SELECT strftime(d.delivered_at, '%Y-%m'), 'delivery', {_typed('d.subject', 'email')}, 1,
    CASE WHEN c.clicked_at IS NULL THEN 0 ELSE 1 END
  FROM email_deliveries d LEFT JOIN email_clicks c ON d.delivery_id = c.delivery_id
  WHERE d.delivered_at {_w_ts('2025-06-30')} AND d.email IS NOT NULL
  UNION ALL
  SELECT strftime(created_at, '%Y-%m'), 'conversation', {_typed('subject', 'email')},
    CASE WHEN delivered_at IS NULL THEN 0 ELSE 1 END, CASE WHEN clicked_at IS NULL THEN 0 ELSE 1 END
  FROM conversation_log WHERE {_outbound('2025-06-30')} AND email IS NOT NULL
  UNION ALL
  SELECT strftime(s.send_date, '%Y-%m'), 'campaign', 'Promotional', 1, CASE WHEN s.click_date IS NULL THEN 0 ELSE 1 END
  FROM campaign_sends s JOIN campaign_activity a ON s.message_id = a.message_id
  WHERE s.send_date {_w_date('2025-06-30')} AND a.brand = 'KW' AND a.email_type = 'Promo'
    AND a.event_at {_w_ts('2025-06-30')} AND s.email IS NOT NULL)
SELECT month, feed, message_type, CAST(sum(received) AS BIGINT) AS received, CAST(sum(clicked) AS BIGINT) AS clicked,
  CASE WHEN sum(received) = 0 THEN 0.0 ELSE sum(clicked) / sum(received) END AS click_ratio
FROM u WHERE message_type IS NOT NULL GROUP BY 1, 2, 3
"""

CAMPAIGN_MESSAGE_SKEW = f"""
WITH s AS (
  SELECT message_id, count(*) AS sends, count(DISTINCT {_key('email')}) AS addresses FROM campaign_sends GROUP BY 1),
a AS (SELECT message_id, count(*) AS activity_rows FROM campaign_activity GROUP BY 1)
SELECT s.message_id, CAST(sends AS BIGINT) AS sends, CAST(addresses AS BIGINT) AS addresses,
  CAST(coalesce(activity_rows, 0) AS BIGINT) AS activity_rows,
  sends / (SELECT count(*) FROM campaign_sends) AS share_of_sends
FROM s LEFT JOIN a USING (message_id)
"""

CHANNEL_SWITCH_REPORT = f"""
SELECT customer_id, e.preferred_channel AS early_label, l.preferred_channel AS late_label,
  CAST(coalesce(l.email_received_count, 0) - coalesce(e.email_received_count, 0) AS BIGINT) AS email_received_change,
  CAST(coalesce(l.email_clicked_count, 0) - coalesce(e.email_clicked_count, 0) AS BIGINT) AS email_clicked_change,
  CAST(coalesce(l.sms_received, 0) - coalesce(e.sms_received, 0) AS BIGINT) AS sms_received_change,
  CAST(coalesce(l.sms_clicked, 0) - coalesce(e.sms_clicked, 0) AS BIGINT) AS sms_clicked_change
FROM ({PROMOTIONAL_FEATURES}) l FULL OUTER JOIN ({features("Promotional", "KW", "2024-12-31")}) e USING (customer_id)
WHERE l.preferred_channel IS DISTINCT FROM e.preferred_channel
"""

# Query name -> statement, for the jobs these statements describe.
CAMPAIGN_FANOUT_REPORT = f"""
WITH s AS (SELECT message_id, count(*) AS sends FROM campaign_sends WHERE send_date {_w_date('2025-06-30')} GROUP BY 1),
a AS (
  SELECT message_id, count(*) AS activity_rows FROM campaign_activity
  WHERE brand = 'KW' AND email_type = 'Promo' AND event_at {_w_ts('2025-06-30')} GROUP BY 1)
SELECT message_id, sends, activity_rows, sends * activity_rows AS credited_units,
  sends * activity_rows - sends AS extra_units
FROM s JOIN a USING (message_id)
"""

def count_once_features(as_of="2025-06-30") -> str:
    """The promotional table over one click per delivery and one activity row per campaign message."""
    return f"""
WITH one_click AS MATERIALIZED (SELECT delivery_id, max(clicked_at) AS clicked_at FROM email_clicks GROUP BY 1),
one_activity AS MATERIALIZED (
  SELECT message_id, brand, email_type, max(event_at) AS event_at FROM campaign_activity
  WHERE event_at {_w_ts(as_of)} GROUP BY 1, 2, 3)
SELECT * FROM (
  WITH email_clicks AS (SELECT * FROM one_click), campaign_activity AS (SELECT * FROM one_activity)
  SELECT * FROM ({features("Promotional", as_of=as_of)}))
"""


COUNT_ONCE_FEATURES = count_once_features()

# Both clicked channels as bits: neither 0, email 1, sms 2, both 3.
FORECAST_TRAINING_SET = f"""
WITH known_lines AS MATERIALIZED (SELECT * FROM sales_lines WHERE txn_date <= DATE '2024-12-31'),
known AS (SELECT * FROM (WITH sales_lines AS (SELECT * FROM known_lines) SELECT * FROM ({count_once_features("2024-12-31")}))),
later AS ({channels("Promotional", as_of=Period(as_date("2024-12-31"), as_date("2025-06-30")))})
SELECT customer_id, k.email_received_count, k.sms_received, total_items, returned_items, return_percentage,
  online_items, online_percentage, discounted_items, discounted_percentage, avg_item_price,
  CAST(l12m_net_sales AS DOUBLE) AS l12m_net_sales, recency, frequency, vintage_days,
  CAST(CASE WHEN l.email_received_count <> 0 AND l.email_clicked_count > 0 THEN 1 ELSE 0 END
    + CASE WHEN l.sms_received <> 0 AND l.sms_clicked > 0 THEN 2 ELSE 0 END AS INTEGER) AS target
FROM known k JOIN later l USING (customer_id)
"""

FEATURE_PROFILE = f"""
WITH inputs AS MATERIALIZED ({MODEL_INPUTS}),
one AS (SELECT customer_id, target, COLUMNS(* EXCLUDE (customer_id, target))::DOUBLE FROM inputs),
long AS (SELECT * FROM one UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, target))))),
ranked AS (
  SELECT *, count(value) OVER (PARTITION BY feature, target ORDER BY value) AS reached,
    count(value) OVER (PARTITION BY feature, target) AS known FROM long),
marks AS (
  SELECT feature, target, min(value) FILTER (WHERE 4 * reached >= known) AS q1,
    min(value) FILTER (WHERE 2 * reached >= known) AS median, min(value) FILTER (WHERE 4 * reached >= 3 * known) AS q3
  FROM ranked WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, target, count(*) AS customers, count(*) - count(value) AS missing, avg(value) AS mean, min(value) AS minimum,
  any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3, max(value) AS maximum,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9) AS outliers
FROM long LEFT JOIN marks USING (feature, target) GROUP BY 1, 2
"""

ENGAGEMENT_FUNNEL = f"""
WITH book AS (
  SELECT {_key('email')} AS address, max(CASE WHEN customer_id IN ({_active_ids('KW', '2025-06-30')}) THEN 1 ELSE 0 END) AS active
  FROM customer_emails WHERE email IS NOT NULL GROUP BY 1),
r AS (
  SELECT 'sms' AS feed, email, brand = 'KW' AND sent_at {_w_ts('2025-06-30')} AS scoped,
    {_typed('message_name', 'sms')} IS NOT NULL AS typed FROM sms_messages
  UNION ALL
  SELECT 'delivery', email, delivered_at {_w_ts('2025-06-30')}, {_typed('subject', 'email')} IS NOT NULL FROM email_deliveries
  UNION ALL
  SELECT 'conversation', email, {_outbound('2025-06-30')}, {_typed('subject', 'email')} IS NOT NULL FROM conversation_log
  UNION ALL
  SELECT 'campaign', email, send_date {_w_date('2025-06-30')}, message_id IN (
    SELECT message_id FROM campaign_activity WHERE brand = 'KW' AND email_type = 'Promo' AND event_at {_w_ts('2025-06-30')})
  FROM campaign_sends)
SELECT feed, count(*) AS raw_rows, count(*) FILTER (scoped) AS in_scope, count(*) FILTER (scoped AND typed) AS typed,
  count(*) FILTER (scoped AND typed AND book.address IS NOT NULL) AS resolved,
  count(*) FILTER (scoped AND typed AND book.active = 1) AS active
FROM r LEFT JOIN book ON {_key('r.email')} = book.address GROUP BY 1
"""

HOUSEHOLD_GROUPS = f"""
WITH RECURSIVE book AS (
  SELECT DISTINCT customer_id, {_key('email')} AS address FROM customer_emails
  WHERE customer_id IS NOT NULL AND {_key('email')} <> ''),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM book x JOIN book y USING (address)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT c.customer_id, coalesce(min(r.b), c.customer_id) AS household_id, greatest(count(r.b), 1) AS household_size
FROM (SELECT DISTINCT customer_id FROM customer_emails WHERE customer_id IS NOT NULL) c
LEFT JOIN reached r ON r.a = c.customer_id GROUP BY c.customer_id
"""

PURCHASE_ATTRIBUTION = f"""
WITH found AS (
  SELECT email, converted_at AS responded_at, 'sms' AS channel FROM sms_conversions WHERE brand = 'KW'
  UNION ALL SELECT d.email, c.clicked_at, 'email' FROM email_clicks c JOIN email_deliveries d USING (delivery_id)
  UNION ALL SELECT email, clicked_at, 'email' FROM conversation_log
    WHERE source_id <> 'CCC' AND direction <> 'Inbound' AND medium = 'EMAIL'
  UNION ALL SELECT email, CAST(click_date AS TIMESTAMP), 'email' FROM campaign_sends
    WHERE message_id IN (SELECT message_id FROM campaign_activity WHERE brand = 'KW')),
responses AS (
  SELECT b.customer_id, f.responded_at, CASE WHEN count(DISTINCT f.channel) = 2 THEN 'both' ELSE min(f.channel) END AS channel
  FROM found f JOIN customer_emails b ON {_key('f.email')} = {_key('b.email')}
  WHERE f.responded_at IS NOT NULL AND {_key('f.email')} <> '' GROUP BY 1, 2),
bought AS (
  SELECT DISTINCT order_id, customer_id, purchased_at FROM purchases
  WHERE brand = 'KW' AND purchased_at {_w_ts('2025-06-30')})
SELECT p.order_id, p.customer_id, CASE WHEN r.responded_at >= p.purchased_at - INTERVAL 7 DAY THEN r.channel END AS channel,
  CASE WHEN r.responded_at >= p.purchased_at - INTERVAL 7 DAY THEN r.responded_at END AS responded_at
FROM bought p ASOF LEFT JOIN responses r ON p.customer_id = r.customer_id AND p.purchased_at >= r.responded_at
"""

FEATURE_DRIFT = f"""
WITH t AS MATERIALIZED ({model_inputs("2024-12-31")}), s AS MATERIALIZED ({MODEL_INPUTS}),
one AS (
  SELECT run, COLUMNS(* EXCLUDE (run, customer_id, target))::DOUBLE FROM (SELECT 't' AS run, * FROM t UNION ALL SELECT 's', * FROM s)),
long AS (SELECT * FROM one UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (run))))),
ranked AS (
  SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS reached, count(*) OVER (PARTITION BY feature) AS known
  FROM long WHERE run = 't' AND value IS NOT NULL),
cuts AS (
  SELECT DISTINCT feature, cut FROM (
    SELECT feature, p, min(value) AS cut FROM ranked, range(10, 100, 10) AS tenths(p) WHERE 100 * reached >= p * known GROUP BY 1, 2)),
listed AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY 1),
bins AS (
  SELECT feature, CASE WHEN value IS NOT NULL THEN len(list_filter(coalesce(cuts, []), lambda c: c < value)) END AS bin,
    count(*) FILTER (run = 't') / (SELECT count(*) FROM t) AS t, count(*) FILTER (run = 's') / (SELECT count(*) FROM s) AS s
  FROM long LEFT JOIN listed USING (feature) GROUP BY 1, 2)
SELECT feature, coalesce(sum(t) FILTER (bin IS NULL), 0) AS train_missing, coalesce(sum(s) FILTER (bin IS NULL), 0) AS score_missing,
  sum((greatest(s, 0.0001) - greatest(t, 0.0001)) * ln(greatest(s, 0.0001) / greatest(t, 0.0001))) AS psi, psi > 0.2 AS drifted
FROM bins GROUP BY 1
"""

# The preference sees no click or sale after the cut-off; the follow-up counts every email once.
PREFERENCE_BACKTEST = f"""
WITH k_clicks AS MATERIALIZED (SELECT * FROM email_clicks WHERE clicked_at <= TIMESTAMP '2024-12-31'),
k_log AS MATERIALIZED (
  SELECT * REPLACE (CASE WHEN clicked_at <= TIMESTAMP '2024-12-31' THEN clicked_at END AS clicked_at) FROM conversation_log),
k_sends AS MATERIALIZED (
  SELECT * REPLACE (CASE WHEN click_date <= DATE '2024-12-31' THEN click_date END AS click_date) FROM campaign_sends),
k_lines AS MATERIALIZED (SELECT * FROM sales_lines WHERE txn_date <= DATE '2024-12-31'),
preferred AS MATERIALIZED (SELECT * FROM (
  WITH email_clicks AS (SELECT * FROM k_clicks), conversation_log AS (SELECT * FROM k_log),
    campaign_sends AS (SELECT * FROM k_sends), sales_lines AS (SELECT * FROM k_lines)
  SELECT customer_id, preferred_channel FROM ({features("Promotional", as_of="2024-12-31")}))),
one_click AS MATERIALIZED (SELECT delivery_id, max(clicked_at) AS clicked_at FROM email_clicks GROUP BY 1),
one_activity AS MATERIALIZED (
  SELECT message_id, brand, email_type, max(event_at) AS event_at FROM campaign_activity
  WHERE event_at {_w_ts(Period(as_date("2024-12-31"), as_date("2025-06-30")))} GROUP BY 1, 2, 3),
later AS (SELECT * FROM (
  WITH email_clicks AS (SELECT * FROM one_click), campaign_activity AS (SELECT * FROM one_activity)
  SELECT * FROM ({channels("Promotional", as_of=Period(as_date("2024-12-31"), as_date("2025-06-30")), population="any")}))),
both_channels AS (
  SELECT preferred_channel, 'email' AS channel, email_received_count AS r, email_clicked_count AS c FROM preferred LEFT JOIN later USING (customer_id)
  UNION ALL SELECT preferred_channel, 'sms', sms_received, sms_clicked FROM preferred LEFT JOIN later USING (customer_id))
SELECT preferred_channel, channel, preferred_channel NOT IN ('both', channel) AS withheld, count(*) AS customers,
  CAST(coalesce(sum(r), 0) AS BIGINT) AS received, CAST(coalesce(sum(c), 0) AS BIGINT) AS clicked
FROM both_channels GROUP BY 1, 2
"""

CONTACT_PRESSURE_REPORT = f"""
WITH book AS (
  SELECT DISTINCT customer_id, {_key('email')} AS address FROM customer_emails WHERE customer_id IS NOT NULL AND {_key('email')} <> ''),
m AS (
  SELECT 'sms' AS channel, email, sent_at AS sent, (email, message_id) IN (SELECT (email, message_id) FROM sms_conversions WHERE email IS NOT NULL) AS responded
  FROM (SELECT DISTINCT * FROM sms_messages) WHERE sent_at {_w_ts('2025-06-30')} AND email IS NOT NULL
  UNION ALL
  SELECT 'email', email, delivered_at, delivery_id IN (SELECT delivery_id FROM email_clicks WHERE clicked_at IS NOT NULL)
  FROM (SELECT DISTINCT * FROM email_deliveries) WHERE delivered_at {_w_ts('2025-06-30')}
  UNION ALL
  SELECT 'email', email, created_at, clicked_at IS NOT NULL FROM (SELECT DISTINCT * FROM conversation_log) WHERE {_outbound('2025-06-30')}
  UNION ALL
  SELECT 'email', email, CAST(send_date AS TIMESTAMP), click_date IS NOT NULL
  FROM (SELECT DISTINCT * FROM campaign_sends) WHERE send_date {_w_date('2025-06-30')}),
p AS (
  SELECT customer_id, channel, sent, responded, count(*) OVER (
    PARTITION BY customer_id ORDER BY sent RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
  FROM m JOIN book ON {_key('m.email')} = book.address)
SELECT channel, CAST(least(earlier, 10) AS INTEGER) AS pressure, count(*) AS messages, count(*) FILTER (responded) AS responses,
  count(*) FILTER (responded) / count(*) AS response_rate, count(DISTINCT customer_id) AS customers
FROM p WHERE sent >= TIMESTAMP '2024-07-07' GROUP BY 1, 2
"""

WIN_BACK_AUDIENCE = f"""
WITH visits AS (
  SELECT DISTINCT customer_id, CAST(purchased_at AS DATE) AS day FROM purchases
  WHERE brand = 'KW' AND purchased_at <= TIMESTAMP '2025-06-30' AND customer_id IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM visits),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY gap NULLS LAST) AS place, count(gap) OVER (PARTITION BY customer_id) AS n FROM gaps),
rhythm AS (
  SELECT customer_id, max(day) AS last_visit, CAST(max(gap) FILTER (place = (n + 1) // 2) AS INTEGER) AS usual_gap,
    CAST(DATE '2025-06-30' - max(day) AS INTEGER) AS days_since
  FROM placed WHERE n >= 2 GROUP BY 1)
SELECT customer_id, last_visit, usual_gap, days_since, preferred_channel
FROM rhythm LEFT JOIN ({TRIGGER_FEATURES}) USING (customer_id)
WHERE days_since > 2 * usual_gap AND customer_id NOT IN (SELECT customer_id FROM ({SUPPRESSED_CUSTOMERS}))
"""

BY_QUERY = {
    "feature_drift": FEATURE_DRIFT,
    "preference_backtest": PREFERENCE_BACKTEST,
    "contact_pressure_report": CONTACT_PRESSURE_REPORT,
    "win_back_audience": WIN_BACK_AUDIENCE,
    "purchase_attribution": PURCHASE_ATTRIBUTION,
    "campaign_fanout_report": CAMPAIGN_FANOUT_REPORT,
    "count_once_features": COUNT_ONCE_FEATURES,
    "forecast_training_set": FORECAST_TRAINING_SET,
    "feature_profile": FEATURE_PROFILE,
    "engagement_funnel": ENGAGEMENT_FUNNEL,
    "household_groups": HOUSEHOLD_GROUPS,
    "sms_engagement": sms_engagement(),
    "delivery_engagement": delivery_engagement(),
    "conversation_engagement": conversation_engagement(),
    "campaign_engagement": campaign_engagement(),
    "promotional_features": PROMOTIONAL_FEATURES,
    "trigger_features": TRIGGER_FEATURES,
    "any_channel_features": ANY_CHANNEL_FEATURES,
    "first_conversion": first_conversion(),
    "classify_messages": CLASSIFY_MESSAGES,
    "attach_clicks": ATTACH_CLICKS,
    "match_campaign_activity": MATCH_CAMPAIGN_ACTIVITY,
    "merge_email_feeds": MERGE_EMAIL_FEEDS,
    "resolve_identity": RESOLVE_IDENTITY,
    "distinct_addresses": DISTINCT_ADDRESSES,
    "union_extracts": UNION_EXTRACTS,
    "unmatched_message_names": UNMATCHED_MESSAGE_NAMES,
    "feed_engagement_summary": FEED_ENGAGEMENT_SUMMARY,
    "label_distribution": LABEL_DISTRIBUTION,
    "unified_engagement_events": UNIFIED_ENGAGEMENT_EVENTS,
    "suppressed_customers": SUPPRESSED_CUSTOMERS,
    "exclude_by_keys": EXCLUDE_BY_KEYS,
    "apply_suppression": APPLY_SUPPRESSION,
    "suppression_audit": SUPPRESSION_AUDIT,
    "suppressed_audience": SUPPRESSED_AUDIENCE,
    "purchase_span": PURCHASE_SPAN,
    "days_since_purchase": DAYS_SINCE_PURCHASE,
    "purchase_timeline": PURCHASE_TIMELINE,
    "order_clusters": ORDER_CLUSTERS,
    "reporting_period": REPORTING_PERIOD,
    "preview_rows": PREVIEW_ROWS,
    "quarantine_sales_lines": QUARANTINE_SALES_LINES,
    "validate_sources": VALIDATE_SOURCES,
    "scan_as_strings": SCAN_AS_STRINGS,
    "sink_parquet": "SELECT * FROM sales_lines",
    "sink_csv": "SELECT * FROM sales_lines",
    "sink_json": "SELECT * FROM customer_segments",
    "sink_gzip_delimited": "SELECT * FROM customer_emails",
    "model_inputs": MODEL_INPUTS,
    "all_brand_features": ALL_BRAND_FEATURES,
    "label_agreement_report": LABEL_AGREEMENT_REPORT,
    "label_stability_report": LABEL_STABILITY_REPORT,
    "brand_stage_tables": BRAND_STAGE_TABLES,
    "feature_snapshot_history": FEATURE_SNAPSHOT_HISTORY,
    "channel_engagement_trend": CHANNEL_ENGAGEMENT_TREND,
    "campaign_message_skew": CAMPAIGN_MESSAGE_SKEW,
    "channel_switch_report": CHANNEL_SWITCH_REPORT,
    **PARTS,
}
