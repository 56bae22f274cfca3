"""Reference SQL (DuckDB dialect) stating what each job returns.

The tables are registered as views under their own names (``shopper_profiles``,
``segment_rules``, ``campaign_rules``, ``cltv_settings``). The statements are an
independent, single-machine statement of each job's result, used by the tests
to check the Spark jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

DOUBLE_COLUMNS = ["order_num_total_ever_online", "order_num_total_ever_offline",
                  "customer_value_total_ever_offline", "customer_value_total_ever_online"]
ALL_COLUMNS = ["master_id", "order_channel", "last_order_channel", "first_order_date",
               "last_order_date", "last_order_date_online", "last_order_date_offline",
               *DOUBLE_COLUMNS, "interested_in_categories_12", "extracted_at"]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


TYPED = f"""typed AS (
  SELECT master_id, order_channel, last_order_channel,
         CAST(first_order_date AS DATE) AS first_order_date,
         CAST(last_order_date AS DATE) AS last_order_date,
         CAST(last_order_date_online AS DATE) AS last_order_date_online,
         CAST(last_order_date_offline AS DATE) AS last_order_date_offline,
         {', '.join(_nan_null(c) for c in DOUBLE_COLUMNS)},
         interested_in_categories_12, extracted_at
  FROM shopper_profiles)"""

PREPARED = TYPED + """,
prepared AS (
  SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS total_order_num,
         customer_value_total_ever_online + customer_value_total_ever_offline AS total_customer_value
  FROM typed)"""

METRICS = PREPARED + """,
as_of AS (SELECT max(last_order_date) + 2 AS d FROM prepared),
metrics AS (
  SELECT master_id,
         CAST(datediff('day', max(last_order_date), (SELECT d FROM as_of)) AS BIGINT) AS recency,
         CAST(coalesce(sum(total_order_num), 0) AS DOUBLE) AS frequency,
         CAST(coalesce(sum(CAST(total_customer_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS monetary
  FROM prepared GROUP BY master_id
  HAVING coalesce(sum(CAST(total_customer_value AS DECIMAL(38, 6))), 0) > 0)"""

SEGMENT_CASE = """CASE
    WHEN regexp_full_match(RF_SCORE, '[1-2][1-2]') THEN 'hibernating'
    WHEN regexp_full_match(RF_SCORE, '[1-2][3-4]') THEN 'at_risk'
    WHEN regexp_full_match(RF_SCORE, '[1-2]5') THEN 'cant_loose'
    WHEN regexp_full_match(RF_SCORE, '3[1-2]') THEN 'about_to_sleep'
    WHEN regexp_full_match(RF_SCORE, '33') THEN 'need_attention'
    WHEN regexp_full_match(RF_SCORE, '[3-4][4-5]') THEN 'loyal_customers'
    WHEN regexp_full_match(RF_SCORE, '41') THEN 'promising'
    WHEN regexp_full_match(RF_SCORE, '51') THEN 'new_customers'
    WHEN regexp_full_match(RF_SCORE, '[4-5][2-3]') THEN 'potential_loyalists'
    WHEN regexp_full_match(RF_SCORE, '5[4-5]') THEN 'champions' END"""

SCORES = METRICS + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY frequency, master_id) AS k, count(*) OVER () AS n
  FROM metrics),
edges AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me FROM metrics),
scores AS (
  SELECT master_id, recency, frequency, monetary,
         CAST(6 - (1 + (recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT
                   + (recency > re[4])::INT) AS INT) AS recency_score,
         CAST(greatest(1, (5 * (k - 1) + n - 2) // (n - 1)) AS INT) AS frequency_score,
         CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT
              + (monetary > me[4])::INT AS INT) AS monetary_score
  FROM ranked, edges),
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE FROM scores),
segmented AS (SELECT *, """ + SEGMENT_CASE + """ AS segment FROM coded),
rfm_table AS (
  SELECT s.master_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
         RF_SCORE, segment, p.interested_in_categories_12
  FROM segmented s JOIN prepared p ON p.master_id = s.master_id)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}\n"


def _fences_cte() -> str:
    parts = []
    for c in DOUBLE_COLUMNS:
        parts.append(f"""SELECT '{c}' AS column_name, quantile_cont({c}, 0.01) AS p01,
         quantile_cont({c}, 0.99) AS p99 FROM typed""")
    union = "\n  UNION ALL ".join(parts)
    return TYPED + f""",
pct AS (
  {union}),
fences AS (
  SELECT column_name, p01, p99,
         CAST(round_even(p01 - 1.5 * (p99 - p01), 0) AS BIGINT) AS low_limit,
         CAST(round_even(p99 + 1.5 * (p99 - p01), 0) AS BIGINT) AS up_limit FROM pct)"""


def _cap(c: str) -> str:
    f = f"(SELECT {{}} FROM fences WHERE column_name = '{c}')"
    return (f"CASE WHEN {c} < {f.format('low_limit')} THEN CAST({f.format('low_limit')} AS DOUBLE) "
            f"WHEN {c} > {f.format('up_limit')} THEN CAST({f.format('up_limit')} AS DOUBLE) ELSE {c} END")


CAPPED = _fences_cte() + f""",
capped AS (
  SELECT master_id, order_channel, last_order_channel, first_order_date, last_order_date,
         last_order_date_online, last_order_date_offline,
         CAST(trunc({_cap('order_num_total_ever_online')}) AS BIGINT) AS order_num_total_ever_online,
         CAST(trunc({_cap('order_num_total_ever_offline')}) AS BIGINT) AS order_num_total_ever_offline,
         {_cap('customer_value_total_ever_offline')} AS customer_value_total_ever_offline,
         {_cap('customer_value_total_ever_online')} AS customer_value_total_ever_online,
         interested_in_categories_12, extracted_at
  FROM typed)"""

FEATURE_ROWS = CAPPED + """,
as_of AS (SELECT max(last_order_date) + 2 AS d FROM typed),
model_all AS (
  SELECT master_id AS customer_id, order_channel,
         datediff('day', first_order_date, last_order_date) / 7.0 AS recency_cltv_weekly,
         datediff('day', first_order_date, (SELECT d FROM as_of)) / 7.0 AS T_weekly,
         order_num_total_ever_online + order_num_total_ever_offline AS frequency,
         CASE WHEN order_num_total_ever_online + order_num_total_ever_offline <> 0 THEN
           (customer_value_total_ever_online + customer_value_total_ever_offline)
           / (order_num_total_ever_online + order_num_total_ever_offline) END AS monetary_cltv_avg
  FROM capped),
features AS (
  SELECT customer_id, recency_cltv_weekly, T_weekly, frequency, monetary_cltv_avg
  FROM model_all WHERE frequency > 1 AND monetary_cltv_avg > 0)"""

DECLARED_EXPECTED_VALUE = ("CASE WHEN 4.5 * frequency + 1.25 - 1 > 0 THEN "
                           "4.5 * (4.4 + frequency * monetary_cltv_avg) / (4.5 * frequency + 1.25 - 1) END")


def _union_rows(template: str, columns) -> str:
    return "\nUNION ALL ".join(template.format(c=c, i=i + 1) for i, c in enumerate(columns))


SHORT_TYPES = {"master_id": "string", "order_channel": "string", "last_order_channel": "string",
               "first_order_date": "string", "last_order_date": "string",
               "last_order_date_online": "string", "last_order_date_offline": "string",
               "interested_in_categories_12": "string", "extracted_at": "timestamp_ntz"}

TABLE_SHAPE = """SELECT count(*) AS n_rows, CAST(13 AS INT) AS n_columns FROM shopper_profiles"""

COLUMN_PROFILE = _union_rows(
    "SELECT CAST({i} AS INT) AS position, '{c}' AS column_name, "
    "'__TYPE_{c}' AS data_type, count({c}) AS non_null FROM shopper_profiles", ALL_COLUMNS)
for _c in ALL_COLUMNS:
    COLUMN_PROFILE = COLUMN_PROFILE.replace(f"'__TYPE_{_c}'", f"'{SHORT_TYPES.get(_c, 'double')}'")

NULL_COUNTS = _union_rows(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing "
    "FROM shopper_profiles", [c for c in ALL_COLUMNS if c not in DOUBLE_COLUMNS]) + "\nUNION ALL " + \
    _union_rows("SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) "
                "AS n_missing FROM shopper_profiles", DOUBLE_COLUMNS)

DESCRIBE_NUMERIC = _with(TYPED, _union_rows(
    "SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    "min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    "quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM typed", DOUBLE_COLUMNS))

PREVIEW = ("SELECT * FROM shopper_profiles ORDER BY "
           + ", ".join(f"{c} ASC NULLS FIRST" for c in ["master_id", "extracted_at"] +
                       [c for c in ALL_COLUMNS if c not in ("master_id", "extracted_at")])
           + " LIMIT 10")

REPEATED_IDS = """WITH copies AS (
  SELECT master_id, count(*) AS k FROM shopper_profiles GROUP BY ALL_COLUMNS_HERE)
SELECT master_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM copies GROUP BY master_id HAVING sum(k) > 1""".replace("ALL_COLUMNS_HERE", ", ".join(ALL_COLUMNS))

SNAPSHOT_QUALITY_REPORT = """WITH t AS (SELECT * FROM shopper_profiles),
ids AS (SELECT master_id, count(*) AS k FROM t GROUP BY master_id),
d AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM t))
SELECT 'zero_orders' AS "check", count(*) FILTER (WHERE order_num_total_ever_online = 0
       AND order_num_total_ever_offline = 0) AS n_rows FROM t
UNION ALL SELECT 'missing_spend', count(*) FILTER (WHERE customer_value_total_ever_online IS NULL
       OR isnan(customer_value_total_ever_online) OR customer_value_total_ever_offline IS NULL
       OR isnan(customer_value_total_ever_offline)) FROM t
UNION ALL SELECT 'negative_spend', count(*) FILTER (WHERE (NOT isnan(customer_value_total_ever_online)
       AND customer_value_total_ever_online < 0) OR (NOT isnan(customer_value_total_ever_offline)
       AND customer_value_total_ever_offline < 0)) FROM t
UNION ALL SELECT 'fractional_orders', count(*) FILTER (WHERE order_num_total_ever_online <> floor(order_num_total_ever_online)
       OR order_num_total_ever_offline <> floor(order_num_total_ever_offline)) FROM t
UNION ALL SELECT 'last_before_first', count(*) FILTER (WHERE CAST(last_order_date AS DATE) < CAST(first_order_date AS DATE)) FROM t
UNION ALL SELECT 'missing_channel', count(*) FILTER (WHERE order_channel IS NULL) FROM t
UNION ALL SELECT 'unknown_channel', count(*) FILTER (WHERE order_channel IS NOT NULL AND order_channel NOT IN
       ('android_app', 'ios_app', 'web_desktop', 'web_mobile', 'store')) FROM t
UNION ALL SELECT 'repeated_id', CAST(coalesce(sum(k) FILTER (WHERE k > 1), 0) AS BIGINT) FROM ids
UNION ALL SELECT 'exact_copy', (SELECT count(*) FROM t) - (SELECT k FROM d)"""

PARSE_DATES = """SELECT master_id, order_channel, last_order_channel,
       CAST(first_order_date AS DATE) AS first_order_date, CAST(last_order_date AS DATE) AS last_order_date,
       CAST(last_order_date_online AS DATE) AS last_order_date_online,
       CAST(last_order_date_offline AS DATE) AS last_order_date_offline,
       order_num_total_ever_online, order_num_total_ever_offline, customer_value_total_ever_offline,
       customer_value_total_ever_online, interested_in_categories_12, extracted_at
FROM shopper_profiles"""

PROFILE_INGEST = _with(TYPED, "SELECT * FROM typed")
PREPARE_CUSTOMERS = _with(PREPARED, "SELECT * FROM prepared")
ANALYSIS_DATE = _with(TYPED, "SELECT max(last_order_date) + 2 AS analysis_date FROM typed")
CHANNEL_SUMMARY = _with(PREPARED, """SELECT order_channel, count(*) AS n_customers,
       CAST(coalesce(sum(total_order_num), 0) AS DOUBLE) AS total_orders,
       CAST(coalesce(sum(CAST(total_customer_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_value
FROM prepared WHERE order_channel IS NOT NULL GROUP BY order_channel""")
TOP_BY_SPEND = _with(PREPARED, """SELECT master_id, total_customer_value FROM prepared
ORDER BY total_customer_value DESC NULLS LAST, master_id LIMIT 10""")
TOP_BY_ORDERS = _with(PREPARED, """SELECT master_id, total_order_num FROM prepared
ORDER BY total_order_num DESC NULLS LAST, master_id LIMIT 10""")
EXACT_QUANTILES = _with(TYPED, _union_rows(
    "SELECT '{c}' AS column_name, unnest([0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[]) AS p, "
    "unnest(quantile_cont({c}, [0.01, 0.25, 0.5, 0.75, 0.99])) AS value FROM typed",
    ["order_num_total_ever_online", "order_num_total_ever_offline",
     "customer_value_total_ever_online", "customer_value_total_ever_offline"]))

RFM_METRICS = _with(METRICS, "SELECT * FROM metrics")
ORDINAL_RANK = _with(METRICS, """SELECT master_id, frequency,
       row_number() OVER (ORDER BY frequency, master_id) AS frequency_rank FROM metrics""")
QUANTILE_BINS = _with(METRICS + """,
e AS (SELECT quantile_cont(monetary, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM metrics)""",
                      """SELECT master_id, monetary,
       CAST(1 + list_count(list_filter(q, lambda x: monetary > x)) AS INT) AS monetary_decile
FROM metrics, e""")
RFM_BIN_EDGES = _with(METRICS, """SELECT 'recency' AS metric, CAST(unnest([1, 2, 3, 4]) AS INT) AS j,
       unnest(quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8])) AS edge FROM metrics
UNION ALL SELECT 'frequency_rank', CAST(j AS INT), 1 + j * (n - 1) / 5.0
FROM (SELECT count(*) AS n FROM metrics), range(1, 5) r(j)
UNION ALL SELECT 'monetary', CAST(unnest([1, 2, 3, 4]) AS INT),
       unnest(quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8])) FROM metrics""")
RFM_SCORES = _with(SCORES, "SELECT * FROM coded")
RFM_SEGMENTS = _with(SCORES, "SELECT master_id, RF_SCORE, segment FROM segmented")
RFM_SEGMENTS_BY_RULES = _with(SCORES, """SELECT master_id, RF_SCORE,
       (SELECT arg_min(r.segment, r.rule_order) FROM segment_rules r
        WHERE regexp_full_match(c.RF_SCORE, r.rf_pattern)) AS segment
FROM coded c""")
RFM_SCORE_GRID = _with(SCORES + """,
grid AS (SELECT CAST(rs AS INT) AS recency_score, CAST(fs AS INT) AS frequency_score,
                CAST(rs AS VARCHAR) || CAST(fs AS VARCHAR) AS RF_SCORE
         FROM range(1, 6) a(rs), range(1, 6) b(fs))""", """SELECT g.recency_score, g.frequency_score,
       """ + SEGMENT_CASE.replace("RF_SCORE", "g.RF_SCORE") + """ AS segment,
       count(DISTINCT s.master_id) AS n_customers
FROM grid g LEFT JOIN coded s ON s.recency_score = g.recency_score AND s.frequency_score = g.frequency_score
GROUP BY ALL""")
RFM_SEGMENT_SUMMARY = _with(SCORES, """SELECT segment,
       avg(recency) AS recency_mean, count(recency) AS recency_count,
       avg(frequency) AS frequency_mean, count(frequency) AS frequency_count,
       avg(monetary) AS monetary_mean, count(monetary) AS monetary_count
FROM segmented GROUP BY segment""")
RFM_TABLE = _with(SCORES, "SELECT * FROM rfm_table")
AUDIENCE_NEW_BRAND = _with(SCORES, """SELECT master_id FROM rfm_table
WHERE segment IN ('champions', 'loyal_customers') AND monetary > 250
  AND coalesce(contains(interested_in_categories_12, 'KADIN'), false)""")
AUDIENCE_DISCOUNT = _with(SCORES, """SELECT master_id FROM rfm_table
WHERE segment IN ('cant_loose', 'hibernating', 'new_customers')
  AND coalesce(regexp_matches(interested_in_categories_12, 'ERKEK|COCUK'), false)""")
_CAMPAIGN_ROWS = """campaign_rows AS (
  SELECT c.campaign_id, c.campaign_name, t.master_id
  FROM campaign_rules c JOIN rfm_table t ON list_contains(c.segments, t.segment)
  WHERE (c.min_monetary IS NULL OR t.monetary > c.min_monetary)
    AND (c.interest_pattern IS NULL
         OR coalesce(regexp_matches(t.interested_in_categories_12, c.interest_pattern), false)))"""
CAMPAIGN_AUDIENCES = _with(SCORES + ",\n" + _CAMPAIGN_ROWS, "SELECT * FROM campaign_rows")
AUDIENCE_SIZES = _with(SCORES + ",\n" + _CAMPAIGN_ROWS, """SELECT c.campaign_id, c.campaign_name,
       count(r.master_id) AS n_rows, count(DISTINCT r.master_id) AS n_customers
FROM campaign_rules c LEFT JOIN campaign_rows r ON r.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.campaign_name""")
RFM_CAMPAIGN_RUN = _with(SCORES, """SELECT 'new_brand' AS audience, master_id FROM rfm_table
WHERE segment IN ('champions', 'loyal_customers') AND monetary > 250
  AND coalesce(contains(interested_in_categories_12, 'KADIN'), false)
UNION ALL SELECT 'discount', master_id FROM rfm_table
WHERE segment IN ('cant_loose', 'hibernating', 'new_customers')
  AND coalesce(regexp_matches(interested_in_categories_12, 'ERKEK|COCUK'), false)""")
SEGMENT_CHANNEL_MIX = _with(SCORES, """SELECT s.segment, p.order_channel, count(*) AS n_rows,
       CAST(coalesce(sum(CAST(p.total_customer_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_value
FROM prepared p JOIN segmented s ON s.master_id = p.master_id GROUP BY ALL""")
SEGMENT_INTEREST_COUNTS = _with(SCORES, """SELECT segment, count(DISTINCT master_id) AS n_customers,
       count(DISTINCT master_id) FILTER (WHERE contains(interested_in_categories_12, 'KADIN')) AS n_kadin,
       count(DISTINCT master_id) FILTER (WHERE contains(interested_in_categories_12, 'ERKEK')) AS n_erkek,
       count(DISTINCT master_id) FILTER (WHERE contains(interested_in_categories_12, 'COCUK')) AS n_cocuk
FROM rfm_table GROUP BY segment""")

OUTLIER_FENCES = _with(_fences_cte(), "SELECT * FROM fences")
CAP_OUTLIERS = _with(CAPPED, "SELECT * FROM capped")
CAPPING_REPORT = _with(_fences_cte(), _union_rows(
    "SELECT '{c}' AS column_name, f.low_limit, f.up_limit, "
    "count(*) FILTER (WHERE t.{c} < f.low_limit) AS n_below, "
    "count(*) FILTER (WHERE t.{c} > f.up_limit) AS n_above, "
    "count(*) FILTER (WHERE t.{c} IS NULL) AS n_null "
    "FROM typed t, fences f WHERE f.column_name = '{c}' GROUP BY f.low_limit, f.up_limit",
    DOUBLE_COLUMNS))
LIFETIME_FEATURES = _with(FEATURE_ROWS, "SELECT * FROM features")
LIFETIME_ELIGIBILITY = _with(FEATURE_ROWS + """,
reasons AS (SELECT CASE WHEN frequency <= 1 THEN 'one_or_no_order'
                        WHEN monetary_cltv_avg IS NULL THEN 'no_average'
                        WHEN monetary_cltv_avg <= 0 THEN 'non_positive_average'
                        ELSE 'eligible' END AS reason FROM model_all),
names AS (SELECT unnest(['one_or_no_order', 'no_average', 'non_positive_average', 'eligible']) AS reason)""",
    """SELECT n.reason, count(r.reason) AS n_rows FROM names n LEFT JOIN reasons r ON r.reason = n.reason
GROUP BY n.reason""")
BGNBD_LOGLIK = _with(FEATURE_ROWS + """,
p AS (SELECT 6.9::DOUBLE AS r, 195.0::DOUBLE AS alpha, 0.27::DOUBLE AS a, 4.05::DOUBLE AS b),
terms AS (
  SELECT frequency, r, alpha, a, b,
         -(r + frequency) * ln(alpha + T_weekly) AS ta,
         ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency_cltv_weekly) AS tb
  FROM features, p),
ll AS (
  SELECT lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + frequency)
         - lgamma(b) - lgamma(a + b + frequency)
         + CASE WHEN frequency > 0 THEN greatest(ta, tb) + ln(exp(ta - greatest(ta, tb))
                + exp(tb - greatest(ta, tb))) ELSE ta END AS v
  FROM terms)""", "SELECT count(*) AS n, sum(v) AS ll_sum, sum(v) / count(*) AS ll_mean FROM ll")
GAMMA_GAMMA_LOGLIK = _with(FEATURE_ROWS + """,
p AS (SELECT 4.5::DOUBLE AS pp, 1.25::DOUBLE AS q, 4.4::DOUBLE AS v),
ll AS (
  SELECT lgamma(pp * frequency + q) - lgamma(pp * frequency) - lgamma(q) + q * ln(v)
         + (pp * frequency - 1) * ln(monetary_cltv_avg) + pp * frequency * ln(frequency)
         - (pp * frequency + q) * ln(frequency * monetary_cltv_avg + v) AS x
  FROM features, p)""", "SELECT count(*) AS n, sum(x) AS ll_sum, sum(x) / count(*) AS ll_mean FROM ll")
EXPECTED_ORDER_VALUE = _with(FEATURE_ROWS, f"""SELECT customer_id, frequency, monetary_cltv_avg,
       {DECLARED_EXPECTED_VALUE} AS exp_average_value FROM features""")
TOP_EXPECTED_VALUE = _with(FEATURE_ROWS, f"""SELECT customer_id, {DECLARED_EXPECTED_VALUE} AS exp_average_value
FROM features ORDER BY exp_average_value DESC NULLS LAST, customer_id LIMIT 10""")


RFM_SEGMENT_TRANSITIONS = f"""WITH earlier AS ({RFM_SEGMENTS}), later AS ({RFM_SEGMENTS.replace("shopper_profiles", "later_profiles")}),
moves AS (SELECT e.segment AS segment_before, l.segment AS segment_after, count(*) AS n_customers
  FROM earlier e FULL JOIN later l ON e.master_id = l.master_id GROUP BY ALL)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY segment_before) AS share FROM moves"""
COHORT_SURVIVAL = """WITH customers AS (
  SELECT date_trunc('month', min(CAST(first_order_date AS DATE))) AS cohort_month, max(CAST(last_order_date AS DATE)) AS last_order
  FROM shopper_profiles GROUP BY master_id),
months AS (SELECT cohort_month, unnest(range(0, date_diff('month', cohort_month, (SELECT max(last_order) FROM customers)) + 1)) AS months_later
  FROM (SELECT DISTINCT cohort_month FROM customers))
SELECT cohort_month, months_later, count(*) AS n_customers,
       count(*) FILTER (date_diff('month', cohort_month, last_order) >= months_later) AS n_active, n_active / n_customers AS share_active
FROM months JOIN customers USING (cohort_month) GROUP BY ALL"""
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["extracted_at", *ALL_COLUMNS[:-1]])
DELIVERED = f"""{TYPED}, {TYPED.replace("typed AS", "typed_later AS").replace("shopper_profiles", "later_profiles")},
delivered AS (SELECT * FROM typed UNION ALL SELECT * FROM typed_later),
cleaned AS (SELECT *, translate(trim(master_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS customer FROM delivered)"""
CUSTOMER_MASTER_MERGE = f"""WITH {DELIVERED},
placed AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY {_ORDER}) AS place,
                  min(extracted_at) OVER (PARTITION BY customer) AS first_extracted_at FROM cleaned)
SELECT customer AS master_id, {", ".join(ALL_COLUMNS[1:])}, first_extracted_at FROM placed WHERE place = 1"""
_STATE = ", ".join(ALL_COLUMNS[1:-1])
CUSTOMER_HISTORY = f"""WITH {DELIVERED},
seen AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY customer, extracted_at ORDER BY {_ORDER}) = 1),
changes AS (SELECT * FROM seen WINDOW each_customer AS (PARTITION BY customer ORDER BY extracted_at)
  QUALIFY row_number() OVER each_customer = 1 OR row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER each_customer)
SELECT customer AS master_id, {_STATE}, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer ORDER BY extracted_at) AS valid_to FROM changes"""
DRIFT_FEATURES = {"rfm_metrics": ["recency", "frequency", "round(monetary, 2)"],
                  "lifetime_features": ["recency_cltv_weekly", "T_weekly", "frequency", "monetary_cltv_avg"]}
_DRIFT_ROWS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{'monetary' if 'round' in f else f}' AS feature, CAST({f} AS DOUBLE) AS v, {side} AS side FROM {source}_{side}"
    for source, features in DRIFT_FEATURES.items() for f in features for side in (0, 1))
EXPORT_DRIFT = f"""WITH rfm_metrics_0 AS ({RFM_METRICS}), rfm_metrics_1 AS ({RFM_METRICS.replace("shopper_profiles", "later_profiles")}),
lifetime_features_0 AS ({LIFETIME_FEATURES}), lifetime_features_1 AS ({LIFETIME_FEATURES.replace("shopper_profiles", "later_profiles")}),
long AS ({_DRIFT_ROWS}),
sizes AS (SELECT source, feature, count(*) FILTER (side = 0) AS n_before, count(*) FILTER (side = 1) AS n_after,
                 avg(v) FILTER (side = 0) AS mean_before, avg(v) FILTER (side = 1) AS mean_after FROM long GROUP BY ALL),
shares AS (SELECT source, feature, count(*) FILTER (side = 0) OVER upto / n_before - count(*) FILTER (side = 1) OVER upto / n_after AS gap
  FROM long JOIN sizes USING (source, feature) WINDOW upto AS (PARTITION BY source, feature ORDER BY v))
SELECT source, feature, n_before, n_after, mean_before, mean_after, max(abs(gap)) AS shift FROM sizes JOIN shares USING (source, feature) GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with a reference statement."""
    names = ["table_shape", "column_profile", "null_counts", "describe_numeric", "preview",
             "repeated_ids", "snapshot_quality_report", "parse_dates", "profile_ingest",
             "prepare_customers", "analysis_date", "channel_summary", "top_by_spend",
             "top_by_orders", "exact_quantiles", "rfm_metrics", "ordinal_rank", "quantile_bins",
             "rfm_bin_edges", "rfm_scores", "rfm_segments", "rfm_segments_by_rules",
             "rfm_score_grid", "rfm_segment_summary", "rfm_table", "audience_new_brand",
             "audience_discount", "campaign_audiences", "audience_sizes", "rfm_campaign_run",
             "segment_channel_mix", "segment_interest_counts", "outlier_fences", "cap_outliers",
             "capping_report", "lifetime_features", "lifetime_eligibility", "bgnbd_loglik",
             "gamma_gamma_loglik", "expected_order_value", "top_expected_value",
             "rfm_segment_transitions", "cohort_survival", "customer_master_merge",
             "customer_history", "export_drift"]
    out = {}
    for name in names:
        sql = globals()[name.upper()]
        out[name] = sql if sql.endswith("\n") else sql + "\n"
    # The stream jobs end with the same tables as their batch counterparts.
    out["profile_ingest_stream"] = out["profile_ingest"]
    out["channel_summary_stream"] = out["channel_summary"]
    out["rfm_metrics_stream"] = out["rfm_metrics"]
    out["csv_round_trip"] = out["profile_ingest"]
    return out
