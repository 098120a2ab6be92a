"""DuckDB reference SQL for the audience queries with exact, deterministic results. Not designed to scale."""

from tallyband.plans.usage.duckdb_sql import DAILY_SUMS, USAGE_CTES

FILTER_SEGMENT = """
SELECT * FROM people WHERE sex = 'female' AND (age < 25 OR height BETWEEN 151 AND 169 AND weight BETWEEN 40 AND 50)
"""

SEGMENT_CATEGORY_USAGE = f"""{USAGE_CTES}, flagged AS (
    SELECT *, EXISTS (FROM ({FILTER_SEGMENT}) p WHERE p.mobile_no = u.mobile_no) AS in_segment FROM counted_usage u
)
SELECT *, total_visit_duration / sum(total_visit_duration) OVER (PARTITION BY in_segment) AS duration_share
FROM (
    SELECT in_segment, category_level_1 AS category_name, count(DISTINCT mobile_no) AS numbers,
        sum(duration)::BIGINT AS total_visit_duration, sum(total_byte)::BIGINT AS total_volume_byte
    FROM flagged GROUP BY ALL
)
"""

SUBSCRIBER_TIMEBAND_PROFILE = f"""{USAGE_CTES}, numbers AS (
    SELECT msisdn AS mobile_no,
        sum(if(timeband = 'Morning', duration_sec, 0))::BIGINT AS morning_sec,
        sum(if(timeband = 'Afternoon', duration_sec, 0))::BIGINT AS afternoon_sec,
        sum(if(timeband = 'Evening', duration_sec, 0))::BIGINT AS evening_sec,
        sum(if(timeband = 'Night', duration_sec, 0))::BIGINT AS night_sec
    FROM counted_events WHERE msisdn IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE sums,
    ['Morning', 'Afternoon', 'Evening', 'Night'][list_position(sums, list_max(sums))] AS main_timeband,
    list_max(sums) / list_sum(sums) AS main_share
FROM (SELECT *, [morning_sec, afternoon_sec, evening_sec, night_sec] AS sums FROM numbers)
"""

SUBSCRIBER_TOP_CATEGORIES = f"""{USAGE_CTES}
SELECT subscription_identifier, category_level,
    (row_number() OVER (own ORDER BY total_visit_duration DESC, category_name))::INTEGER AS category_rank,
    category_name, total_visit_duration, total_visit_duration / sum(total_visit_duration) OVER own AS duration_share
FROM (
    SELECT subscription_identifier, category_level, category_name, sum(duration)::BIGINT AS total_visit_duration
    FROM usage_levels WHERE subscription_identifier IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
)
WINDOW own AS (PARTITION BY subscription_identifier, category_level)
QUALIFY category_rank <= 3
"""

ROLLING_USAGE_FEATURES = f"""{USAGE_CTES}, sums AS (
    SELECT subscription_identifier, category_level_1 AS category_name, usage_date,
        sum(total_byte)::BIGINT AS volume_byte
    FROM dated_usage GROUP BY ALL
), pairs AS (
    SELECT today.*, earlier.volume_byte AS volume, today.usage_date - earlier.usage_date AS age
    FROM sums today JOIN sums earlier USING (subscription_identifier)
    WHERE today.category_name IS NOT DISTINCT FROM earlier.category_name AND age >= 0
)
SELECT subscription_identifier, category_name, usage_date, volume_byte,
    (sum(volume) FILTER (age < 7))::BIGINT AS volume_7d,
    coalesce(sum(volume) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS volume_prior_7d,
    (count(*) FILTER (age < 7))::INTEGER AS active_days_7d, (min(age) FILTER (age > 0))::INTEGER AS days_since_previous
FROM pairs GROUP BY ALL
"""

USAGE_SPIKES = f"""{USAGE_CTES}, sums AS (
    SELECT mobile_no, usage_date, sum(total_byte)::BIGINT AS volume_byte FROM dated_usage GROUP BY ALL
)
SELECT * FROM (
    SELECT today.*, count(*)::INTEGER AS history_days, median(earlier.volume_byte::DOUBLE) AS median_byte
    FROM sums today JOIN sums earlier USING (mobile_no)
    WHERE today.usage_date - earlier.usage_date BETWEEN 1 AND 14 GROUP BY ALL
) WHERE history_days >= 5 AND volume_byte > 10 * median_byte
"""

USAGE_SESSIONS = f"""{USAGE_CTES}, timed AS (
    SELECT *, epoch(started)::BIGINT AS begins, begins + duration_sec AS ends
    FROM counted_events WHERE msisdn IS NOT NULL AND started IS NOT NULL
), paused AS (
    SELECT *, begins - max(ends) OVER (
        PARTITION BY msisdn ORDER BY begins RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
    FROM timed
), numbered AS (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY msisdn ORDER BY begins) AS session_no FROM paused
)
SELECT msisdn AS mobile_no, min(started) AS session_start, max(ends) - min(begins) AS span_sec, count(*) AS event_count,
    count(DISTINCT application) AS applications, sum(volume)::BIGINT AS volume_byte
FROM numbered GROUP BY msisdn, session_no
"""


def _tree_nodes_sql(depth: int) -> str:
    level_columns = ", ".join(
        f"{f'category_level_{n}' if n <= depth else 'NULL::VARCHAR'} AS level_{n}"
        for n in range(1, 5)
    )
    measures = f"{DAILY_SUMS}, count(DISTINCT mobile_no) AS numbers"
    return f"SELECT usage_date, {depth} AS tree_depth, {level_columns}, {measures} FROM dated_usage GROUP BY ALL"


CATEGORY_HIERARCHY_ROLLUP = USAGE_CTES + " UNION ALL ".join(
    map(_tree_nodes_sql, range(5))
)

CATEGORY_WEEKLY_RETENTION = f"""{USAGE_CTES}, visits AS (
    SELECT category_level_1 AS category_name, subscription_identifier, date_trunc('week', usage_date)::DATE AS monday,
        min(monday) OVER (PARTITION BY category_level_1, subscription_identifier) AS cohort_week
    FROM dated_usage WHERE subscription_identifier IS NOT NULL AND category_level_1 IS NOT NULL
), cells AS (
    SELECT category_name, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset,
        count(DISTINCT subscription_identifier) AS active
    FROM visits GROUP BY ALL
)
SELECT cells.*, opening.active AS cohort_size, cells.active / opening.active AS retention
FROM cells JOIN cells opening USING (category_name, cohort_week) WHERE opening.week_offset = 0
"""

CATEGORY_AFFINITY = f"""{USAGE_CTES}, members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS audience
    FROM (SELECT DISTINCT mobile_no, category_level_3 AS category FROM counted_usage)
    WHERE mobile_no IS NOT NULL AND category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_numbers,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT mobile_no) FROM members) / (a.audience * b.audience) AS lift
FROM members a JOIN members b USING (mobile_no) WHERE a.category < b.category
GROUP BY a.category, b.category, a.audience, b.audience
"""

SUBSCRIPTION_HISTORY = f"""{USAGE_CTES}, holders AS (
    SELECT mobile_no, usage_date, first(subscription_identifier ORDER BY volume DESC, subscription_identifier) AS holder
    FROM (
        SELECT mobile_no, usage_date, subscription_identifier, sum(total_byte) AS volume
        FROM dated_usage WHERE mobile_no <> '' AND subscription_identifier <> '' GROUP BY ALL
    ) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mobile_no ORDER BY usage_date)
        - row_number() OVER (PARTITION BY mobile_no, holder ORDER BY usage_date) AS run
    FROM holders
)
SELECT mobile_no, holder AS subscription_identifier, min(usage_date) AS valid_from,
    lead(min(usage_date)) OVER (PARTITION BY mobile_no ORDER BY min(usage_date)) AS valid_to,
    count(*)::INTEGER AS active_days
FROM runs GROUP BY mobile_no, holder, run
"""

SUBSCRIBER_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT mobile_no, subscription_identifier FROM app_usage_daily
    WHERE mobile_no <> '' AND subscription_identifier <> ''
), neighbours AS (
    SELECT DISTINCT a.mobile_no, b.mobile_no AS other FROM links a JOIN links b USING (subscription_identifier)
), reached AS (
    SELECT * FROM neighbours
    UNION
    SELECT reached.mobile_no, neighbours.other FROM reached JOIN neighbours ON reached.other = neighbours.mobile_no
), members AS (
    SELECT mobile_no, min(other) AS group_id FROM reached GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT mobile_no) AS numbers, count(DISTINCT subscription_identifier) AS subscriptions
    FROM members JOIN links USING (mobile_no) GROUP BY ALL
) USING (group_id)
"""
