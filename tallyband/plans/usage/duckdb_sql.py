"""DuckDB SQL reference implementations of the usage queries, written for clarity rather than scale."""


def _unpivot_levels_sql(table: str, prefix: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, 'level_{n}' AS category_level, {prefix}level_{n} AS category_name FROM {table}"
        for n in range(1, 5)
    )


_TIMEBAND_EXPR = """CASE WHEN ld_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN ld_hour BETWEEN 12 AND 17 THEN 'Afternoon'
    WHEN ld_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END"""
_POSITIVE_MEASURES_FILTER = (
    "time_cnt > 0 AND duration_sec > 0 AND dw_byte > 0 AND ul_kbyte > 0"
)
_SUFFIXED_TOTALS_EXPR = "COLUMNS('^total_.*') AS '\\0_daily'"

DAILY_SUMS = """sum(count_trans)::BIGINT AS total_visit_count, sum(duration)::BIGINT AS total_visit_duration,
    sum(total_byte)::BIGINT AS total_volume_byte, sum(download_byte)::BIGINT AS total_download_byte,
    sum(upload_byte)::BIGINT AS total_upload_byte"""

# CTEs for the cleansed feeds and the two usage tables, shared by the queries below.
USAGE_CTES = f"""
WITH all_usage AS (
    SELECT *, CASE WHEN regexp_full_match(partition_date, '\\d{{4}}-\\d\\d-\\d\\d') AND partition_date >= '0001'
        THEN TRY_CAST(partition_date AS DATE) END AS usage_date
    FROM app_usage_daily
), counted_usage AS (
    FROM all_usage WHERE count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
), dated_usage AS (
    FROM counted_usage WHERE usage_date IS NOT NULL
), usage_levels AS (
    {_unpivot_levels_sql("counted_usage", "category_")}
), all_events AS (
    SELECT *, {_TIMEBAND_EXPR} AS timeband, coalesce({_POSITIVE_MEASURES_FILTER}, false) AS measured,
        CASE WHEN regexp_matches(starttime, '^\\d{{8}}') AND starttime >= '0001'
            THEN try_strptime(starttime[:8], '%Y%m%d')::DATE END AS usage_date,
        CASE WHEN regexp_full_match(starttime, '\\d{{14}}') AND starttime >= '0001'
            THEN try_strptime(starttime, '%Y%m%d%H%M%S') END AS started
    FROM usage_events
), counted_events AS (
    SELECT *, dw_byte + ul_kbyte AS volume FROM all_events WHERE measured
), categorised AS (
    FROM counted_events JOIN app_categories ON application = application_id WHERE usage_date IS NOT NULL
), daily AS (
    SELECT mobile_no, subscription_identifier, category_level, category_name, NULL::VARCHAR AS priority,
        partition_date AS event_partition_date, {DAILY_SUMS}
    FROM usage_levels WHERE usage_date IS NOT NULL GROUP BY ALL
), bands AS (
    SELECT msisdn AS mobile_no, category_level, category_name, min(priority) AS priority,
        sum(time_cnt)::BIGINT AS total_visit_count, sum(duration_sec)::BIGINT AS total_visit_duration,
        sum(volume)::BIGINT AS total_volume_byte, sum(dw_byte)::BIGINT AS total_download_byte,
        sum(ul_kbyte)::BIGINT AS total_upload_byte, timeband, usage_date::VARCHAR AS event_partition_date
    FROM ({_unpivot_levels_sql("categorised", "")}) GROUP BY ALL
), suffixed AS (
    SELECT mobile_no, subscription_identifier, category_level, category_name, event_partition_date, {_SUFFIXED_TOTALS_EXPR}
    FROM daily
), beside AS (
    SELECT subscription_identifier, * EXCLUDE (subscription_identifier, timeband, event_partition_date),
        timeband, event_partition_date
    FROM bands JOIN (SELECT * EXCLUDE category_level FROM suffixed)
        USING (mobile_no, category_name, event_partition_date)
)
"""

APP_CATEGORY_DAILY = (
    USAGE_CTES + "SELECT * FROM daily WHERE event_partition_date = '2025-10-01'"
)
APP_CATEGORY_TIMEBAND = (
    USAGE_CTES + "SELECT * FROM beside WHERE event_partition_date = '2025-10-01'"
)

USAGE_BACKFILL_WITH_RESTART = f"""{USAGE_CTES}
SELECT day AS event_partition_date,
    (SELECT count(*) FROM daily WHERE daily.event_partition_date = day) AS daily_rows,
    (SELECT coalesce(sum(total_volume_byte), 0)::BIGINT FROM daily WHERE daily.event_partition_date = day)
        AS daily_volume_byte,
    (SELECT count(*) FROM beside WHERE beside.event_partition_date = day) AS timeband_rows,
    (SELECT coalesce(sum(total_volume_byte), 0)::BIGINT FROM beside WHERE beside.event_partition_date = day)
        AS timeband_volume_byte
FROM (SELECT DISTINCT partition_date AS day FROM all_usage WHERE usage_date IS NOT NULL)
"""

RERUN_LATE_USAGE_DAYS = f"""{USAGE_CTES}
SELECT *, event_partition_date IN (SELECT partition_date FROM dated_usage WHERE loaded_at >= '2025-10-10') AS rewritten
FROM daily
"""

LAND_USAGE_EVENTS = f"""{USAGE_CTES}
SELECT msisdn AS mobile_no, starttime, application, time_cnt, duration_sec, dw_byte, ul_kbyte AS ul_byte, timeband,
    usage_date::VARCHAR AS event_partition_date
FROM counted_events WHERE usage_date IS NOT NULL
"""

APP_CATEGORY_MONTHLY_MERGE = f"""{USAGE_CTES}
SELECT partition_date[:7] AS usage_month, subscription_identifier, category_level, category_name, {DAILY_SUMS},
    count(DISTINCT usage_date)::INTEGER AS active_days
FROM usage_levels WHERE usage_date IS NOT NULL GROUP BY ALL
"""

CATEGORY_MASTER_UPSERT = """
SELECT * FROM app_categories WHERE application_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY application_id
    ORDER BY updated_at DESC NULLS LAST, level_1 DESC NULLS LAST, level_2 DESC NULLS LAST, level_3 DESC NULLS LAST,
        level_4 DESC NULLS LAST, priority DESC NULLS LAST, application_name DESC NULLS LAST)
"""

TIMEBAND_SHARE_OF_DAY = f"""{USAGE_CTES}
SELECT event_partition_date::DATE AS usage_date, mobile_no, subscription_identifier, category_level, category_name,
    timeband, bands.total_visit_count / daily.total_visit_count AS visit_share,
    bands.total_visit_duration / daily.total_visit_duration AS duration_share,
    bands.total_download_byte / daily.total_download_byte AS download_share
FROM bands JOIN daily USING (event_partition_date, mobile_no, category_level, category_name)
"""

USAGE_DROP_AUDIT = f"""{USAGE_CTES}
SELECT usage_date AS event_date, outcome, count(*) AS event_count,
    coalesce(sum(dw_byte) FILTER (dw_byte > 0), 0)::BIGINT AS download_byte
FROM (
    SELECT *, CASE
        WHEN usage_date IS NULL THEN 'bad_day'
        WHEN NOT measured THEN 'bad_measure'
        WHEN NOT EXISTS (FROM app_categories WHERE application_id = e.application) THEN 'unknown_app'
        WHEN NOT EXISTS (
            FROM usage_levels u JOIN ({_unpivot_levels_sql("app_categories", "")}) USING (category_name)
            WHERE application_id = e.application AND u.mobile_no = e.msisdn AND u.usage_date = e.usage_date
        ) THEN 'no_daily_row'
        ELSE 'used' END AS outcome
    FROM all_events e
) GROUP BY ALL
"""

UNKNOWN_APPLICATIONS = f"""{USAGE_CTES}
SELECT application, count(*) AS event_count, count(DISTINCT msisdn) AS numbers, sum(volume)::BIGINT AS volume_byte,
    min(loaded_at) AS first_loaded_at
FROM counted_events WHERE NOT EXISTS (FROM app_categories WHERE application_id = application) GROUP BY ALL
"""

AMBIGUOUS_CATEGORY_NAMES = f"""{USAGE_CTES}, named AS (
    SELECT category_name, count(DISTINCT category_level)::INTEGER AS levels, count(DISTINCT
        [category_level_1, category_level_2, category_level_3][:category_level[-1]::INTEGER - 1]) AS places
    FROM usage_levels GROUP BY ALL HAVING places > 1
)
SELECT category_name, places, levels, count(*) AS usage_rows, sum(total_byte)::BIGINT AS volume_byte
FROM named JOIN counted_usage
    ON category_name IN (category_level_1, category_level_2, category_level_3, category_level_4)
GROUP BY ALL
"""

TIMEBAND_DAILY_RECONCILIATION = f"""{USAGE_CTES}
SELECT *, CASE WHEN daily_visits IS NULL THEN 'events_only' WHEN event_visits IS NULL THEN 'daily_only'
    WHEN [event_visits, event_duration, event_download] = [daily_visits, daily_duration, daily_download] THEN 'equal'
    ELSE 'different' END AS status
FROM (
    SELECT msisdn AS mobile_no, usage_date, sum(time_cnt)::BIGINT AS event_visits,
        sum(duration_sec)::BIGINT AS event_duration, sum(dw_byte)::BIGINT AS event_download
    FROM counted_events WHERE msisdn IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT mobile_no, usage_date, sum(count_trans)::BIGINT AS daily_visits, sum(duration)::BIGINT AS daily_duration,
        sum(download_byte)::BIGINT AS daily_download
    FROM dated_usage WHERE mobile_no IS NOT NULL GROUP BY ALL
) USING (mobile_no, usage_date)
"""

SCAN_PARQUET = "SELECT * FROM usage_events"
SCAN_DAY_PARTITION = "SELECT * FROM app_usage_daily WHERE partition_date = '2025-10-01'"
FILTER_DAY_PREFIX = "SELECT * FROM usage_events WHERE starttime[:8] = '20251001'"
FILTER_POSITIVE = f"SELECT * FROM usage_events WHERE {_POSITIVE_MEASURES_FILTER}"
RENAME_COLUMNS = (
    "SELECT * RENAME (msisdn AS mobile_no, ul_kbyte AS ul_byte) FROM usage_events"
)
ASSIGN_TIMEBAND = f"SELECT *, {_TIMEBAND_EXPR} AS timeband FROM usage_events"
CONFORM_DATE_COLUMN = "SELECT * EXCLUDE partition_date, partition_date AS event_partition_date FROM app_usage_daily"
SET_NULL_COLUMN = "SELECT *, NULL::VARCHAR AS priority FROM app_usage_daily"

COMPACT_TO_ISO_DATE = """
SELECT starttime, starttime[:4] || '-' || starttime[5:6] || '-' || starttime[7:8] AS event_partition_date
FROM usage_events
"""

UNPIVOT_LEVELS = f"""
SELECT * EXCLUDE (category_level_1, category_level_2, category_level_3, category_level_4)
FROM ({_unpivot_levels_sql("app_usage_daily", "category_")})
"""

UNION_BY_NAME = """
SELECT 'daily' AS feed, mobile_no, duration, loaded_at FROM app_usage_daily
UNION ALL SELECT 'events', msisdn, duration_sec, loaded_at FROM usage_events
"""

JOIN_CATEGORIES = """
SELECT application, usage_events.* EXCLUDE application, level_1, level_2, level_3, level_4, priority
FROM usage_events JOIN app_categories ON application = application_id
"""

PICK_NON_NULL = f"SELECT msisdn, level_1, min(priority) AS priority FROM ({JOIN_CATEGORIES}) GROUP BY ALL"
SUM_DAILY_USAGE = USAGE_CTES + "SELECT * FROM daily"
SUM_TIMEBAND_USAGE = USAGE_CTES + "SELECT * FROM bands"
PROJECT_COLUMNS = USAGE_CTES + "SELECT * FROM suffixed"
JOIN_DAILY_TOTALS = USAGE_CTES + "SELECT * FROM beside"
WRITE_CAPPED = SUM_DAILY_USAGE

WRITE_PARTITIONED = f"""{USAGE_CTES}
SELECT * EXCLUDE (partition_date, usage_date), partition_date AS event_partition_date FROM dated_usage
"""
