"""Reference SQL (DuckDB dialect) for the batch jobs whose answer is exact.

Each constant states, in plain SQL over the landed tables (registered as
views named ``change_log``, ``metric_topic``, ``metric_thresholds``,
``threshold_polls`` and ``hosts``), what one job of :mod:`hostpulse.plans.batch`
returns.  The tests run both and compare.  The SQL is written for clarity,
not speed: windows over whole hosts, no slicing.
"""

# Records once per (topic, partition, offset), each value parsed as text.
_PARSED = """
records AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", "timestamp" AS record_ts, value
    FROM metric_topic
),
parsed AS (
    SELECT topic, "partition", "offset", record_ts, epoch_ms(record_ts) AS record_ms, value AS raw,
           CASE WHEN value IS NULL THEN false WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                ELSE false END AS is_obj,
           CASE WHEN is_obj THEN json_extract_string(value, '$.id') END AS id_t,
           CASE WHEN is_obj THEN json_extract_string(value, '$.name') END AS name_t,
           CASE WHEN is_obj THEN json_extract_string(value, '$.hostname') END AS host_t,
           CASE WHEN is_obj THEN json_extract_string(value, '$.value') END AS value_t,
           CASE WHEN is_obj THEN json_extract_string(value, '$.timestamp') END AS ts_t,
           CASE WHEN is_obj THEN json_extract_string(value, '$.timenew') END AS tn_t
    FROM records
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id_t, '-?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
           name_t AS name, host_t AS hostname,
           CASE WHEN regexp_full_match(value_t, '-?[0-9]+') THEN TRY_CAST(value_t AS BIGINT) END AS value,
           CASE WHEN regexp_full_match(ts_t, '-?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS "timestamp",
           CASE WHEN regexp_full_match(tn_t, '-?[0-9]+') THEN TRY_CAST(tn_t AS BIGINT) END AS timenew
    FROM parsed
),
checked AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'malformed'
                WHEN id_t IS NULL OR name_t IS NULL OR host_t IS NULL OR value_t IS NULL THEN 'missing'
                WHEN id IS NULL OR value IS NULL THEN 'not_integer' END AS reason
    FROM typed
),
samples AS (
    SELECT topic, "partition", "offset", record_ts, record_ms, id, name, hostname, value,
           "timestamp", timenew, coalesce(timenew, record_ms) AS t
    FROM checked WHERE reason IS NULL
)"""

_CPU_DELTAS = _PARSED + """,
deltas AS (
    SELECT *, coalesce(lag(value) OVER w, 1) AS last_value,
           value - coalesce(lag(value) OVER w, 1) AS diff_value
    FROM samples WHERE topic = 'cpu.usage'
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
)"""

PARSED_SAMPLES_SQL = "WITH" + _PARSED + """
SELECT topic, "partition", "offset", id, name, hostname, value, "timestamp", timenew FROM samples"""

PARSE_REJECTS_SQL = "WITH" + _PARSED + """
SELECT topic, "partition", "offset", raw AS value, reason FROM checked WHERE reason IS NOT NULL"""

REJECT_COUNTS_SQL = "WITH" + _PARSED + """,
totals AS (SELECT topic, count(*) AS total FROM records GROUP BY topic)
SELECT c.topic, c.reason, count(*) AS records, CAST(count(*) AS DOUBLE) / any_value(t.total) AS share
FROM checked c JOIN totals t USING (topic)
WHERE c.reason IS NOT NULL
GROUP BY c.topic, c.reason"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM metric_topic"""

UNION_SAMPLES_SQL = "WITH" + _PARSED + """
SELECT topic, "partition", "offset", id, name, hostname, value, "timestamp", timenew FROM samples
WHERE topic = 'mem.used'
UNION ALL
SELECT topic, "partition", "offset", id, name, hostname, value, "timestamp", timenew FROM samples
WHERE topic = 'cpu.usage'"""

VALUE_DELTA_SQL = "WITH" + _CPU_DELTAS + """
SELECT "partition", "offset", hostname, value, last_value, diff_value FROM deltas"""

CPU_SPIKES_SQL = "WITH" + _CPU_DELTAS + """
SELECT "partition", "offset", id, hostname, value, "timestamp", last_value, diff_value,
       CASE WHEN diff_value < 80 THEN 'amber' ELSE 'red' END AS color
FROM deltas WHERE diff_value > 70"""

SPIKE_SEVERITY_SQL = "WITH" + _CPU_DELTAS + """
SELECT "partition", "offset", diff_value,
       CASE WHEN diff_value <= 70 THEN NULL WHEN diff_value < 80 THEN 'amber' ELSE 'red' END AS severity
FROM deltas"""

HOST_SPIKE_SUMMARY_SQL = "WITH" + _CPU_DELTAS + """
SELECT hostname, count(*) AS samples,
       count(*) FILTER (WHERE diff_value > 70 AND diff_value < 80) AS amber,
       count(*) FILTER (WHERE diff_value >= 80) AS red,
       max(diff_value) AS max_diff
FROM deltas GROUP BY hostname"""

SPIKES_WITH_EXPIRY_SQL = "WITH" + _PARSED + """,
prev AS (
    SELECT *, lag(value) OVER w AS pv, lag(record_ms) OVER w AS pms
    FROM samples WHERE topic = 'cpu.usage'
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
),
deltas AS (
    SELECT *, CASE WHEN pv IS NULL OR record_ms - pms > 3600000 THEN 1 ELSE pv END AS last_value
    FROM prev
)
SELECT "partition", "offset", id, hostname, value, "timestamp", last_value, value - last_value AS diff_value,
       CASE WHEN value - last_value < 80 THEN 'amber' ELSE 'red' END AS color
FROM deltas WHERE value - last_value > 70"""

_ARCHIVE_CANDIDATES = _PARSED + """,
candidates AS (
    SELECT topic, "partition", "offset", record_ts, id_t, name_t, host_t, value_t, ts_t, id_t || ts_t AS rowkey
    FROM parsed
    WHERE topic = 'mem.used' AND is_obj AND id_t IS NOT NULL AND name_t IS NOT NULL
      AND host_t IS NOT NULL AND value_t IS NOT NULL AND ts_t IS NOT NULL
)"""

ARCHIVE_CELLS_SQL = "WITH" + _ARCHIVE_CANDIDATES + """
SELECT "partition", "offset", rowkey, 'f' AS family, 'name' AS qualifier, name_t AS cell FROM candidates
UNION ALL
SELECT "partition", "offset", rowkey, 'f', 'value', value_t FROM candidates
UNION ALL
SELECT "partition", "offset", rowkey, 'f', 'hostname', host_t FROM candidates"""

ARCHIVE_STORE_SQL = "WITH" + _ARCHIVE_CANDIDATES + """,
cells AS (
    SELECT record_ts, "partition", "offset", rowkey, 'name' AS qualifier, name_t AS cell FROM candidates
    UNION ALL SELECT record_ts, "partition", "offset", rowkey, 'value', value_t FROM candidates
    UNION ALL SELECT record_ts, "partition", "offset", rowkey, 'hostname', host_t FROM candidates
)
SELECT rowkey, 'f' AS family, qualifier, arg_max(cell, (record_ts, "partition", "offset")) AS cell
FROM cells GROUP BY rowkey, qualifier"""

ARCHIVED_MEMORY_SQL = "WITH" + _ARCHIVE_CANDIDATES + """
SELECT rowkey,
       arg_max(name_t, (record_ts, "partition", "offset")) AS name,
       arg_max(value_t, (record_ts, "partition", "offset")) AS value,
       arg_max(host_t, (record_ts, "partition", "offset")) AS hostname
FROM candidates GROUP BY rowkey"""

ARCHIVED_RECORDS_SQL = "WITH" + _ARCHIVE_CANDIDATES + """
SELECT rowkey, count(*) AS writes FROM candidates GROUP BY rowkey"""

ROWKEY_COLLISIONS_SQL = "WITH" + _ARCHIVE_CANDIDATES + """
SELECT rowkey, count(DISTINCT (id_t, ts_t)) AS pairs, count(*) AS records
FROM candidates GROUP BY rowkey HAVING count(DISTINCT (id_t, ts_t)) >= 2"""

_EVENTS = """
events AS (
    SELECT DISTINCT ON (seq) * FROM change_log
    WHERE source.db = 'monitor' AND source."table" = 'metric'
)"""

_ROUTED = _EVENTS + """,
routed AS (
    SELECT after.name AS topic, seq, after.id AS id, after.name AS name, after.hostname AS hostname,
           after.value AS value, after."timestamp" AS "timestamp"
    FROM events
    WHERE op <> 'r' AND after.name IN ('cpu.usage', 'mem.used')
)"""

CHANGE_ENVELOPE_SQL = "WITH" + _EVENTS + """
SELECT seq,
       CASE op WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ' END AS op,
       coalesce(before, {'id': NULL::BIGINT, 'name': NULL::VARCHAR, 'hostname': NULL::VARCHAR,
                         'value': NULL::BIGINT, 'timestamp': NULL::BIGINT}) AS before,
       coalesce(after, {'id': NULL::BIGINT, 'name': NULL::VARCHAR, 'hostname': NULL::VARCHAR,
                        'value': NULL::BIGINT, 'timestamp': NULL::BIGINT}) AS after
FROM events"""

AFTER_IMAGES_SQL = "WITH" + _EVENTS + """
SELECT seq, after.id AS id, after.name AS name, after.hostname AS hostname, after.value AS value,
       after."timestamp" AS "timestamp"
FROM events WHERE after.name IS NOT NULL"""

ROUTED_SAMPLES_SQL = "WITH" + _EVENTS + """
SELECT after.name AS topic, seq, after.id AS id, after.name AS name, after.hostname AS hostname,
       after.value AS value, after."timestamp" AS "timestamp"
FROM events WHERE after.name IN ('cpu.usage', 'mem.used')"""

UNROUTED_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT ON (seq) * FROM change_log),
reasons AS (
    SELECT CASE WHEN NOT coalesce(source.db = 'monitor' AND source."table" = 'metric', false) THEN 'other_source'
                WHEN op = 'r' THEN 'snapshot'
                WHEN op = 'd' THEN 'delete'
                WHEN after.name IS NULL THEN 'null_name'
                WHEN after.name NOT IN ('cpu.usage', 'mem.used') THEN 'unrouted_name' END AS reason,
           CASE WHEN op = 'd' THEN before.name ELSE after.name END AS name
    FROM events
)
SELECT reason, name, count(*) AS events FROM reasons WHERE reason IS NOT NULL GROUP BY reason, name"""

TABLE_MIRROR_SQL = """
WITH events AS (
    SELECT DISTINCT ON (seq) *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS row_id
    FROM change_log WHERE source.db = 'monitor' AND source."table" = 'metric'
),
last AS (
    SELECT row_id, arg_max(op, seq) AS op, arg_max(after, seq) AS after, max(seq) AS last_seq
    FROM events WHERE row_id IS NOT NULL GROUP BY row_id
)
SELECT row_id AS id, after.name AS name, after.hostname AS hostname, after.value AS value,
       after."timestamp" AS "timestamp", last_seq
FROM last WHERE op <> 'd'"""

ROW_VERSIONS_SQL = """
WITH events AS (
    SELECT DISTINCT ON (seq) *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS row_id
    FROM change_log WHERE source.db = 'monitor' AND source."table" = 'metric'
),
followed AS (
    SELECT *, lead(seq) OVER (PARTITION BY row_id ORDER BY seq) AS to_seq FROM events WHERE row_id IS NOT NULL
)
SELECT row_id AS id, seq AS from_seq, to_seq, source.ts_ms AS committed_ms, after.name AS name,
       after.hostname AS hostname, after.value AS value, after."timestamp" AS "timestamp"
FROM followed WHERE op <> 'd'"""

_ARCHIVE_FROM_CHANGES = _ROUTED + """,
archived AS (
    SELECT CAST(id AS VARCHAR) || CAST("timestamp" AS VARCHAR) AS rowkey,
           arg_max(name, seq) AS name, CAST(arg_max(value, seq) AS VARCHAR) AS value,
           arg_max(hostname, seq) AS hostname, arg_max(id, seq) AS id, max(seq) AS last_seq
    FROM routed
    WHERE topic = 'mem.used' AND id IS NOT NULL AND name IS NOT NULL AND hostname IS NOT NULL
      AND value IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1
)"""

ARCHIVE_FROM_CHANGES_SQL = "WITH" + _ARCHIVE_FROM_CHANGES + """
SELECT rowkey, name, value, hostname, last_seq FROM archived"""

DELETED_BUT_ARCHIVED_SQL = "WITH" + _ARCHIVE_FROM_CHANGES + """,
deletes AS (SELECT before.id AS id, seq FROM events WHERE op = 'd')
SELECT a.rowkey, a.id, a.last_seq, min(d.seq) AS delete_seq
FROM archived a JOIN deletes d ON d.id = a.id AND d.seq > a.last_seq
GROUP BY a.rowkey, a.id, a.last_seq"""

ARCHIVE_REPAIRS_SQL = f"""
WITH archived AS ({ARCHIVE_FROM_CHANGES_SQL}),
source AS (
    SELECT CAST(id AS VARCHAR) || CAST("timestamp" AS VARCHAR) AS rowkey, arg_max(name, last_seq) AS name,
           CAST(arg_max(value, last_seq) AS VARCHAR) AS value, arg_max(hostname, last_seq) AS hostname
    FROM ({TABLE_MIRROR_SQL})
    WHERE name = 'mem.used' AND hostname IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1
)
SELECT rowkey, CASE WHEN s.name IS NULL THEN 'delete' ELSE 'put' END AS action, s.name, s.value, s.hostname
FROM archived a FULL JOIN source s USING (rowkey)
WHERE a.name IS NULL OR s.name IS NULL OR a.value <> s.value OR a.hostname <> s.hostname"""

SPIKES_FROM_CHANGES_SQL = "WITH" + _ROUTED + """,
deltas AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY hostname ORDER BY seq), 1) AS last_value
    FROM routed WHERE topic = 'cpu.usage' AND hostname IS NOT NULL AND value IS NOT NULL
)
SELECT seq, id, hostname, value, "timestamp", last_value, value - last_value AS diff_value,
       CASE WHEN value - last_value < 80 THEN 'amber' ELSE 'red' END AS color
FROM deltas WHERE value - last_value > 70"""

_FIRST_ROW = """
first_row AS (
    SELECT * FROM metric_thresholds WHERE server_id = 2 AND metric_name = 'mem.used'
    ORDER BY update_time DESC NULLS LAST, creation_time DESC NULLS LAST,
             amber_threshold DESC NULLS LAST, red_threshold DESC NULLS LAST
    LIMIT 1
)"""


def _level(value: str = "value", amber: str = "amber_threshold", red: str = "red_threshold") -> str:
    return (f"CASE WHEN {amber} IS NULL OR {red} IS NULL THEN NULL "
            f"WHEN {value} > {red} THEN 'red' "
            f"WHEN {value} > {amber} AND {value} < {red} THEN 'amber' ELSE 'green' END")


LEVELS_FROM_CHANGES_SQL = "WITH" + _ROUTED + "," + _FIRST_ROW + f"""
SELECT r.seq, r.id, r.hostname, r.value, {_level('r.value', 'f.amber_threshold', 'f.red_threshold')} AS level,
       f.amber_threshold, f.red_threshold
FROM routed r LEFT JOIN first_row f ON true
WHERE r.topic = 'mem.used' AND r.id IS NOT NULL AND r.value IS NOT NULL"""

_MEM_MOVED = _PARSED + """,
mem AS (SELECT * FROM samples WHERE topic = 'mem.used'),
moved AS (
    SELECT *, max(t) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ms
    FROM mem
)"""

MONOTONIC_EVENT_TIME_SQL = "WITH" + _MEM_MOVED + """
SELECT "partition", "offset", t, event_ms, event_ms > t AS moved FROM moved"""

EVENT_TIME_WATERMARK_SQL = "WITH" + _PARSED + """
SELECT "partition", "offset", make_timestamp(t * 1000) AS event_time,
       max(t) OVER (ORDER BY record_ts, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 30000 AS watermark_ms
FROM samples WHERE topic = 'mem.used'"""

TUMBLING_WINDOW_SQL = "WITH" + _PARSED + """
SELECT "partition", "offset", t - (t % 30000 + 30000) % 30000 AS start_ms,
       t - (t % 30000 + 30000) % 30000 + 30000 AS end_ms
FROM samples WHERE topic = 'mem.used'"""

WINDOW_HIGH_LOW_SQL = "WITH" + _MEM_MOVED + """
SELECT 1 AS id, arg_max(hostname, (record_ts, "partition", "offset")) AS hostname,
       greatest(max(value), 0) AS high, min(value) AS low,
       event_ms - (event_ms % 30000 + 30000) % 30000 AS start_ms,
       event_ms - (event_ms % 30000 + 30000) % 30000 + 30000 AS end_ms
FROM moved GROUP BY start_ms, end_ms"""

WINDOW_HIGH_LOW_OWN_TIME_SQL = "WITH" + _PARSED + """
SELECT 1 AS id, arg_max(hostname, (record_ts, "partition", "offset")) AS hostname,
       greatest(max(value), 0) AS high, min(value) AS low,
       t - (t % 30000 + 30000) % 30000 AS start_ms, t - (t % 30000 + 30000) % 30000 + 30000 AS end_ms
FROM samples WHERE topic = 'mem.used' GROUP BY start_ms, end_ms"""

WINDOW_HIGH_LOW_BY_HOST_SQL = "WITH" + _PARSED + """
SELECT hostname, t - (t % 300000 + 300000) % 300000 AS start_ms,
       t - (t % 300000 + 300000) % 300000 + 300000 AS end_ms,
       greatest(max(value), 0) AS high, min(value) AS low, count(*) AS samples
FROM samples WHERE topic = 'mem.used' GROUP BY hostname, start_ms, end_ms"""

LATE_ROW_REPORT_SQL = "WITH" + _MEM_MOVED + """
SELECT "partition", count(*) AS samples, count(*) FILTER (WHERE event_ms > t) AS moved,
       coalesce(max(event_ms - t), 0) AS max_lag_ms, count(*) FILTER (WHERE timenew IS NULL) AS missing_timenew
FROM moved GROUP BY "partition\""""

THRESHOLD_SCAN_SQL = """
SELECT server_id, metric_name, amber_threshold, red_threshold, creation_time, update_time
FROM metric_thresholds WHERE server_id = 2 AND metric_name = 'mem.used'"""

THRESHOLD_FIRST_ROW_SQL = "WITH" + _FIRST_ROW + """
SELECT server_id, metric_name, amber_threshold, red_threshold, creation_time, update_time FROM first_row"""

_VERSIONS = """
polls AS (
    SELECT DISTINCT * FROM threshold_polls WHERE amber_threshold IS NOT NULL AND red_threshold IS NOT NULL
),
poll_flags AS (
    SELECT *, lag(polled_at) OVER w IS NULL
              OR (amber_threshold, red_threshold, creation_time, update_time) IS DISTINCT FROM
                 (lag(amber_threshold) OVER w, lag(red_threshold) OVER w,
                  lag(creation_time) OVER w, lag(update_time) OVER w) AS is_new
    FROM polls
    WINDOW w AS (PARTITION BY server_id, metric_name
                 ORDER BY polled_at, amber_threshold DESC, red_threshold DESC)
),
versions AS (
    SELECT server_id, metric_name, polled_at AS valid_from,
           lead(polled_at) OVER (PARTITION BY server_id, metric_name
                                 ORDER BY polled_at, amber_threshold DESC, red_threshold DESC) AS valid_to,
           amber_threshold, red_threshold, creation_time, update_time
    FROM poll_flags WHERE is_new
)"""

THRESHOLD_VERSIONS_SQL = "WITH" + _VERSIONS + """
SELECT * FROM versions"""

FIXED_LEVEL_SQL = "WITH" + _PARSED + """
SELECT "partition", "offset", value, CASE WHEN value > 7168 THEN 'red'
       WHEN value > 6144 AND value < 7168 THEN 'amber' ELSE 'green' END AS level
FROM samples WHERE topic = 'mem.used'"""

PINNED_LEVELS_SQL = "WITH" + _PARSED + "," + _FIRST_ROW + f"""
SELECT s."partition", s."offset", s.id, s.hostname, s.name AS metric_name, s.value,
       {_level('s.value', 'f.amber_threshold', 'f.red_threshold')} AS level,
       f.amber_threshold, f.red_threshold, f.creation_time, f.update_time
FROM samples s LEFT JOIN first_row f ON true
WHERE s.topic = 'mem.used'"""

ASOF_LEVELS_SQL = "WITH" + _PARSED + "," + _VERSIONS + f""",
pinned AS (SELECT * FROM versions WHERE server_id = 2 AND metric_name = 'mem.used')
SELECT s."partition", s."offset", s.id, s.hostname, s.name AS metric_name, s.value,
       {_level('s.value', 'v.amber_threshold', 'v.red_threshold')} AS level,
       v.amber_threshold, v.red_threshold, v.creation_time, v.update_time
FROM samples s LEFT JOIN pinned v
  ON s.t >= epoch_ms(v.valid_from) AND (v.valid_to IS NULL OR s.t < epoch_ms(v.valid_to))
WHERE s.topic = 'mem.used'"""

WINDOW_POLL_LEVELS_SQL = "WITH" + _PARSED + f""",
polls AS (
    SELECT DISTINCT * FROM threshold_polls
    WHERE server_id = 2 AND amber_threshold IS NOT NULL AND red_threshold IS NOT NULL
)
SELECT s."partition", s."offset", p.polled_at, s.id, s.hostname, s.name AS metric_name, s.value,
       {_level('s.value', 'p.amber_threshold', 'p.red_threshold')} AS level,
       p.amber_threshold, p.red_threshold, p.creation_time, p.update_time
FROM samples s JOIN polls p
  ON p.metric_name = s.name
 AND s.t - (s.t % 300000 + 300000) % 300000
   = epoch_ms(p.polled_at) - (epoch_ms(p.polled_at) % 300000 + 300000) % 300000
WHERE s.topic = 'mem.used'"""

_HOST_SERVERS = """
host_servers AS (
    SELECT hostname, min(server_id) AS server_id, arg_min(datacenter, server_id) AS datacenter
    FROM hosts GROUP BY hostname
)"""

_KEYED_LEVELS = _PARSED + "," + _HOST_SERVERS + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, metric_name
        ORDER BY update_time DESC NULLS LAST, creation_time DESC NULLS LAST,
                 amber_threshold DESC NULLS LAST, red_threshold DESC NULLS LAST) AS rn
    FROM metric_thresholds
),
keyed AS (
    SELECT s.*, h.server_id,
           {_level('s.value', 'r.amber_threshold', 'r.red_threshold')} AS level,
           r.amber_threshold, r.red_threshold, r.creation_time, r.update_time
    FROM samples s
    LEFT JOIN host_servers h ON h.hostname = s.hostname
    LEFT JOIN ranked r ON r.rn = 1 AND r.server_id = h.server_id AND r.metric_name = s.name
    WHERE s.topic = 'mem.used'
)"""

KEYED_LEVELS_SQL = "WITH" + _KEYED_LEVELS + """
SELECT "partition", "offset", server_id, id, hostname, value, level, amber_threshold, red_threshold,
       creation_time, update_time
FROM keyed"""

_HOST_HISTORY = _PARSED + "," + _HOST_SERVERS + "," + _VERSIONS + f""",
history AS (
    SELECT s.*, h.server_id, v.valid_from, v.amber_threshold, v.red_threshold,
           {_level('s.value', 'v.amber_threshold', 'v.red_threshold')} AS level
    FROM samples s
    LEFT JOIN host_servers h ON h.hostname = s.hostname
    LEFT JOIN versions v ON v.server_id = h.server_id AND v.metric_name = s.name
         AND s.t >= epoch_ms(v.valid_from) AND (v.valid_to IS NULL OR s.t < epoch_ms(v.valid_to))
    WHERE s.topic = 'mem.used'
)"""

HOST_LEVEL_HISTORY_SQL = "WITH" + _HOST_HISTORY + """
SELECT "partition", "offset", server_id, hostname, t, value, level, amber_threshold, red_threshold, valid_from
FROM history"""

HOST_STATUS_SQL = "WITH" + _HOST_HISTORY + """,
seen AS (SELECT hostname, max(record_ts) AS last_seen FROM samples GROUP BY hostname),
cpu AS (
    SELECT hostname, value, record_ts,
           value - coalesce(lag(value) OVER w, 1) AS diff_value, row_number() OVER w AS nth, count(*) OVER (PARTITION BY hostname) AS n
    FROM samples WHERE topic = 'cpu.usage'
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
),
last_cpu AS (
    SELECT hostname, max(value) FILTER (nth = n) AS cpu, max(record_ts) FILTER (diff_value > 70) AS last_spike
    FROM cpu GROUP BY hostname
),
last_memory AS (
    SELECT DISTINCT ON (hostname) hostname, value AS memory, level AS memory_level FROM history
    ORDER BY hostname, record_ts DESC, "partition" DESC, "offset" DESC
),
registry AS (
    SELECT DISTINCT ON (hostname) hostname, server_id, datacenter, retired_at FROM hosts ORDER BY hostname, server_id
)
SELECT hostname, server_id, datacenter, retired_at, last_seen, cpu, memory, memory_level, last_spike,
       last_seen IS NULL OR last_seen < (SELECT max(last_seen) FROM seen) - INTERVAL 1 HOUR AS silent
FROM seen FULL JOIN registry USING (hostname) LEFT JOIN last_cpu USING (hostname) LEFT JOIN last_memory USING (hostname)"""

THRESHOLD_IMPACT_SQL = "WITH" + _HOST_HISTORY + f""",
current AS (
    SELECT DISTINCT ON (server_id) * FROM metric_thresholds WHERE metric_name = 'mem.used'
    ORDER BY server_id, update_time DESC NULLS LAST, creation_time DESC NULLS LAST,
             amber_threshold DESC NULLS LAST, red_threshold DESC NULLS LAST
)
SELECT h.hostname, h.level AS level_then, {_level('h.value', 'c.amber_threshold', 'c.red_threshold')} AS level_now,
       count(*) AS samples
FROM history h LEFT JOIN current c USING (server_id)
GROUP BY 1, 2, 3"""

ALERT_EPISODES_SQL = "WITH" + _HOST_HISTORY + """,
flagged AS (
    SELECT *, coalesce(level IN ('amber', 'red'), false) AS alerting FROM history
),
opened AS (
    SELECT *, alerting AND NOT coalesce(lag(alerting) OVER w, false) AS opens FROM flagged
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
),
numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY hostname ORDER BY record_ts, "partition", "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM opened
)
SELECT hostname, arg_min("partition", (record_ts, "partition", "offset")) AS start_partition,
       arg_min("offset", (record_ts, "partition", "offset")) AS start_offset,
       arg_min(t, (record_ts, "partition", "offset")) AS first_t,
       arg_max(t, (record_ts, "partition", "offset")) AS last_t,
       count(*) AS samples,
       CASE WHEN bool_or(level = 'red') THEN 'red' ELSE 'amber' END AS worst
FROM numbered WHERE alerting GROUP BY hostname, episode"""

LEVEL_TRANSITIONS_SQL = "WITH" + _HOST_HISTORY + """,
ordered AS (
    SELECT *, lag(level) OVER w AS prev_level, row_number() OVER w AS rn FROM history
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
)
SELECT hostname, "partition", "offset", t, prev_level AS from_level, level AS to_level
FROM ordered WHERE rn > 1 AND level IS DISTINCT FROM prev_level"""

ARCHIVE_REJECTS_SQL = "WITH" + _PARSED + """
SELECT "partition", "offset", raw AS value,
       CASE WHEN NOT is_obj THEN 'malformed' ELSE 'missing' END AS reason
FROM parsed
WHERE topic = 'mem.used'
  AND (NOT is_obj OR id_t IS NULL OR name_t IS NULL OR host_t IS NULL OR value_t IS NULL OR ts_t IS NULL)"""

HOST_LEVEL_SUMMARY_SQL = "WITH" + _HOST_HISTORY + """
SELECT hostname, make_timestamp((t - (t % 3600000 + 3600000) % 3600000) * 1000) AS hour,
       count(*) FILTER (WHERE level = 'green') AS green, count(*) FILTER (WHERE level = 'amber') AS amber,
       count(*) FILTER (WHERE level = 'red') AS red, count(*) FILTER (WHERE level IS NULL) AS ungraded
FROM history GROUP BY hostname, hour"""

COVERAGE_GAPS_SQL = "WITH" + _HOST_HISTORY + """,
per_host AS (
    SELECT hostname, count(*) FILTER (WHERE level IS NULL) AS ungraded, count(*) AS samples,
           min(server_id) AS server_id
    FROM history GROUP BY hostname
)
SELECT hostname, ungraded, samples,
       CASE WHEN server_id IS NULL THEN 'unregistered'
            WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.server_id = p.server_id
                                                       AND v.metric_name = 'mem.used') THEN 'no_threshold'
            ELSE 'before_first_version' END AS reason
FROM per_host p WHERE ungraded > 0"""

UNREGISTERED_HOSTS_SQL = "WITH" + _PARSED + """,
seen AS (
    SELECT hostname, count(*) AS samples, min(record_ts) AS first_seen, max(record_ts) AS last_seen
    FROM samples GROUP BY hostname
)
SELECT s.hostname, s.samples, s.first_seen, s.last_seen,
       EXISTS (SELECT 1 FROM hosts h WHERE lower(trim(h.hostname)) = lower(trim(s.hostname))) AS near_match
FROM seen s WHERE NOT EXISTS (SELECT 1 FROM hosts h WHERE h.hostname = s.hostname)"""

SILENCE_GAPS_SQL = "WITH" + _PARSED + """,
prev AS (
    SELECT hostname, record_ts, record_ms,
           lag(record_ts) OVER (PARTITION BY hostname ORDER BY record_ts) AS prev_ts,
           lag(record_ms) OVER (PARTITION BY hostname ORDER BY record_ts) AS prev_ms
    FROM samples
)
SELECT hostname, prev_ts AS gap_start, record_ts AS gap_end, record_ms - prev_ms AS gap_ms
FROM prev WHERE record_ms - prev_ms > 3600000"""

SPIKES_BY_DATACENTER_DAY_SQL = "WITH" + _CPU_DELTAS + "," + _HOST_SERVERS + """
SELECT h.datacenter, make_timestamp((d.record_ms - (d.record_ms % 86400000 + 86400000) % 86400000) * 1000) AS day,
       count(DISTINCT d.hostname) AS hosts, count(*) AS spikes,
       count(*) FILTER (WHERE d.diff_value < 80) AS amber, count(*) FILTER (WHERE d.diff_value >= 80) AS red,
       max(d.diff_value) AS max_diff
FROM deltas d LEFT JOIN host_servers h ON h.hostname = d.hostname
WHERE d.diff_value > 70
GROUP BY h.datacenter, day"""

DATACENTER_ROLLUP_SQL = "WITH" + _KEYED_LEVELS + """,
spikes AS (
    SELECT *, value - coalesce(lag(value) OVER w, 1) AS diff_value FROM samples WHERE topic = 'cpu.usage'
    WINDOW w AS (PARTITION BY hostname ORDER BY record_ts, "partition", "offset")
),
placed AS (
    SELECT s.topic, s."partition", s."offset", s.hostname, h.datacenter,
           make_timestamp((s.record_ms - (s.record_ms % 3600000 + 3600000) % 3600000) * 1000) AS hour
    FROM samples s LEFT JOIN host_servers h ON h.hostname = s.hostname
),
spike_keys AS (SELECT 'cpu.usage' AS topic, "partition", "offset" FROM spikes WHERE diff_value > 70),
red_keys AS (SELECT 'mem.used' AS topic, "partition", "offset" FROM keyed WHERE level = 'red')
SELECT p.datacenter, p.hour, count(DISTINCT p.hostname) AS hosts, count(*) AS samples,
       count(sk.topic) AS spikes, count(rk.topic) AS red
FROM placed p
LEFT JOIN spike_keys sk ON sk.topic = p.topic AND sk."partition" = p."partition" AND sk."offset" = p."offset"
LEFT JOIN red_keys rk ON rk.topic = p.topic AND rk."partition" = p."partition" AND rk."offset" = p."offset"
GROUP BY p.datacenter, p.hour"""

DATACENTER_MEMORY_SQL = "WITH" + _PARSED + "," + _HOST_SERVERS + """,
mem AS (SELECT * FROM samples WHERE topic = 'mem.used'),
points AS (
    SELECT unnest(generate_series((SELECT min(t) - (min(t) % 300000 + 300000) % 300000 FROM mem),
                                  (SELECT max(t) FROM mem), 300000)) AS p
),
seen AS (
    SELECT p, hostname, arg_max(value, (t, record_ts, "partition", "offset")) AS value
    FROM points JOIN mem ON t BETWEEN p - 3600000 AND p
    GROUP BY p, hostname
)
SELECT make_timestamp(p * 1000) AS point, datacenter, count(*) AS hosts, CAST(sum(value) AS DECIMAL(38, 0)) AS memory
FROM seen LEFT JOIN host_servers USING (hostname)
GROUP BY p, datacenter"""

MEMORY_FORECAST_SQL = "WITH" + _KEYED_LEVELS + """,
starts AS (SELECT hostname, min(t) AS start, max(t) AS finish FROM samples WHERE topic = 'mem.used' GROUP BY hostname),
lines AS (
    SELECT hostname, count(*) AS samples, regr_slope(value, t - start) * 3600000 AS rise_per_hour,
           regr_intercept(value, t - start) + regr_slope(value, t - start) * any_value(finish - start) AS expected
    FROM samples JOIN starts USING (hostname)
    WHERE topic = 'mem.used' AND finish > start
    GROUP BY hostname
)
SELECT l.hostname, samples, rise_per_hour, expected, red_threshold,
       CASE WHEN expected > red_threshold THEN 0
            WHEN rise_per_hour > 0 THEN (red_threshold - expected) / rise_per_hour END AS hours_to_red
FROM lines l
LEFT JOIN host_servers h ON h.hostname = l.hostname
LEFT JOIN ranked r ON r.rn = 1 AND r.server_id = h.server_id AND r.metric_name = 'mem.used'"""

# Which job each statement describes.
BY_JOB = {
    "parse_metrics": PARSED_SAMPLES_SQL,
    "parse_metrics_rejects": PARSE_REJECTS_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "dedupe_topic_records": DISTINCT_RECORDS_SQL,
    "union_metric_streams": UNION_SAMPLES_SQL,
    "value_delta": VALUE_DELTA_SQL,
    "spike_alerts": CPU_SPIKES_SQL,
    "spike_severity": SPIKE_SEVERITY_SQL,
    "host_spike_summary": HOST_SPIKE_SUMMARY_SQL,
    "spike_state_expiry": SPIKES_WITH_EXPIRY_SQL,
    "metric_cells": ARCHIVE_CELLS_SQL,
    "archive_rowkey_collisions": ROWKEY_COLLISIONS_SQL,
    "cdc_envelope": CHANGE_ENVELOPE_SQL,
    "cdc_after_image": AFTER_IMAGES_SQL,
    "route_by_name": ROUTED_SAMPLES_SQL,
    "unrouted_change_audit": UNROUTED_EVENTS_SQL,
    "metric_table_mirror": TABLE_MIRROR_SQL,
    "archive_from_changes": ARCHIVE_FROM_CHANGES_SQL,
    "deleted_rows_still_archived": DELETED_BUT_ARCHIVED_SQL,
    "spike_alerts_from_changes": SPIKES_FROM_CHANGES_SQL,
    "level_alerts_from_changes": LEVELS_FROM_CHANGES_SQL,
    "monotonic_event_time": MONOTONIC_EVENT_TIME_SQL,
    "event_time_watermark": EVENT_TIME_WATERMARK_SQL,
    "tumbling_window": TUMBLING_WINDOW_SQL,
    "window_high_low": WINDOW_HIGH_LOW_SQL,
    "window_high_low_own_time": WINDOW_HIGH_LOW_OWN_TIME_SQL,
    "window_high_low_by_host": WINDOW_HIGH_LOW_BY_HOST_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "threshold_scan": THRESHOLD_SCAN_SQL,
    "threshold_first_row": THRESHOLD_FIRST_ROW_SQL,
    "threshold_refresh": THRESHOLD_VERSIONS_SQL,
    "threshold_level": FIXED_LEVEL_SQL,
    "threshold_broadcast_join": PINNED_LEVELS_SQL,
    "threshold_asof_join": ASOF_LEVELS_SQL,
    "threshold_window_join": WINDOW_POLL_LEVELS_SQL,
    "threshold_keyed_join": KEYED_LEVELS_SQL,
    "level_by_host_history": HOST_LEVEL_HISTORY_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "host_status_board": HOST_STATUS_SQL,
    "threshold_change_impact": THRESHOLD_IMPACT_SQL,
    "datacenter_memory_timeline": DATACENTER_MEMORY_SQL,
    "host_level_summary": HOST_LEVEL_SUMMARY_SQL,
    "level_transitions": LEVEL_TRANSITIONS_SQL,
    "archive_rejects": ARCHIVE_REJECTS_SQL,
    "threshold_coverage_gaps": COVERAGE_GAPS_SQL,
    "unregistered_hosts": UNREGISTERED_HOSTS_SQL,
    "host_silence_gaps": SILENCE_GAPS_SQL,
    "datacenter_alert_rollup": DATACENTER_ROLLUP_SQL,
    "spikes_by_datacenter_day": SPIKES_BY_DATACENTER_DAY_SQL,
}

CHANGE_SCAN_SQL = "WITH" + _EVENTS + """
SELECT seq, op, before, after FROM events WHERE op <> 'r'"""

MEMORY_TOPIC_RECORDS_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
FROM metric_topic WHERE topic = 'mem.used'"""

MEMORY_TOPIC_TAIL_SQL = """
SELECT DISTINCT ON ("partition", "offset") '' AS label, "partition", "offset", value
FROM metric_topic WHERE topic = 'mem.used'"""

COLLECTED_SAMPLES_SQL = "WITH" + _ROUTED + """
SELECT topic, seq, id, name, hostname, value, "timestamp" FROM routed"""

TOPIC_RECORDS_READ_BACK_SQL = "WITH" + _EVENTS + """
SELECT after.name AS topic, CAST(NULL AS VARCHAR) AS key, after.id AS id, after.name AS name,
       after.hostname AS hostname, after.value AS value, after."timestamp" AS "timestamp"
FROM events WHERE after.name IN ('cpu.usage', 'mem.used')"""

CLOSED_WINDOW_HIGH_LOW_SQL = "WITH" + _MEM_MOVED + """,
closed AS (SELECT max(event_ms) - 30000 AS mark FROM moved)
SELECT 1 AS id, arg_max(hostname, (record_ts, "partition", "offset")) AS hostname,
       greatest(max(value), 0) AS high, min(value) AS low,
       event_ms - (event_ms % 30000 + 30000) % 30000 AS start_ms,
       event_ms - (event_ms % 30000 + 30000) % 30000 + 30000 AS end_ms
FROM moved GROUP BY start_ms, end_ms
HAVING end_ms <= (SELECT mark FROM closed)"""

POLLED_LEVELS_SQL = "WITH" + _PARSED + f""",
usable AS (
    SELECT DISTINCT * FROM threshold_polls
    WHERE server_id = 2 AND metric_name = 'mem.used'
      AND amber_threshold IS NOT NULL AND red_threshold IS NOT NULL
),
per_time AS (
    SELECT *, row_number() OVER (PARTITION BY polled_at ORDER BY amber_threshold DESC, red_threshold DESC,
                                 creation_time DESC NULLS FIRST, update_time DESC NULLS FIRST) AS rn
    FROM usable
),
versions AS (
    SELECT *, lead(polled_at) OVER (ORDER BY polled_at) AS valid_to FROM per_time WHERE rn = 1
)
SELECT s."partition", s."offset", s.id, s.hostname, s.name AS metric_name, s.value,
       {_level('s.value', 'v.amber_threshold', 'v.red_threshold')} AS level,
       v.amber_threshold, v.red_threshold,
       coalesce(v.creation_time, '-') AS creation_time, coalesce(v.update_time, '-') AS update_time
FROM samples s LEFT JOIN versions v
  ON s.t >= epoch_ms(v.polled_at) AND (v.valid_to IS NULL OR s.t < epoch_ms(v.valid_to))
WHERE s.topic = 'mem.used'"""

SPIKE_TABLE_ROWS_SQL = "WITH" + _CPU_DELTAS + """
SELECT CAST(id AS VARCHAR) AS id, hostname, CAST(value AS VARCHAR) AS value,
       CAST("timestamp" AS VARCHAR) AS "timestamp", CAST(last_value AS VARCHAR) AS lastvalue,
       CAST(diff_value AS VARCHAR) AS diffvalue,
       CASE WHEN diff_value < 80 THEN 'amber' ELSE 'red' END AS color
FROM deltas WHERE diff_value > 70"""

HIGH_LOW_TABLE_ROWS_SQL = "WITH" + _MEM_MOVED + """
SELECT CAST(1 AS INTEGER) AS id, arg_max(hostname, (record_ts, "partition", "offset")) AS hostname,
       greatest(max(value), 0) AS highuse, min(value) AS lowuse,
       CAST(event_ms - (event_ms % 30000 + 30000) % 30000 AS VARCHAR) AS starttime,
       CAST(event_ms - (event_ms % 30000 + 30000) % 30000 + 30000 AS VARCHAR) AS endtime
FROM moved GROUP BY event_ms - (event_ms % 30000 + 30000) % 30000"""

LEVEL_TABLE_ROWS_SQL = "WITH" + _PARSED + "," + _FIRST_ROW + f"""
SELECT s.id, s.hostname, s.name AS metricname,
       {_level('s.value', 'f.amber_threshold', 'f.red_threshold')} AS alertlev,
       coalesce(f.update_time, '-') AS timehrehupdatetime, coalesce(f.creation_time, '-') AS threhcreatetime,
       f.amber_threshold AS amberthreshold, f.red_threshold AS redthreshold, CAST(s.value AS VARCHAR) AS value
FROM samples s LEFT JOIN first_row f ON true
WHERE s.topic = 'mem.used'"""

HOST_FIGURES_SQL = "WITH" + _PARSED + """,
placed AS (
    SELECT *, 'hour' AS grain, t - (t % 3600000 + 3600000) % 3600000 AS start_ms FROM samples
    UNION ALL
    SELECT *, 'day' AS grain, t - (t % 86400000 + 86400000) % 86400000 AS start_ms FROM samples
)
SELECT grain, make_timestamp(start_ms * 1000) AS start, topic, hostname, count(*) AS samples, min(value) AS low,
       max(value) AS high, CAST(sum(value) AS DOUBLE) / count(*) AS average
FROM placed GROUP BY grain, start_ms, topic, hostname"""

ALERT_TABLES_SQL = f"""
SELECT 'alert_realtime' AS table_name, id, hostname, value, CAST(NULL AS VARCHAR) AS low,
       CAST(NULL AS VARCHAR) AS starttime, color AS grade
FROM ({SPIKE_TABLE_ROWS_SQL})
UNION ALL
SELECT 'alert_realtime_batch_highandlow', CAST(id AS VARCHAR), hostname, CAST(high AS VARCHAR),
       CAST(low AS VARCHAR), CAST(start_ms AS VARCHAR), NULL
FROM ({CLOSED_WINDOW_HIGH_LOW_SQL})
UNION ALL
SELECT 'alert_level_real_time', CAST(id AS VARCHAR), hostname, CAST(value AS VARCHAR), NULL, NULL, level
FROM ({POLLED_LEVELS_SQL})
UNION ALL
SELECT 'rejects', NULL, NULL, value, NULL, NULL, reason
FROM ({PARSE_REJECTS_SQL})"""

# Windows of the drop-late stream when everything lands in one micro-batch:
# no row is behind the watermark yet, so every window closed by the final
# watermark (largest t minus 30 s) is appended.
ONE_BATCH_DROP_LATE_WINDOWS_SQL = "WITH" + _PARSED + """,
mem AS (SELECT * FROM samples WHERE topic = 'mem.used')
SELECT 1 AS id, arg_max(hostname, (record_ts, "partition", "offset")) AS hostname,
       greatest(max(value), 0) AS high, min(value) AS low,
       t - (t % 30000 + 30000) % 30000 AS start_ms, t - (t % 30000 + 30000) % 30000 + 30000 AS end_ms
FROM mem GROUP BY start_ms, end_ms
HAVING end_ms <= (SELECT max(t) - 30000 FROM mem)"""

# Streaming jobs and sinks whose whole output is fixed by the tables.
BY_STREAM_JOB = {
    "cdc_change_scan": CHANGE_SCAN_SQL,
    "topic_scan": MEMORY_TOPIC_RECORDS_SQL,
    "topic_tail": MEMORY_TOPIC_TAIL_SQL,
    "archive_memory_samples": ARCHIVED_MEMORY_SQL,
    "metric_store_upsert": ARCHIVE_STORE_SQL,
    "spike_alerts_stream": CPU_SPIKES_SQL,
    "idempotent_write": CPU_SPIKES_SQL,
    "metric_table_mirror": TABLE_MIRROR_SQL,
    "alert_tables_job": ALERT_TABLES_SQL,
    "archive_repair_job": ARCHIVE_REPAIRS_SQL,
    "metric_history_job": ROW_VERSIONS_SQL,
    "metric_rollup_job": HOST_FIGURES_SQL,
    "threshold_window_join_stream": WINDOW_POLL_LEVELS_SQL,
}

# Streaming jobs whose output also carries a clock; the named column is left
# out when comparing.
BY_CLOCKED_JOB = {
    "collect_changes_to_topics": (COLLECTED_SAMPLES_SQL, "timenew"),
    "topic_sink": (TOPIC_RECORDS_READ_BACK_SQL, "timenew"),
    "spike_alert_job": (CPU_SPIKES_SQL, "etl_time"),
    "memory_high_low_job": (CLOSED_WINDOW_HIGH_LOW_SQL, "etl_time"),
    "memory_level_alert_job": (POLLED_LEVELS_SQL, "etl_time"),
    "spike_alert_sink": (SPIKE_TABLE_ROWS_SQL, "etl_time"),
    "high_low_sink": (HIGH_LOW_TABLE_ROWS_SQL, "etltime"),
    "level_alert_sink": (LEVEL_TABLE_ROWS_SQL, "etltime"),
}
