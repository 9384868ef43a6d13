"""Batch DuckDB queries that give the expected final output of each streaming job, for tests."""

from podium.plans.duckdb_sql import (
    DELIVERIES_SQL,
    LOAD_AS_IS_SQL,
    UPSERT_CORRECTIONS_SQL,
    join_per_emotion,
)
from podium.reports.duckdb_sql import (
    AVERAGES_SQL,
    LEADERBOARDS_SQL,
    dominant_emotion_sql,
)

STREAM_LOAD_AS_IS_SQL = LOAD_AS_IS_SQL

STREAM_LEADERBOARDS_SQL = f"""
WITH {DELIVERIES_SQL}, spoken AS (FROM accepted WHERE variant = 'as_is')
{LEADERBOARDS_SQL}
"""

STREAM_MONTHLY_SHARES_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT party_name, date_trunc('month', speech_day)::DATE AS month_start, count(*) AS speech_count,
    {AVERAGES_SQL}
FROM accepted WHERE variant = 'proportional' GROUP BY ALL
"""

STREAM_CORRECTED_SUMMARY_SQL = f"""
SELECT party_name, date_trunc('month', speech_day)::DATE AS month_start, count(*) AS speech_count,
    {AVERAGES_SQL}
FROM ({UPSERT_CORRECTIONS_SQL}) GROUP BY ALL
"""

STREAM_ARRIVAL_MONITOR_SQL = f"""
WITH {DELIVERIES_SQL}, delays AS (
    SELECT received_at::DATE AS arrival_day, reject_reason,
        CASE WHEN reject_reason IS NULL THEN received_at::DATE - speech_day END AS delay
    FROM screened WHERE variant = 'as_is'
)
SELECT arrival_day, count(*) AS rows_read, count(*) - count(reject_reason) AS rows_accepted,
    count(reject_reason) AS rows_skipped, count(*) FILTER (delay > 7) AS late_rows,
    max(delay)::INT AS max_delay_days
FROM delays GROUP BY arrival_day
"""

STREAM_DROP_REDELIVERIES_SQL = f"""
WITH versions AS (
    SELECT speech_ref, date AS date_text, speaker_name, speaker_party_name AS party_name, text,
        {join_per_emotion("{e}")}
    FROM scored_speeches
)
SELECT DISTINCT * FROM versions WHERE speech_ref IS NOT NULL
UNION ALL FROM versions WHERE speech_ref IS NULL
"""

STREAM_PAIR_DICTIONARIES_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT speech_ref, s.row_id AS scored_row_id, c.row_id AS counted_row_id,
    {dominant_emotion_sql("s.filled_{e}")} AS scored_emotion, {dominant_emotion_sql("c.filled_{e}")} AS counted_emotion
FROM parsed s JOIN parsed c USING (speech_ref)
WHERE s.variant = 'as_is' AND c.variant = 'proportional'
    AND abs(epoch_us(s.received_at) - epoch_us(c.received_at)) <= 168 * 3600000000
"""

STREAM_SPEAKER_SPELLS_SQL = f"""
WITH {DELIVERIES_SQL}, gaps AS (
    SELECT *, speech_day - lag(speech_day)
        OVER (PARTITION BY speaker_name, party_name ORDER BY speech_day) AS pause
    FROM accepted WHERE variant = 'as_is'
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30)
        OVER (PARTITION BY speaker_name, party_name ORDER BY speech_day) AS spell
    FROM gaps
)
SELECT speaker_name, party_name, min(speech_day) AS first_day, max(speech_day) AS last_day,
    count(*) AS speech_count, {AVERAGES_SQL}
FROM numbered GROUP BY speaker_name, party_name, spell
"""
