"""Independent DuckDB reference queries used to test the output of this package's jobs.

Implementation-defined surrogate ids are omitted.
"""

from podium.functions.scores import expand_per_emotion


def join_per_emotion(template: str, separator: str = ", ") -> str:
    """Expand the template for all five emotions and join the results into one SQL fragment."""
    return separator.join(expand_per_emotion(template))


# CTEs over both deliveries, from all input rows down to those that pass validation.
DELIVERIES_SQL = f"""
delivered AS (
    SELECT 'as_is' AS variant, * FROM scored_speeches
    UNION ALL SELECT 'proportional', * FROM counted_speeches
), parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d\\d-\\d\\d') AND date[:4] != '0000'
             THEN try_strptime(date[:10], '%Y-%m-%d')::DATE END AS speech_day,
        {join_per_emotion("CASE WHEN {e} IS NULL OR isnan({e}) THEN 0 ELSE {e} END AS filled_{e}")},
        {join_per_emotion("filled_{e}", " + ")} AS total,
        greatest({join_per_emotion("abs(filled_{e})")}) >= 2.0 ** 128 - 2.0 ** 103 AS overflows
    FROM delivered
), screened AS (
    SELECT *,
        CASE WHEN speaker_name IS NULL THEN 'missing_speaker'
             WHEN speaker_party_name IS NULL THEN 'missing_party'
             WHEN date IS NULL THEN 'missing_date'
             WHEN speech_day IS NULL THEN 'bad_date'
             WHEN variant = 'proportional' AND year(speech_day) NOT BETWEEN 2000 AND 2025
                 THEN 'date_out_of_calendar'
             WHEN overflows THEN 'bad_score' END AS reject_reason,
        CASE WHEN variant = 'as_is' THEN 1 ELSE nullif(total, 0) END AS divisor,
        {join_per_emotion("coalesce(filled_{e} / divisor, 0) AS stored_{e}")}
    FROM parsed
), accepted AS (
    SELECT variant, row_id, speech_ref, received_at, speech_day, speaker_name,
        speaker_party_name AS party_name, text, total, {join_per_emotion("filled_{e}")},
        {join_per_emotion("try_cast(stored_{e} AS FLOAT) AS {e}")}
    FROM screened WHERE reject_reason IS NULL
)"""

# CTE that joins every stored speech to its dimensions and scores.
SPEECHES_SQL = f"""
flat AS (
    SELECT speech.id AS speech_id, date_dim.date AS speech_day, year, month,
        politician.id AS politician_id, politician.name AS speaker_name,
        party.name AS party_name, text, {join_per_emotion("{e}")}
    FROM speech
    LEFT JOIN date_dim ON date_dim.id = speech.speech_date
    LEFT JOIN politician ON politician.id = speech.speaker
    LEFT JOIN party ON party.id = politician.party
    LEFT JOIN speech_score ON speech_score.id = speech.score_id
)"""

_SPEECH = f"speech_day, speaker_name, party_name, text, {join_per_emotion('{e}')}"
_DAY_PARTS = "day(date)::INT AS day, month(date)::INT AS month, year(date)::INT AS year"
_DAYS = (
    "SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date"
)
_LOADED = f"WITH {DELIVERIES_SQL} SELECT row_id AS speech_id, {_SPEECH} FROM accepted"

LOAD_AS_IS_SQL = f"{_LOADED} WHERE variant = 'as_is'"

LOAD_PROPORTIONAL_SQL = f"{_LOADED} WHERE variant = 'proportional'"

LOAD_BOTH_WITH_REPORT_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT variant, count(row_id) AS rows_read,
    count(row_id) - count(reject_reason) AS speeches_inserted,
    count(reject_reason) AS rows_skipped,
    count(DISTINCT speaker_party_name) AS parties,
    count(DISTINCT (speaker_name, speaker_party_name))
        FILTER (speaker_name IS NOT NULL AND speaker_party_name IS NOT NULL) AS politicians,
    coalesce(CASE WHEN variant = 'as_is' THEN max(speech_day) - min(speech_day) + 1 END, 9497)
        AS calendar_days,
    CASE WHEN variant = 'proportional' THEN count(*) FILTER (total = 0) END AS zero_sum_rows
FROM (VALUES ('as_is'), ('proportional')) variants(variant) LEFT JOIN screened USING (variant)
GROUP BY variant
"""

STRICT_LOAD_CHECK_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT variant, date AS date_text, count(*) AS row_count, min(row_id) AS first_row_id
FROM screened WHERE date IS NOT NULL AND speech_day IS NULL GROUP BY ALL
"""

REJECTED_ROWS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT variant, row_id, date AS date_text, speaker_name, speaker_party_name AS party_name,
    reject_reason
FROM screened WHERE reject_reason IS NOT NULL
"""

REFRESH_AFTER_STOP_SQL = f"""
WITH {DELIVERIES_SQL}, pairs AS (
    SELECT DISTINCT variant, speaker_name, speaker_party_name AS party_name FROM delivered
    WHERE variant = 'as_is' AND speaker_name IS NOT NULL AND speaker_party_name IS NOT NULL
)
SELECT speaker_name, party_name, count(row_id) AS speech_count, min(speech_day) AS first_day,
    max(speech_day) AS last_day, {join_per_emotion("avg({e}) AS average_{e}")}
FROM pairs LEFT JOIN accepted USING (variant, speaker_name, party_name) GROUP BY ALL
"""

PARTY_DIM_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT DISTINCT variant, speaker_party_name AS name FROM delivered WHERE name IS NOT NULL
"""

POLITICIAN_DIM_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT DISTINCT variant, speaker_name AS name, speaker_party_name AS party_name
FROM delivered WHERE name IS NOT NULL AND party_name IS NOT NULL
"""

CALENDAR_FROM_DATA_SQL = f"""
WITH {DELIVERIES_SQL}, bounds AS (
    SELECT coalesce(min(speech_day), DATE '2000-01-01') AS first_day,
        coalesce(max(speech_day), DATE '2025-12-31') AS last_day
    FROM screened WHERE variant = 'as_is'
)
SELECT row_number() OVER (ORDER BY date) AS id, date, {_DAY_PARTS} FROM ({_DAYS} FROM bounds)
"""

CALENDAR_FIXED_SQL = f"""
WITH {DELIVERIES_SQL}, bounds AS (
    SELECT DATE '2000-01-01' AS first_day, DATE '2025-12-31' AS last_day
), counts AS (
    SELECT speech_day, count(*) AS n FROM screened WHERE variant = 'proportional' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY date) AS id, date, {_DAY_PARTS},
    coalesce(n, 0) AS delivered_rows
FROM ({_DAYS} FROM bounds) LEFT JOIN counts ON speech_day = date
"""

MERGE_PARTIES_SQL = """
SELECT name, id AS stored_id FROM party
FULL JOIN (SELECT DISTINCT speaker_party_name AS name FROM scored_speeches) USING (name)
WHERE name IS NOT NULL
"""

_KNOWN_PAIRS = """
known AS (
    SELECT politician.name, party.name AS party_name, politician.id AS stored_id
    FROM politician LEFT JOIN party ON party.id = politician.party
)"""

MERGE_POLITICIANS_SQL = f"""
WITH {_KNOWN_PAIRS}
SELECT *, false AS is_new FROM known
UNION ALL
SELECT *, NULL, true FROM (
    SELECT speaker_name, speaker_party_name FROM scored_speeches
    WHERE speaker_name IS NOT NULL AND speaker_party_name IS NOT NULL
    EXCEPT SELECT name, party_name FROM known
)
"""

MERGE_CALENDAR_SQL = f"""
WITH {DELIVERIES_SQL}, bounds AS (
    SELECT min(date) AS first_day, max(date) AS last_day
    FROM (SELECT date FROM date_dim UNION SELECT speech_day FROM screened WHERE variant = 'as_is')
)
SELECT date, {_DAY_PARTS}, id AS stored_id
FROM ({_DAYS} FROM bounds) LEFT JOIN date_dim USING (date)
"""

APPEND_DELIVERY_SQL = f"""
WITH {DELIVERIES_SQL}, {SPEECHES_SQL}, {_KNOWN_PAIRS}
SELECT 'stored' AS origin, speech_id AS source_id, false AS new_speaker, {_SPEECH} FROM flat
UNION ALL
SELECT 'delivered', row_id,
    NOT EXISTS (FROM known WHERE name = speaker_name AND known.party_name = accepted.party_name),
    {_SPEECH}
FROM accepted WHERE variant = 'as_is'
"""

UPSERT_CORRECTIONS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT speech_ref, row_id, {_SPEECH} FROM accepted
WHERE variant = 'as_is' AND speech_ref IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY speech_ref ORDER BY received_at DESC NULLS LAST, row_id DESC) = 1
"""

PUBLISH_STAGED_SQL = f"""
WITH politicians AS (
    SELECT id, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY id) > 1 OR id IN (SELECT id FROM politician)
            THEN 'id_taken'
        WHEN name IS NULL THEN 'missing_value'
        WHEN party IS NOT NULL AND count(*) OVER (PARTITION BY name, party) > 1
            OR EXISTS (FROM politician p WHERE p.name = s.name AND p.party = s.party)
            THEN 'pair_taken'
        WHEN party IS NOT NULL AND party NOT IN (SELECT id FROM party) THEN 'no_parent'
        ELSE 'published' END AS outcome
    FROM (SELECT DISTINCT * FROM staged_politician) s
), scores AS (
    SELECT id, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY id) > 1 OR id IN (SELECT id FROM speech_score)
            THEN 'id_taken'
        WHEN {join_per_emotion("{e} IS NULL OR isnan({e})", " OR ")} THEN 'missing_value'
        ELSE 'published' END AS outcome
    FROM (SELECT DISTINCT * FROM staged_score)
), speaker_ids AS (
    SELECT id FROM politician UNION SELECT id FROM politicians WHERE outcome = 'published'
), score_ids AS (
    SELECT id FROM speech_score UNION SELECT id FROM scores WHERE outcome = 'published'
), speeches AS (
    SELECT id, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY id) > 1 OR id IN (SELECT id FROM speech) THEN 'id_taken'
        WHEN speaker IS NOT NULL AND speaker NOT IN (FROM speaker_ids)
            OR speech_date IS NOT NULL AND speech_date NOT IN (SELECT id FROM date_dim)
            OR score_id IS NOT NULL AND score_id NOT IN (FROM score_ids) THEN 'no_parent'
        ELSE 'published' END AS outcome
    FROM (SELECT DISTINCT * FROM staged_speech)
)
SELECT 'politician' AS table_name, * FROM politicians
UNION ALL SELECT 'speech_score', * FROM scores
UNION ALL SELECT 'speech', * FROM speeches
"""

FLAT_SPEECH_EXPORT_SQL = (
    f"WITH {SPEECHES_SQL} SELECT * EXCLUDE (politician_id) FROM flat"
)

EXPORT_TO_DATABASE_SQL = f"WITH {SPEECHES_SQL} SELECT speech_id, {_SPEECH} FROM flat"

_REPLAYED = f"""
WITH {DELIVERIES_SQL}, skipped AS (
    SELECT *, reject_reason = 'missing_party' AND speech_day IS NOT NULL AND NOT overflows
        AND (variant = 'as_is' OR year(speech_day) BETWEEN 2000 AND 2025) AS curable
    FROM screened WHERE reject_reason IS NOT NULL
), recovered AS (
    SELECT variant, s.row_id, donor.row_id AS donor_row_id, s.speech_day, s.speaker_name,
        donor.party_name, s.text, {join_per_emotion("try_cast(s.stored_{e} AS FLOAT) AS {e}")}
    FROM skipped s JOIN accepted donor USING (variant, speaker_name) WHERE curable
    QUALIFY row_number() OVER (
        PARTITION BY variant, s.row_id
        ORDER BY abs(s.speech_day - donor.speech_day), donor.row_id) = 1
)
SELECT row_id,
    CASE WHEN NOT curable THEN 'other_fault' WHEN donor_row_id IS NULL THEN 'no_donor'
         ELSE 'recovered' END AS outcome,
    recovered.* EXCLUDE (variant, row_id)
FROM skipped LEFT JOIN recovered USING (variant, row_id)
"""

REPLAY_QUARANTINE_SQL = f"{_REPLAYED} WHERE variant = 'as_is'"

REPLAY_PROPORTIONAL_QUARANTINE_SQL = f"{_REPLAYED} WHERE variant = 'proportional'"

ROLL_BACK_LOAD_SQL = f"""
WITH {DELIVERIES_SQL}, {SPEECHES_SQL}, seen AS (
    SELECT unnest(['stopped', 'pinned', 'restored']) AS stage, {_SPEECH} FROM flat
    UNION ALL SELECT 'switched', {_SPEECH} FROM accepted WHERE variant = 'as_is'
)
SELECT stage, speaker_name, party_name, count(*) AS speech_count, min(speech_day) AS first_day,
    max(speech_day) AS last_day, {join_per_emotion("avg({e}) AS average_{e}")}
FROM seen GROUP BY ALL
"""

SPEECHES_IN_PERIOD_SQL = f"""
WITH {SPEECHES_SQL}, busiest AS (
    SELECT year, month FROM flat WHERE speech_day IS NOT NULL
    GROUP BY year, month ORDER BY count(*) DESC, year, month LIMIT 1
)
SELECT 'all' AS period, speech_id, {_SPEECH} FROM flat
UNION ALL
SELECT 'busiest_month', speech_id, {_SPEECH} FROM flat JOIN busiest USING (year, month)
UNION ALL
SELECT 'last_365_days', speech_id, {_SPEECH} FROM flat
WHERE speech_day > (SELECT max(speech_day) FROM flat) - 365
"""
