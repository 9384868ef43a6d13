"""Independent DuckDB SQL reference implementations of this package's checks, used by the tests."""

from podium.plans.duckdb_sql import DELIVERIES_SQL, SPEECHES_SQL, join_per_emotion
from podium.schema import DELIVERY_COLUMNS, EMOTIONS

_WITH_STAGED = """
WITH all_party AS (FROM party), all_date_dim AS (FROM date_dim),
    all_politician AS (FROM politician UNION ALL FROM staged_politician),
    all_speech_score AS (FROM speech_score UNION ALL FROM staged_score),
    all_speech AS (FROM speech UNION ALL FROM staged_speech)
"""

_PRIMARY_KEY = """
SELECT '{0}' AS table_name, 'primary_key' AS rule, 'id' AS column_names, count(*) AS violations
FROM (FROM all_{0} QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1)"""
_UNIQUE = """
SELECT '{0}', 'unique', '{1}', count(*) FROM (
    FROM (SELECT {1} FROM all_{0}) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {1}) > 1
)"""
_NOT_NULL = "SELECT '{0}', 'not_null', '{1}', count(*) FROM all_{0} WHERE {1} IS NULL"

CONSTRAINT_AUDIT_SQL = _WITH_STAGED + " UNION ALL ".join(
    [
        *map(
            _PRIMARY_KEY.format,
            ["party", "date_dim", "politician", "speech_score", "speech"],
        ),
        _UNIQUE.format("party", "name"),
        _UNIQUE.format("date_dim", "date"),
        _UNIQUE.format("politician", "name,party"),
        _NOT_NULL.format("party", "name"),
        _NOT_NULL.format("politician", "name"),
        *(
            _NOT_NULL.format("date_dim", name)
            for name in ("date", "day", "month", "year")
        ),
        *(_NOT_NULL.format("speech_score", name) for name in EMOTIONS),
    ]
)

_FOREIGN_KEY = """
SELECT '{0}' AS table_name, '{1}' AS column_name, '{2}' AS parent_table,
    count(*) AS rows_checked, count(*) - count({1}) AS null_keys,
    count(lost) AS violations, count(DISTINCT lost) AS missing_ids
FROM (
    SELECT {1}, CASE WHEN NOT EXISTS (FROM all_{2} p WHERE p.id = c.{1}) THEN {1} END AS lost
    FROM all_{0} c
)"""

FOREIGN_KEY_AUDIT_SQL = _WITH_STAGED + " UNION ALL ".join(
    [
        _FOREIGN_KEY.format("politician", "party", "party"),
        _FOREIGN_KEY.format("speech", "speaker", "politician"),
        _FOREIGN_KEY.format("speech", "speech_date", "date_dim"),
        _FOREIGN_KEY.format("speech", "score_id", "speech_score"),
    ]
)

UNREFERENCED_ROWS_SQL = """
SELECT 'speech_score' AS table_name, id FROM speech_score s ANTI JOIN speech ON score_id = s.id
UNION ALL SELECT 'politician', id FROM politician p ANTI JOIN speech ON speaker = p.id
UNION ALL SELECT 'party', id FROM party p ANTI JOIN politician ON politician.party = p.id
"""

_PROFILE = """
SELECT variant, '{0}' AS column_name, count(row_id) AS row_count,
    count(row_id) - count({0}) AS null_count, count(*) FILTER ({1}) AS odd_count,
    count(DISTINCT {0}) FILTER (NOT {1}) AS distinct_count
FROM (VALUES ('as_is'), ('proportional')) variants(variant) LEFT JOIN delivered USING (variant)
GROUP BY variant"""

DELIVERY_PROFILE_SQL = f"WITH {DELIVERIES_SQL}" + " UNION ALL ".join(
    _PROFILE.format(
        name,
        (
            f"NOT isfinite({name})"
            if name in EMOTIONS
            else f"regexp_full_match({name}, ' *')"
        ),
    )
    for name in DELIVERY_COLUMNS
)

# CTEs that select the latest row per speech in each delivery.
LATEST_ROWS_SQL = f"""
{DELIVERIES_SQL}, latest AS (
    SELECT *, count(*) OVER speech AS copies FROM screened WHERE speech_ref IS NOT NULL
    WINDOW speech AS (PARTITION BY variant, speech_ref)
    QUALIFY row_id = max(row_id) OVER speech
), s AS (FROM latest WHERE variant = 'as_is'), c AS (FROM latest WHERE variant = 'proportional')"""

RECONCILE_DELIVERIES_SQL = f"""
WITH {LATEST_ROWS_SQL}, compared AS (
    SELECT speech_ref, coalesce(s.copies, 0) AS scored_rows, coalesce(c.copies, 0) AS counted_rows,
        concat_ws(',',
            CASE WHEN s.date IS DISTINCT FROM c.date THEN 'date' END,
            CASE WHEN s.speaker_name IS DISTINCT FROM c.speaker_name THEN 'speaker_name' END,
            CASE WHEN s.speaker_party_name IS DISTINCT FROM c.speaker_party_name
                THEN 'speaker_party_name' END,
            CASE WHEN s.text IS DISTINCT FROM c.text THEN 'text' END) AS unequal
    FROM s FULL JOIN c USING (speech_ref)
)
SELECT speech_ref, scored_rows, counted_rows,
    CASE WHEN counted_rows = 0 THEN 'only_scored' WHEN scored_rows = 0 THEN 'only_counted'
         WHEN unequal = '' THEN 'same' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN unequal END AS differing_columns
FROM compared
"""

LOAD_DRY_RUN_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT variant, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS row_count,
    count(*) FILTER (total = 0) AS zero_sum_rows, min(row_id) AS first_row_id,
    min(speech_day) AS first_day, max(speech_day) AS last_day
FROM screened GROUP BY ALL
"""

REPEATED_SPEECHES_SQL = f"""
WITH {SPEECHES_SQL}
SELECT min(speech_id) AS first_speech_id, max(speech_id) AS last_speech_id, count(*) AS copies,
    speech_day, speaker_name, party_name
FROM flat
WHERE politician_id IS NOT NULL AND speech_day IS NOT NULL AND text IS NOT NULL
    AND anger IS NOT NULL
GROUP BY politician_id, speech_day, speaker_name, party_name, text, {join_per_emotion("{e}")}
HAVING copies > 1
"""

PARTY_SPELLINGS_SQL = f"""
WITH {DELIVERIES_SQL}, spellings AS (
    SELECT speaker_party_name AS party_name, count(*) AS row_count FROM delivered
    WHERE party_name IS NOT NULL GROUP BY ALL
)
SELECT party_name, first(party_name) OVER alike AS usual_name, row_count FROM spellings
WINDOW alike AS (
    PARTITION BY regexp_replace(trim(lower(nfc_normalize(party_name)), ' '), ' +', ' ', 'g')
    ORDER BY row_count DESC, party_name
)
QUALIFY party_name != usual_name
"""
