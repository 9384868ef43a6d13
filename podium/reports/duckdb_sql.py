"""Independent DuckDB reference queries used to test the reports in this package."""

from itertools import combinations

from podium.plans.duckdb_sql import DELIVERIES_SQL, SPEECHES_SQL, join_per_emotion
from podium.quality.duckdb_sql import LATEST_ROWS_SQL
from podium.schema import EMOTIONS


def dominant_emotion_sql(template: str = "{e}") -> str:
    """Build a SQL expression for the dominant emotion among the five scores named by `template`."""
    scores = f"[{join_per_emotion(template)}]"
    names = join_per_emotion("'{e}'")
    argmax_expr = f"[{names}][list_position({scores}, list_max({scores}))]"
    return f"CASE WHEN list_max({scores}) > 0 THEN {argmax_expr} ELSE 'none' END"


AVERAGES_SQL = join_per_emotion("avg({e}) AS average_{e}")

_UNPIVOT = f"UNPIVOT (score FOR emotion IN ({join_per_emotion('{e}')}))"

# Common table expressions: all speeches, those with scores, and one row per speech and emotion.
SCORES_SQL = f"""{SPEECHES_SQL},
scored AS (FROM flat WHERE anger IS NOT NULL), scores AS (FROM scored {_UNPIVOT})"""

_BY_NAME = "speaker_name, party_name NULLS LAST"
_SIGNED = "CASE direction WHEN 'highest' THEN -average_score ELSE average_score END"
_DIRECTIONS = "(VALUES ('highest'), ('lowest')) directions(direction)"

TOTAL_SPEECHES_SQL = "SELECT count(id) AS total_speeches FROM speech"

TOP_SPEAKERS_SQL = f"""
WITH {SPEECHES_SQL}
SELECT speaker_name, party_name, count(*) AS speech_count FROM flat WHERE speaker_name IS NOT NULL
GROUP BY ALL ORDER BY speech_count DESC, {_BY_NAME} LIMIT 10
"""

_LEADERBOARD = f"""
WITH {SCORES_SQL}
SELECT speaker_name, party_name, avg({{0}}) AS average_{{0}}
FROM scored WHERE speaker_name IS NOT NULL
GROUP BY ALL ORDER BY average_{{0}} {{1}}, {_BY_NAME} LIMIT 10
"""
HIGHEST_ANGER_SQL = _LEADERBOARD.format("anger", "DESC")
LOWEST_ANGER_SQL = _LEADERBOARD.format("anger", "ASC")
HIGHEST_DISGUST_SQL = _LEADERBOARD.format("disgust", "DESC")
LOWEST_DISGUST_SQL = _LEADERBOARD.format("disgust", "ASC")
HIGHEST_FEAR_SQL = _LEADERBOARD.format("fear", "DESC")
LOWEST_FEAR_SQL = _LEADERBOARD.format("fear", "ASC")
HIGHEST_JOY_SQL = _LEADERBOARD.format("joy", "DESC")
LOWEST_JOY_SQL = _LEADERBOARD.format("joy", "ASC")
HIGHEST_SADNESS_SQL = _LEADERBOARD.format("sadness", "DESC")
LOWEST_SADNESS_SQL = _LEADERBOARD.format("sadness", "ASC")

# Computes the eleven leaderboards from a CTE named `spoken`.
LEADERBOARDS_SQL = f"""
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY signed, {_BY_NAME}))::INT AS place,
    speaker_name, party_name, measure
FROM (
    SELECT 'top_speakers' AS report, speaker_name, party_name, count(*)::DOUBLE AS measure,
        -count(*)::DOUBLE AS signed
    FROM spoken GROUP BY ALL
    UNION ALL
    SELECT direction || '_' || emotion, speaker_name, party_name, average_score, {_SIGNED}
    FROM {_DIRECTIONS}, (
        SELECT speaker_name, party_name, emotion, avg(score) AS average_score
        FROM spoken {_UNPIVOT} GROUP BY ALL
    )
)
QUALIFY place <= 10
"""

REPORT_SUITE_SQL = f"""
WITH {SPEECHES_SQL}, spoken AS (FROM flat WHERE speaker_name IS NOT NULL)
{LEADERBOARDS_SQL}
UNION ALL SELECT 'total_speeches', 1, NULL, NULL, count(*) FROM speech
"""

REGULAR_SPEAKER_LEADERBOARDS_SQL = f"""
WITH {SCORES_SQL}, means AS (
    SELECT emotion, speaker_name, party_name, count(*) AS speech_count,
        avg(score) AS average_score, stddev_samp(score) / sqrt(count(*)) AS standard_error
    FROM scores WHERE speaker_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
)
SELECT emotion, direction,
    (row_number() OVER (PARTITION BY emotion, direction ORDER BY {_SIGNED}, {_BY_NAME}))::INT
        AS place,
    means.* EXCLUDE (emotion)
FROM means, {_DIRECTIONS} QUALIFY place <= 10
"""

PARTY_YEAR_LEADERBOARDS_SQL = f"""
WITH {SCORES_SQL}
SELECT party_name, year, emotion,
    (row_number() OVER (
        PARTITION BY party_name, year, emotion ORDER BY avg(score) DESC, speaker_name
    ))::INT AS place,
    speaker_name, count(*) AS speech_count, avg(score) AS average_score
FROM scores WHERE speaker_name IS NOT NULL AND year IS NOT NULL
GROUP BY party_name, year, emotion, speaker_name QUALIFY place <= 3
"""

SPEAKER_PROFILES_SQL = f"""
WITH {SPEECHES_SQL}
SELECT speaker_name, party_name, count(*) AS speech_count,
    count(DISTINCT speech_day) AS active_days, min(speech_day) AS first_day,
    max(speech_day) AS last_day, count(anger) AS scored_count, {AVERAGES_SQL}
FROM flat WHERE speaker_name IS NOT NULL GROUP BY ALL
"""

SPEAKERS_AGAINST_PARTY_SQL = f"""
WITH {SCORES_SQL}
SELECT speaker_name, party_name, emotion, count(*) AS speech_count, avg(score) AS average_score,
    coalesce(sum(count(*)) OVER rest, 0)::BIGINT AS others_count,
    sum(sum(score)) OVER rest / sum(count(*)) OVER rest AS others_average,
    (rank() OVER (PARTITION BY party_name, emotion ORDER BY avg(score) DESC))::INT AS party_place
FROM scores WHERE party_name IS NOT NULL GROUP BY speaker_name, party_name, emotion
WINDOW rest AS (
    PARTITION BY party_name, emotion ORDER BY speaker_name
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

PARTY_STINTS_SQL = f"""
WITH {SCORES_SQL}, turns AS (
    SELECT *, lag(party_name) OVER (PARTITION BY speaker_name ORDER BY speech_day, speech_id) AS was
    FROM scored WHERE party_name IS NOT NULL AND speech_day IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (party_name IS DISTINCT FROM was)
        OVER (PARTITION BY speaker_name ORDER BY speech_day, speech_id))::INT AS stint
    FROM turns
)
SELECT speaker_name, stint, party_name,
    lag(party_name) OVER (PARTITION BY speaker_name ORDER BY stint) AS previous_party,
    min(speech_day) AS first_day, max(speech_day) AS last_day, count(*) AS speech_count,
    {AVERAGES_SQL}
FROM numbered GROUP BY speaker_name, stint, party_name
QUALIFY count(*) OVER (PARTITION BY speaker_name) > 1
"""

DOMINANT_EMOTION_MIX_SQL = f"""
WITH {SCORES_SQL}
SELECT party_name, {dominant_emotion_sql()} AS dominant_emotion, count(*) AS speech_count,
    count(*) / sum(count(*)) OVER (PARTITION BY party_name) AS share
FROM scored GROUP BY party_name, dominant_emotion
"""

SCORE_HISTOGRAMS_SQL = f"""
WITH {SCORES_SQL}, binned AS (
    SELECT party_name, emotion,
        CASE WHEN score < 0 THEN -1 WHEN score >= 1 THEN 64 ELSE floor(64 * score)::INT END AS bin
    FROM scores
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY party_name, emotion, bin) AS speech_count,
    cume_dist() OVER (PARTITION BY party_name, emotion ORDER BY bin) AS cumulative_share
FROM binned
"""

PARTY_SCORE_QUARTILES_SQL = f"""
WITH {SCORES_SQL}
SELECT party_name, emotion, count(*) AS speech_count, min(score)::DOUBLE AS min_score,
    quantile_cont(score::DOUBLE, 0.25) AS lower_quartile,
    quantile_cont(score::DOUBLE, 0.5) AS median_score,
    quantile_cont(score::DOUBLE, 0.75) AS upper_quartile, max(score)::DOUBLE AS max_score
FROM scores GROUP BY ALL
"""

_CORRELATION = """
SELECT party_name, '{0}' AS emotion_a, '{1}' AS emotion_b, count(*) AS speech_count,
    CASE WHEN count(DISTINCT {0}) > 1 AND count(DISTINCT {1}) > 1 THEN corr({0}, {1}) END
        AS correlation
FROM scored GROUP BY party_name"""

EMOTION_CORRELATIONS_SQL = f"WITH {SCORES_SQL}" + " UNION ALL ".join(
    _CORRELATION.format(*pair) for pair in combinations(EMOTIONS, 2)
)

EMOTION_SUMMARY_SQL = f"""
WITH {SCORES_SQL}
SELECT CASE grouping(party_name, year, month)
        WHEN 0 THEN 'party_year_month' WHEN 1 THEN 'party_year' WHEN 3 THEN 'party'
        WHEN 4 THEN 'year_month' WHEN 5 THEN 'year' ELSE 'all' END AS level,
    party_name, year, month, count(*) AS speech_count, {AVERAGES_SQL}
FROM scored GROUP BY ROLLUP (party_name), ROLLUP (year, month) HAVING count(*) > 0
"""

PARTY_YEAR_TRENDS_SQL = f"""
WITH {SCORES_SQL}, years AS (
    SELECT party_name, year, emotion, count(*) AS speech_count,
        count(*) / sum(count(*)) OVER (PARTITION BY year, emotion) AS floor_share,
        avg(score) AS average_score
    FROM scores WHERE year IS NOT NULL GROUP BY party_name, year, emotion
)
SELECT y.*, p.average_score AS previous_average FROM years y LEFT JOIN years p
    ON p.party_name IS NOT DISTINCT FROM y.party_name
    AND p.emotion = y.emotion AND p.year = y.year - 1
"""

_DAYS = """
days AS (
    SELECT speech_day AS date, emotion, count(*) AS speech_count, avg(score) AS average_score
    FROM scores WHERE speech_day IS NOT NULL GROUP BY ALL
)"""
_EMOTIONS = "(VALUES " + join_per_emotion("('{e}')") + ") emotions(emotion)"

DAILY_EMOTION_SERIES_SQL = f"""
WITH {SCORES_SQL}, {_DAYS}, reached AS (
    SELECT * REPLACE (date + age::INT AS date) FROM days, range(30) ages(age)
)
SELECT date, emotion, coalesce(max(speech_count) FILTER (age = 0), 0) AS speech_count,
    max(average_score) FILTER (age = 0) AS average_score,
    coalesce(sum(speech_count), 0)::BIGINT AS trailing_count,
    sum(speech_count * average_score) / sum(speech_count) AS trailing_average
FROM (SELECT date, unnest([{join_per_emotion("'{e}'")}]) AS emotion FROM date_dim)
LEFT JOIN reached USING (date, emotion) GROUP BY date, emotion
"""

UNUSUAL_DAYS_SQL = f"""
WITH {SCORES_SQL}, {_DAYS}
SELECT *, avg(average_score) OVER earlier AS baseline_mean,
    stddev_samp(average_score) OVER earlier AS baseline_deviation,
    (average_score - baseline_mean) / baseline_deviation AS z_score
FROM days
WINDOW earlier AS (PARTITION BY emotion ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30 AND count(DISTINCT average_score) OVER earlier > 1
    AND abs(z_score) >= 3
"""

PARTY_MOOD_SHIFTS_SQL = f"""
WITH {SCORES_SQL}, splits AS (
    SELECT DISTINCT ON (party_name, emotion, speech_day)
        party_name, emotion, speech_day AS shift_day,
        count(*) OVER earlier AS count_before, count(*) OVER later AS count_after,
        avg(score) OVER earlier AS average_before, avg(score) OVER later AS average_after
    FROM scores WHERE party_name IS NOT NULL AND speech_day IS NOT NULL
    WINDOW series AS (PARTITION BY party_name, emotion ORDER BY speech_day),
        earlier AS (series RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        later AS (series RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
FROM splits WHERE count_before > 0
QUALIFY row_number() OVER (
    PARTITION BY party_name, emotion
    ORDER BY count_before * count_after * (average_after - average_before) ** 2 DESC, shift_day
) = 1
"""

MOST_EMOTIONAL_SPEECHES_SQL = f"""
WITH {SCORES_SQL}
SELECT year, emotion,
    (row_number() OVER (PARTITION BY year, emotion ORDER BY score DESC, speech_id))::INT AS place,
    speech_id, speech_day, speaker_name, party_name, score, text
FROM scores WHERE year IS NOT NULL QUALIFY place <= 10
"""

EMOTION_TRANSITIONS_SQL = f"""
WITH {SCORES_SQL}, pairs AS (
    SELECT CASE WHEN party_name = lead(party_name) OVER debate THEN 'same_party'
                WHEN party_name != lead(party_name) OVER debate THEN 'other_party'
                ELSE 'unknown' END AS relation,
        {dominant_emotion_sql()} AS from_emotion, lead({dominant_emotion_sql()}) OVER debate AS to_emotion
    FROM scored WHERE speech_day IS NOT NULL
    WINDOW debate AS (PARTITION BY speech_day ORDER BY speech_id)
)
SELECT *, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY relation, from_emotion) AS share
FROM pairs WHERE to_emotion IS NOT NULL GROUP BY relation, from_emotion, to_emotion
"""

WORD_EMOTION_MEANS_SQL = f"""
WITH {SCORES_SQL}, uses AS (
    SELECT DISTINCT speech_id, lower(unnest(regexp_extract_all(text, '\\pL+'))) AS word,
        {join_per_emotion("{e}")}
    FROM scored
)
SELECT word, count(*) AS speech_count, {AVERAGES_SQL} FROM uses GROUP BY word HAVING count(*) >= 20
"""

_SPEAKER_MEANS = f"""
{DELIVERIES_SQL}, means AS (
    SELECT variant, emotion, speaker_name, party_name, avg(score) AS average_score
    FROM accepted {_UNPIVOT} GROUP BY ALL
)"""

COMPARE_DICTIONARIES_SQL = f"""
WITH {_SPEAKER_MEANS}
SELECT variant, emotion, direction,
    (row_number() OVER (
        PARTITION BY variant, emotion, direction ORDER BY {_SIGNED}, {_BY_NAME}
    ))::INT AS place,
    speaker_name, party_name, average_score
FROM means, {_DIRECTIONS} QUALIFY place <= 10
"""

_VARIANT_REPORTS = f"""
SELECT '{{0}}' AS variant, * FROM (
    WITH spoken AS (FROM accepted WHERE variant = '{{0}}')
    {LEADERBOARDS_SQL}
    UNION ALL SELECT 'total_speeches', 1, NULL, NULL, count(*) FROM spoken
)"""

LOAD_AND_REPORT_SQL = f"""
WITH {DELIVERIES_SQL}
{_VARIANT_REPORTS.format("as_is")} UNION ALL {_VARIANT_REPORTS.format("proportional")}
"""

DICTIONARY_RANK_AGREEMENT_SQL = f"""
WITH {_SPEAKER_MEANS}, paired AS (
    SELECT emotion, s.average_score AS x, c.average_score AS y
    FROM means s JOIN means c USING (emotion, speaker_name, party_name)
    WHERE s.variant = 'as_is' AND c.variant = 'proportional'
), ranked AS (
    SELECT emotion,
        rank() OVER (PARTITION BY emotion ORDER BY x)
            + (count(*) OVER (PARTITION BY emotion, x) - 1) / 2 AS x,
        rank() OVER (PARTITION BY emotion ORDER BY y)
            + (count(*) OVER (PARTITION BY emotion, y) - 1) / 2 AS y
    FROM paired
)
SELECT emotion, count(x) AS speakers,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END
        AS rank_correlation
FROM {_EMOTIONS} LEFT JOIN ranked USING (emotion) GROUP BY emotion
"""

DICTIONARY_DOMINANT_AGREEMENT_SQL = f"""
WITH {LATEST_ROWS_SQL}, pairs AS (
    SELECT {dominant_emotion_sql("s.filled_{e}")} AS scored_emotion,
        {dominant_emotion_sql("c.filled_{e}")} AS counted_emotion
    FROM s JOIN c USING (speech_ref)
)
SELECT *, count(*) AS speech_count,
    count(*) / sum(count(*)) OVER (PARTITION BY scored_emotion) AS share
FROM pairs GROUP BY scored_emotion, counted_emotion
"""

_POINTS = """
    SELECT '{e}' AS emotion, try_cast(c.stored_{e} AS FLOAT) AS x,
        try_cast(s.stored_{e} AS FLOAT) AS y
    FROM s JOIN c USING (speech_ref) WHERE NOT (s.overflows OR c.overflows)"""

DICTIONARY_CALIBRATION_SQL = f"""
WITH {LATEST_ROWS_SQL}, points AS ({join_per_emotion(_POINTS, " UNION ALL ")})
SELECT emotion, count(x) AS pair_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM {_EMOTIONS} LEFT JOIN points USING (emotion) GROUP BY emotion
"""

_POOLED = """
SELECT party_name, '{e}' AS emotion, count(*) AS speech_count, avg({e}) AS mean_share,
    sum(filled_{e}) / nullif(sum(total), 0) AS pooled_share
FROM accepted WHERE variant = 'proportional' GROUP BY party_name"""

POOLED_PARTY_SHARES_SQL = (
    f"WITH {DELIVERIES_SQL} {join_per_emotion(_POOLED, ' UNION ALL ')}"
)
