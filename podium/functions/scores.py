"""SQL expressions for the five emotion scores of a speech."""

from podium.schema import EMOTIONS


def expand_per_emotion(template: str) -> list[str]:
    """Render the template once per emotion, substituting the emotion name for `{e}`."""
    return [template.replace("{e}", emotion) for emotion in EMOTIONS]


def unpivot_emotions(**templates: str) -> str:
    """Return SQL that unpivots a row into five, with `emotion` and one column per template."""
    fields = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    structs = expand_per_emotion(f"struct('{{e}}' AS emotion, {fields})")
    return f"inline(array({', '.join(structs)}))"


def parse_score(column: str) -> str:
    """Parse a score from a string. Non-numeric values become infinity, which every load rejects.

    This is stricter than a cast, which would also accept `1f` or `0x1p3`.
    """
    parsed = f"IF({column} RLIKE '[^0-9.eE+-]', NULL, try_cast({column} AS DOUBLE))"
    return f"IF({column} IS NULL, NULL, coalesce({parsed}, double('inf')))"


def fill_missing_with_zero(score: str) -> str:
    """Replace null and NaN scores with 0."""
    return f"coalesce(nanvl({score}, 0D), 0D)"


def overflows_float(score: str) -> str:
    """Check whether the score is infinite when cast to its 32-bit storage type. Never null."""
    return f"(abs(CAST({score} AS FLOAT)) <=> float('inf'))"


def dominant_emotion(template: str = "{e}") -> str:
    """Select the highest-scoring emotion (the first on ties), or 'none' if no score is above 0."""
    scores = expand_per_emotion(fill_missing_with_zero(template))
    max_score = f"greatest({', '.join(scores)})"
    cases = " ".join(
        f"WHEN {score} = {max_score} THEN '{emotion}'"
        for emotion, score in zip(EMOTIONS, scores)
    )
    return f"CASE WHEN {max_score} <= 0 THEN 'none' {cases} END"
