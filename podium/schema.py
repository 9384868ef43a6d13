"""Schemas and constraints for deliveries and the five warehouse tables."""

from dataclasses import dataclass, field

# Emotion scores present on every speech, in tie-breaking order.
EMOTIONS = ("anger", "disgust", "fear", "joy", "sadness")

# Reports identify a speaker by name and party, so someone who changes party counts as two speakers.
SPEAKER_KEYS = ("speaker_name", "party_name")

# Input files must match these required column names exactly; tables use the lowercase form.
FILE_COLUMNS = ("Date", "Speaker_name", "Speaker_party_name", "Text", *EMOTIONS)
DELIVERY_COLUMNS = tuple(name.lower() for name in FILE_COLUMNS)

DELIVERY_SCHEMA = (
    "row_id bigint, date string, speaker_name string, speaker_party_name string, text string, "
    "anger double, disgust double, fear double, joy double, sadness double, "
    "speech_ref bigint, received_at timestamp_ntz"
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The primary key is always `id`.

    `unique` is the natural key, `required` lists the non-nullable columns, and `parents` maps
    each foreign key to the table it references.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


PARTY = Table(
    "party", {"id": "bigint", "name": "string"}, required=("name",), unique=("name",)
)
DATE_DIM = Table(
    "date_dim",
    {"id": "bigint", "date": "date", "day": "int", "month": "int", "year": "int"},
    required=("date", "day", "month", "year"),
    unique=("date",),
)
POLITICIAN = Table(
    "politician",
    {"id": "bigint", "name": "string", "party": "bigint"},
    required=("name",),
    unique=("name", "party"),
    parents={"party": "party"},
)
SPEECH_SCORE = Table(
    "speech_score",
    {"id": "bigint", **dict.fromkeys(EMOTIONS, "float")},
    required=EMOTIONS,
)
SPEECH = Table(
    "speech",
    {
        "id": "bigint",
        "speaker": "bigint",
        "speech_date": "bigint",
        "text": "string",
        "score_id": "bigint",
    },
    parents={
        "speaker": "politician",
        "speech_date": "date_dim",
        "score_id": "speech_score",
    },
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    table.name: table for table in (PARTY, DATE_DIM, POLITICIAN, SPEECH_SCORE, SPEECH)
}

# Maps each target table to the staging table that holds its rows after an interrupted append.
STAGED_TABLES = {
    "politician": "staged_politician",
    "speech_score": "staged_score",
    "speech": "staged_speech",
}
