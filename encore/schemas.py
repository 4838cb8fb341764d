"""One registry of the warehouse tables: column types, byte limits, required columns and keys.

Every loader, builder, guard and writer reads its column order and types from here, so a
column is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Whole-number columns declared without a scale are stored as DECIMAL(18,0); values are
# rounded half away from zero when they are loaded.
WHOLE_NUMBER = T.DecimalType(18, 0)
# Sums of whole-number columns widen to 28 digits so they cannot overflow.
WHOLE_NUMBER_SUM = T.DecimalType(28, 0)

# Byte limits (UTF-8) of the declared text columns: char(n) holds n bytes, varchar and
# text hold 256 bytes, varchar(max) holds 65,535 bytes.
DEFAULT_TEXT_BYTES = 256
MAX_TEXT_BYTES = 65535


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: ordered typed columns, byte limits, NOT NULL columns and declared key."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    byte_limits: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    # An epoch-millisecond column whose UTC day can be replaced on its own.
    day_of: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def text_limit(self, column: str) -> int | None:
        """Byte limit of a text column, None for non-text columns."""
        if not isinstance(self.type_of(column), T.StringType):
            return None
        return self.byte_limits.get(column, DEFAULT_TEXT_BYTES)


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

STAGING_EVENTS = TableSpec(
    name="staging_events_table",
    columns=(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", WHOLE_NUMBER), ("level", S), ("location", S),
        ("method", S), ("page", S), ("registration", D), ("sessionId", I), ("song", S),
        ("status", I), ("ts", L), ("userAgent", S), ("userId", I),
    ),
    # gender char(1), level char(4), method char(3), artist varchar(max)
    byte_limits={"gender": 1, "method": 3, "level": 4, "artist": MAX_TEXT_BYTES},
)

STAGING_SONGS = TableSpec(
    name="staging_songs_table",
    columns=(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", WHOLE_NUMBER),
        ("artist_longitude", WHOLE_NUMBER), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", WHOLE_NUMBER), ("year", I),
    ),
    # artist_name varchar(max)
    byte_limits={"artist_name": MAX_TEXT_BYTES},
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        ("songplay_id", L), ("start_time", L), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    byte_limits={"level": 4},
    required=("start_time", "user_id", "song_id", "artist_id"),
    key=("songplay_id",),
    day_of="start_time",
)

USERS = TableSpec(
    name="users",
    columns=(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    byte_limits={"gender": 1, "level": 4},
    required=("user_id",),
    key=("user_id",),
)

SONGS = TableSpec(
    name="songs",
    columns=(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", WHOLE_NUMBER)),
    required=("song_id", "artist_id"),
    key=("song_id",),
)

ARTISTS = TableSpec(
    name="artists",
    columns=(
        ("artist_id", S), ("name", S), ("location", S), ("latitude", WHOLE_NUMBER),
        ("longitude", WHOLE_NUMBER),
    ),
    required=("artist_id",),
    key=("artist_id",),
)

TIME = TableSpec(
    name="time",
    columns=(
        ("start_time", T.TimestampNTZType()), ("hour", I), ("day", I), ("week", I),
        ("month", S), ("year", I), ("weekday", S),
    ),
    required=("start_time",),
    key=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# The eight columns that identify a play; the fact is distinct over them.
PLAY_COLUMNS = SONGPLAYS.names[1:]

# Raw inputs: one row per line of a JSON Lines log file, and one row per song file.
EVENT_LINES_SCHEMA = T.StructType([
    T.StructField("log_file", S), T.StructField("line_no", I),
    T.StructField("file_time", T.TimestampNTZType()), T.StructField("line", S),
])
SONG_DOCS_SCHEMA = T.StructType([T.StructField("song_file", S), T.StructField("doc", S)])

# Quarantine tables for rows that cannot be loaded.
EVENT_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("log_file", S), T.StructField("line_no", I),
    T.StructField("reason", S), T.StructField("column_name", S),
])
SONG_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("song_file", S), T.StructField("reason", S), T.StructField("column_name", S),
])
