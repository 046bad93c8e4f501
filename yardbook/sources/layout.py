"""Schemas for result rows and feed messages."""

# Name and type of each CSV export column, in file order. Header names vary between files, so
# columns are mapped by position. The dkp, fdp and sdp columns are three fantasy scoring systems.
RESULT_COLUMNS = {
    "player_initial_last": "string",
    "tournament_id": "bigint",
    "player_id": "bigint",
    "hole_par": "int",
    "strokes": "int",
    "hole_dkp": "double",
    "hole_fdp": "double",
    "hole_sdp": "int",
    "streak_dkp": "int",
    "streak_fdp": "double",
    "streak_sdp": "int",
    "n_rounds": "int",
    "made_cut": "int",
    "pos": "double",
    "finish_dkp": "int",
    "finish_fdp": "int",
    "finish_sdp": "int",
    "total_dkp": "double",
    "total_fdp": "double",
    "total_sdp": "int",
    "player": "string",
    "unnamed_2": "string",
    "unnamed_3": "string",
    "unnamed_4": "string",
    "tournament_name": "string",
    "course": "string",
    "event_date": "string",
    "purse": "double",
    "season": "int",
    "no_cut": "int",
    "finish": "string",
    "sg_putt": "double",
    "sg_arg": "double",
    "sg_app": "double",
    "sg_ott": "double",
    "sg_t2g": "double",
    "sg_total": "double",
}

FILLER_COLUMNS = ("unnamed_2", "unnamed_3", "unnamed_4")

# Metadata columns that a feed message carries in addition to a full result row.
ENVELOPE_COLUMNS = {"message_id": "bigint", "sent_at": "timestamp_ntz"}


def build_schema(*columns: str) -> str:
    """Build a DDL schema string for the given result and envelope columns."""
    column_types = RESULT_COLUMNS | ENVELOPE_COLUMNS
    return ", ".join(f"{name} {column_types[name]}" for name in columns)


RESULT_SCHEMA = build_schema(*RESULT_COLUMNS)
FEED_SCHEMA = build_schema(*ENVELOPE_COLUMNS, *RESULT_COLUMNS)
