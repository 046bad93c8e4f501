"""Row and table builders for tests. All names, results and corrupt values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from yardbook.rules import SG_MEASURES
from yardbook.sources.layout import ENVELOPE_COLUMNS, RESULT_COLUMNS

NAN = float("nan")
HEADER = ",".join(RESULT_COLUMNS)
FEED_START_TIME = datetime(2023, 1, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
_SG_AGGREGATE_COLUMNS = [
    f"{statistic}_{measure}" for statistic in ("avg", "sum") for measure in SG_MEASURES
]
_COUNT_COLUMNS = (
    "tournaments_played",
    "wins",
    "top_5_finishes",
    "top_10_finishes",
    "cuts_made",
)
_DRAFT_COLUMNS = (
    dict.fromkeys(["row_id", "draft_id", "player_id", *_COUNT_COLUMNS], "bigint")
    | dict.fromkeys(
        ["season", *(f"{metric}_rank" for metric in _SG_AGGREGATE_COLUMNS)], "int"
    )
    | dict.fromkeys(
        [*_SG_AGGREGATE_COLUMNS, "sg_total_prev_season", "sg_total_delta"], "double"
    )
)

_EDGE_CASE_VALUES = {
    "finish": [
        "TT3",
        "t3",
        "3.0",
        "03",
        "0",
        "T",
        " 5",
        "7\n",
        "",
        "99999999999",
        "１２",
        "W/D",
    ],
    "event_date": [
        "TBD",
        "2021-02-30",
        "2021-2-3",
        "07/03/2020",
        "2020-07-03 00:00",
        "0000-01-01",
    ],
    "player": [
        "",
        " Tovr Ode",
        "ÖLVA Lind",
        "Ölva Lind",
        'Kip "Wedge", Jr.',
        "Two\nLines",
    ],
    "course": [
        "",
        " Heath ",
        "HEATH",
        "Velmora Links",
        'The "Old", Back\\',
        "😀 Park",
        "� Park",
    ],
    "season": [2015, 2016, 2023, 2**31 - 1],
    "strokes": [0, -4, 2**31 - 1],
    "hole_par": [0, -(2**31)],
    "n_rounds": [0, 5],
    "made_cut": [2, -1],
    "pos": [NAN, 1.5],
    "sg_putt": [NAN],
    "sg_total": [NAN, -0.0],
}
_EDGE_CASE_CELLS = [
    "NA",
    "NaN",
    "--",
    "1.0",
    "+7",
    "1e2",
    "1d",
    "0x1p3",
    "１２",
    ".5",
    "5.",
    '"8"',
    '""',
]
_EDGE_CASE_CELLS += ["2147483648", "9223372036854775808", "000000000000000000007"]


def make_result(tournament_id=1, player_id=1, sg=None, **overrides):
    """Build a result row. ``sg`` sets all six SG measures; columns with no default are null."""
    row = (
        dict.fromkeys(RESULT_COLUMNS)
        | dict.fromkeys(SG_MEASURES, sg)
        | {"season": 2020}
    )
    return row | {"tournament_id": tournament_id, "player_id": player_id} | overrides


def message(message_id, offset_hours, *ids, **overrides):
    sent_at = FEED_START_TIME + timedelta(hours=offset_hours)
    return {"message_id": message_id, "sent_at": sent_at} | make_result(
        *ids, **overrides
    )


def export_line(row):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in RESULT_COLUMNS)
    return buffer.getvalue()


def make_result_table(rows):
    return _make_arrow_table(rows, RESULT_COLUMNS)


def make_feed_table(messages):
    return _make_arrow_table(messages, ENVELOPE_COLUMNS | RESULT_COLUMNS)


def make_line_table(files):
    """Build the export lines table from ``{file name: lines}``, omitting lines that are None."""
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
        if text is not None
    ]
    rows = [
        dict(zip(_LINE_COLUMNS, (line_id, *line))) for line_id, line in enumerate(lines)
    ]
    return _make_arrow_table(rows, _LINE_COLUMNS)


def write_tables(folder, results=(), feed=(), files=None):
    """Write the input tables that the jobs need to ``folder`` and return its path."""
    pq.write_table(make_result_table(results), folder / "raw_results.parquet")
    pq.write_table(make_feed_table(feed), folder / "result_feed.parquet")
    pq.write_table(make_line_table(files or {}), folder / "export_lines.parquet")
    pq.write_table(
        _make_arrow_table([], _DRAFT_COLUMNS), folder / "player_table_drafts.parquet"
    )
    return str(folder)


def generate_tour_results(seed=0, players=24, events=14, seasons=range(2016, 2023)):
    """Generate valid tour results. SG is a multiple of 0.25, so sums are exact and ties common."""
    rng = random.Random(seed)
    skills = [rng.gauss(0, 0.3) for _ in range(players)]
    rows = []
    for season in seasons:
        for event in range(events):
            event_date = date(season, 2, 1) + timedelta(weeks=event // 2)
            has_sg = event % 7 != 0 and (event != 3 or season >= 2020)
            for player_id in range(players):
                if rng.random() < (0.9 if player_id % 3 else 0.1):
                    rows.append(
                        _generate_player_result(
                            rng,
                            season,
                            event,
                            event_date,
                            player_id,
                            skills[player_id],
                            has_sg,
                        )
                    )
    return rows


def generate_dirty_tables(seed=0):
    """Generate tour data with nulls in any column, edge-case values, duplicates and hot keys."""
    rng = random.Random(seed)
    valid_rows = generate_tour_results(seed)
    results = [_corrupt_row(rng, row) for row in valid_rows]
    results += rng.sample(results, 15) + [
        _corrupt_row(rng, r) for r in rng.sample(valid_rows, 25)
    ]
    results += [valid_rows[300] | {"strokes": 270 + i % 3} for i in range(400)]
    results += [make_result(None, None, 3.0, season=2019, course="Heath")] * 12
    results += [
        make_result(900 + event, 77, season=2021, course="Heath") for event in range(11)
    ]
    results += [
        make_result(901, 78, 0.5, season=2021),
        make_result(950, 79, season=2024, course="Isle"),
    ]
    results += [
        make_result(951, 80, sg, season=2024, course="Isle") for sg in (None, 1.0)
    ]
    results += [make_result(952, 81, NAN, season=2022, player="Tovrik Quellmar")] * 2
    results += [make_result(953, 81, season=2022, player="Tovrik Quellmar")]

    upserts = (
        rng.choices(valid_rows[-500:], k=250)
        + valid_rows[300:301]
        + generate_tour_results(seed, seasons=[2023])
    )
    feed = [
        message(message_id, 12 * rng.randrange(60)) | _corrupt_row(rng, row)
        for message_id, row in enumerate(rng.sample(upserts, len(upserts)))
    ]
    feed += rng.choices(feed, k=30) + feed[:1] * 200

    lines = [
        _make_corrupt_line(rng, row) for row in results if "\n" not in export_line(row)
    ]
    rng.shuffle(lines)
    files = {
        "plain.csv": [HEADER, *lines[:600], HEADER, "", "  ", *lines[600:900]],
        "odd name, 100%~*é=.csv": ['a,"b,""c""",,d', *lines[900:1300]],
        "no_header.csv": [None, *lines[1300:1400]],
        "_blank_header.csv": ["", *lines[1400:], "#1,2", ",", "NA"],
        "header_only.csv": [HEADER],
    }
    return {"results": results, "feed": feed, "files": files}


def _make_arrow_table(rows, columns):
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def _generate_player_result(rng, season, event, event_date, player_id, skill, has_sg):
    putt, arg, app, ott = (round(4 * rng.gauss(skill, 0.5)) / 4 for _ in range(4))
    sg_total = putt + arg + app + ott
    position = max(1, round(8 - 3 * sg_total))
    n_rounds = 4 if sg_total > -0.5 else 2
    measures = (putt, arg, app, ott, arg + app + ott, sg_total) if has_sg else ()
    return make_result(
        2**33 + 100 * season + event,
        player_id,
        season=season,
        player=f"Player {player_id}",
        tournament_name=f"Event {event % 10}",
        course=f"Course {event} - Town, ZZ",
        event_date=event_date.isoformat(),
        n_rounds=n_rounds,
        hole_par=72 * n_rounds,
        strokes=round((72 + event % 4 - sg_total) * n_rounds),
        no_cut=0,
        made_cut=int(n_rounds == 4),
        pos=float(position),
        finish=rng.choice(("", "T")) + str(position) if n_rounds == 4 else "CUT",
        **dict(zip(SG_MEASURES, measures)),
    )


def _corrupt_row(rng, row):
    overrides = {
        name: rng.choice(_EDGE_CASE_VALUES[name])
        for name in _EDGE_CASE_VALUES
        if rng.random() < 0.02
    }
    return row | overrides | {name: None for name in row if rng.random() < 0.02}


def _make_corrupt_line(rng, row):
    line = export_line(row)
    corruption_case = rng.randrange(30)
    if corruption_case == 0:
        return ",".join(line.split(",")[: rng.randrange(2, 20)])
    if corruption_case == 1:
        return line + rng.choice([",", ",extra,9"])
    if corruption_case < 6:
        cells = line.split(",")
        cells[rng.choice([1, 3, 4, 5, -1])] = rng.choice(_EDGE_CASE_CELLS)
        return ",".join(cells)
    return line
