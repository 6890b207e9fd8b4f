"""Small tables of edge-case rows. All of the data, including the corrupted text, is synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seriesml.schema import SIGNALS

TIMESTAMP_TYPE = pa.timestamp("us")
SIGNAL_TYPES = dict.fromkeys(SIGNALS, pa.float64())
# One hour before daylight saving time starts in the tests' time zone.
START = datetime(2024, 3, 31, 1)
HEADER = ",start_value,value,speed,level,frequency,status,process,datetime,provider"

# (provider, row count, sampling interval in seconds, start time). The series cover a hot key, a constant timestamp,
# a high sampling rate, a single row, a start before the Unix epoch and a start within the test period.
SERIES = (
    (1, 420, 10, START),
    (2, 60, 0, START + timedelta(minutes=65)),
    (-3, 50, 2, START),
    (4, 1, 60, START),
    (5, 70, 30.25, datetime(1969, 12, 31, 23, 50)),
    (2**40, 30, 61, datetime(2300, 1, 1)),
)


def _maybe_inject_edge_case(rng: random.Random, default, *edge_cases, chance=0.03):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_readings(rng: random.Random, time_offset: timedelta) -> list[dict]:
    rows = []
    for provider, n_rows, interval_seconds, start_time in SERIES:
        timestamp = start_time + time_offset
        for i in range(n_rows):
            timestamp += timedelta(
                seconds=interval_seconds * _maybe_inject_edge_case(rng, 1, 0, 2, 7)
            )
            is_active = i % 40 >= 33
            rows.append(
                {
                    "start_value": _maybe_inject_edge_case(
                        rng, float(i % 40 == 33), None, math.nan
                    ),
                    "value": _maybe_inject_edge_case(
                        rng,
                        rng.gauss(70 if is_active else 30, 2),
                        None,
                        math.inf,
                        chance=0.004,
                    ),
                    "speed": _maybe_inject_edge_case(rng, 80.0 * is_active, -0.0),
                    "level": _maybe_inject_edge_case(
                        rng,
                        float(rng.randrange(4) + 50 * is_active),
                        math.nan,
                        -math.inf,
                        chance=0.004,
                    ),
                    "frequency": 0.1,
                    "status": float(rng.choice((-1, 0, 1))),
                    "process": _maybe_inject_edge_case(
                        rng, int(is_active), None, 2, -1
                    ),
                    "datetime": _maybe_inject_edge_case(
                        rng,
                        timestamp,
                        None,
                        timestamp - timedelta(minutes=9),
                        datetime(2000, 1, 1),
                    ),
                    "provider": _maybe_inject_edge_case(
                        rng, provider, None, chance=0.01
                    ),
                }
            )
    return rows + rows[100:110]


def _build_export_lines() -> list[tuple[str, str | None]]:
    line_template = "{},0,28.5,0.0,1e2,.5,-1,{},2025-01-01 00:00:00,7"
    valid_line = line_template.format(9, 0)
    lines = [
        HEADER,
        *(
            line_template.format(i, label)
            for i, label in enumerate(("0", "1", "", "NaN", "2", "1.0", "yes", "+1"))
        ),
        *(
            line_template.format(row_id, 0)
            for row_id in ("", "-4", "+4", "4.0", "9" * 19, "NA", " 5\t")
        ),
        *(
            valid_line.replace("28.5", text)
            for text in ("n/a", "NULL", "", "inf", "1e999", "2.5f", "0x1F", "5.")
        ),
        *(
            valid_line.replace("00:00:00", text)
            for text in ("24:00:00", "00:00", "00:00:00Z", "00:00:00.1234567")
        ),
        valid_line.replace("01-01 00:00:00", "03-30T02:30:00.25") + "\r",
        valid_line.replace("01-01", "02-30"),
        valid_line.replace("28.5", "28,5"),
        valid_line.replace("28.5", " 28.5"),
        *(line_template.format(1, 1),) * 2,
        *(HEADER, None, "", " \t\r", ",", "junk " * 3000),
    ]
    other_files = {
        "A.csv": [
            " x , Unnamed: 0 ,provider,value,value,datetime\r",
            "3,9,8,1.5,oops,2025-01-01T10:00:00\r",
        ],
        "no_time.csv": [
            HEADER.replace("datetime", "Datetime"),
            line_template.format(0, 0),
        ],
        "null_header.csv": [None, "1", line_template.format(0, 0)],
        "header_only.csv": [HEADER],
        "named_index.csv": ["value,datetime,provider", "1,2025-01-01 00:00:00,2"],
    }
    return [
        (file_name, line)
        for file_name, file_lines in {"a.csv": lines, **other_files}.items()
        for line in file_lines
    ]


def build_request_body(**overrides) -> str:
    defaults = {
        **dict.fromkeys(SIGNALS, 1.5),
        "datetime": "2025-01-01 00:00:00",
        "provider": 1,
    }
    return json.dumps({**defaults, **overrides}, ensure_ascii=False)


def build_request_bodies() -> list[str | None]:
    valid_body = build_request_body()
    return [
        valid_body,
        f" \n{valid_body}\t",
        *(
            build_request_body(value=v)
            for v in (
                " 2e1 ",
                "+.5",
                3,
                "",
                "\t1",
                "1,5",
                "NaN",
                True,
                None,
                [1],
                {"value": 1},
            )
        ),
        *(
            build_request_body(provider=p)
            for p in (
                "007",
                " -7 ",
                2**63 - 1,
                2**63,
                2.0,
                "2.0",
                "vessel",
                None,
                False,
            )
        ),
        *(
            build_request_body(datetime=t)
            for t in (
                "2025-03-30T02:30:00.000001",
                " 2025-01-01 00:00:00",
                "2025-01-01",
                17,
            )
        ),
        build_request_body(speed=None, value="bad"),
        build_request_body(
            note="Rührwerk 槽 " * 2000, meta={"value": None, "list": [{}]}
        ),
        valid_body.replace('"level"', '"Level"'),
        *(
            None,
            "",
            "null",
            "42",
            '"text"',
            "{}",
            f"[{valid_body}]",
            valid_body[:-1],
            valid_body + valid_body,
            f"{valid_body},{valid_body}",
            valid_body + "]",
        ),
        *(
            valid_body.replace('"', "'"),
            valid_body[:-1] + ",}",
            build_request_body(value=math.nan),
            valid_body.replace("1.5", "01.5"),
        ),
    ]


def _generate_scores(rng: random.Random) -> list[dict]:
    models = {
        "fine": lambda label: min(1.0, rng.random() * 0.7 + 0.4 * label),
        "Fine": lambda label: rng.randrange(5) / 4,
        "constant": lambda label: 0.5,
        "näive/槽": lambda label: rng.choice((0.0, -0.0, 0.1)),
        "": lambda label: 1.0,
    }
    rows = []
    for model_name, score_fn in models.items():
        for sample_id in range(200 if model_name == "fine" else 60):
            label = {"näive/槽": 0, "": 1}.get(model_name, int(sample_id % 20 > 14))
            rows.append(
                {
                    "sample_id": _maybe_inject_edge_case(rng, sample_id, 0),
                    "model_name": model_name,
                    "provider": _maybe_inject_edge_case(rng, sample_id // 150, None),
                    "datetime": _maybe_inject_edge_case(
                        rng, START + timedelta(minutes=20 * (sample_id // 2)), None
                    ),
                    "process": _maybe_inject_edge_case(rng, label, None, 2),
                    "probability": _maybe_inject_edge_case(
                        rng, score_fn(label), None, math.nan, 1.5, -0.1, math.inf
                    ),
                }
            )
    return rows + [rows[16]] * 150


def _generate_search_results(
    rng: random.Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    params = {
        "class_weight": None,
        "max_depth": None,
        "min_samples_leaf": 1,
        "min_samples_split": 2,
        "n_estimators": 5,
    }
    search_names = ("wide", "wide", "wide", "wide", "Wide", "untried")
    candidates = [
        {"candidate_id": i, "search_name": name, "params": params}
        for i, name in enumerate(search_names)
    ]
    candidate_folds = (
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (4, 3),
        (4, 3),
        (99, 7),
    )
    trials = [
        {
            "trial_id": i,
            "candidate_id": candidate_id,
            "fold": fold,
            "fit_seconds": (1.5 * i, None, math.nan)[i % 3],
        }
        for i, (candidate_id, fold) in enumerate(candidate_folds)
    ]
    outcomes = [
        (rng.choice((0, 0, 1, None, 3)), rng.choice((0, 1, None))) for _ in range(40)
    ]
    outcomes_by_trial = {
        **dict.fromkeys((0, 3, 4, 50), outcomes),
        1: [(0, 0)],
        2: [(0, 0)],
        6: [(1, None)],
        7: [(1, 1)],
    }
    predictions = [
        {
            "trial_id": trial_id,
            "example_id": 0,
            "process": label,
            "predicted": predicted,
        }
        for trial_id, pairs in outcomes_by_trial.items()
        for label, predicted in pairs
    ]
    return candidates, trials, predictions


def _generate_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": i // 2,
            "ts": _maybe_inject_edge_case(rng, START + timedelta(minutes=i // 4), None),
            "user_id": _maybe_inject_edge_case(rng, rng.randrange(30), None),
            "event_type": _maybe_inject_edge_case(
                rng, "view", "View", "view ", "viéw", "viéw", "", None, chance=0.1
            ),
            "value": _maybe_inject_edge_case(
                rng, rng.random(), None, math.nan, chance=0.005
            ),
        }
        for i in range(400)
    ]
    return rows + [rows[200]] * 200


def build_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    int64 = pa.int64()
    int32 = pa.int32()
    float64 = pa.float64()
    string = pa.string()
    candidates, trials, predictions = _generate_search_results(rng)
    params_type = pa.struct(
        {
            name: string if name == "class_weight" else int32
            for name in candidates[0]["params"]
        }
    )
    window_plans = {1: [45, 1, None, 45, 0], 2: [2, 500], -3: [-1], 4: None, 77: [3]}
    archived_readings = _generate_readings(rng, timedelta())
    live_readings = _generate_readings(rng, timedelta(hours=1))
    labelled_sample_types = {
        "provider": int64,
        "datetime": TIMESTAMP_TYPE,
        "process": int32,
    }
    tables = {
        "readings": (
            [
                {"row_id": 3 * i - 5, **row, "status": None}
                for i, row in enumerate(archived_readings)
            ],
            {
                "row_id": int64,
                **SIGNAL_TYPES,
                "process": int32,
                "datetime": TIMESTAMP_TYPE,
                "provider": int64,
            },
        ),
        "live_readings": (
            [
                {"arrival_id": 7 * i, "received_at": START, **row}
                for i, row in enumerate(live_readings)
            ],
            {
                "arrival_id": int64,
                "received_at": TIMESTAMP_TYPE,
                **SIGNAL_TYPES,
                "datetime": TIMESTAMP_TYPE,
                "provider": int64,
            },
        ),
        "export_lines": (
            [
                {"line_id": i, "file_name": name, "line_text": line}
                for i, (name, line) in enumerate(_build_export_lines())
            ],
            {"line_id": int64, "file_name": string, "line_text": string},
        ),
        "score_requests": (
            [
                {"request_id": i, "received_at": START, "body": body}
                for i, body in enumerate(build_request_bodies())
            ],
            {"request_id": int64, "received_at": TIMESTAMP_TYPE, "body": string},
        ),
        "score_log": (
            _generate_scores(rng),
            {
                "sample_id": int64,
                "model_name": string,
                **labelled_sample_types,
                "probability": float64,
            },
        ),
        "window_plans": (
            [
                {"provider": provider, "windows": sizes}
                for provider, sizes in window_plans.items()
            ],
            {"provider": int64, "windows": pa.list_(int32)},
        ),
        "search_candidates": (
            candidates,
            {"candidate_id": int64, "search_name": string, "params": params_type},
        ),
        "search_trials": (
            trials,
            {
                "trial_id": int64,
                "candidate_id": int64,
                "fold": int32,
                "fit_seconds": float64,
                "score_seconds": float64,
            },
        ),
        "trial_predictions": (
            predictions,
            {
                "trial_id": int64,
                "example_id": int64,
                "process": int32,
                "predicted": int32,
            },
        ),
        "events": (
            _generate_events(rng),
            {
                "event_id": int64,
                "ts": TIMESTAMP_TYPE,
                "user_id": int64,
                "event_type": string,
                "value": float64,
            },
        ),
    }
    return {
        name: pa.Table.from_pylist(rng.sample(rows, len(rows)), pa.schema(column_types))
        for name, (rows, column_types) in tables.items()
    }


def write_edge_case_tables(output_dir: Path) -> None:
    for name, table in build_edge_case_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
