"""Small test tables of edge-case rows. All customers and corrupted lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from uptake.insurance import CATEGORY_VALUES, FEATURES, SCORING_HEADER, TRAINING_HEADER

START = datetime(2025, 1, 1, tzinfo=UTC)
MODELS = [
    "baseline",
    "tuned",
    "Tuned",
    "",
    "a/b=c %",
    "模型",
    "007",
    "x" * 300,
    "_hidden",
]
INVALID_CATEGORIES = [
    None,
    "",
    "male",
    "Male ",
    "Ｍale",
    "< 1 Year",
    "NA",
    "null",
    '"Yes"',
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "NA",
        "1e3",
        "0x1F",
        ".5",
        "1.2.3",
        "- 1",
        "١٢",
        "1\t",
        "1" * 16,
        " 7",
        "+-1",
    ),
    *(
        "-28.9",
        " 31. ",
        "+06",
        "-0.9",
        "1.999999999999999999",
        "0" * 14 + "1",
        "2",
        "-1",
        "01",
    ),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FEATURE_FIELDS = [
    (name, pa.string() if name in CATEGORY_VALUES else pa.int64()) for name in FEATURES
]
_LINE_FIELDS = [
    ("line_no", pa.int64()),
    ("file_name", pa.string()),
    ("line_text", pa.string()),
]
FIELDS = {
    "training_lines": _LINE_FIELDS,
    "scoring_lines": _LINE_FIELDS,
    "policyholders": [("id", pa.int64()), *_FEATURE_FIELDS, ("response", pa.int64())],
    "prospects": [
        ("delivery_id", pa.int64()),
        ("id", pa.int64()),
        *_FEATURE_FIELDS,
        ("updated_at", _TIMESTAMP_TYPE),
    ],
    "prediction_log": [
        ("entry_id", pa.int64()),
        ("model_name", pa.string()),
        ("id", pa.int64()),
        ("region_code", pa.int64()),
        ("policy_sales_channel", pa.int64()),
        ("scored_at", _TIMESTAMP_TYPE),
        ("score", pa.float64()),
        ("prediction", pa.float64()),
        ("label", pa.int64()),
    ],
    "offer_replies": [
        ("reply_id", pa.int64()),
        ("id", pa.int64()),
        ("replied_at", _TIMESTAMP_TYPE),
        ("response", pa.int64()),
    ],
    "feature_vectors": [
        ("id", pa.int64()),
        ("label", pa.int64()),
        ("features", pa.list_(pa.float64())),
    ],
}


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, simulating an upstream feed."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    temp_path = part_path.with_name(f"_{part_path.name}")
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(FIELDS[table])), temp_path)
    temp_path.rename(part_path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as two Parquet files. Tables missing from `tables` are written empty."""
    for table in FIELDS:
        rows = tables.get(table, [])
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


def make_customer(**overrides) -> dict:
    """Return the features of a typical customer, with optional overrides."""
    defaults = ("Male", 44, 1, 28, 0, "1-2 Year", "Yes", 30_000, 26, 120)
    return dict(zip(FEATURES, defaults)) | overrides


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all tables with nulls, duplicates, ties, hot keys, extreme values and shuffled rows."""
    rng = random.Random(seed)
    tables = {
        "training_lines": _random_csv_lines(rng, TRAINING_HEADER, 900),
        "scoring_lines": _random_csv_lines(rng, SCORING_HEADER, 400),
        "policyholders": [_random_policyholder(rng, 2**62 + i) for i in range(700)],
        "prospects": _with_duplicates(
            rng, [_random_prospect(rng, i - 20) for i in range(400)]
        ),
        "prediction_log": _with_duplicates(
            rng, [_random_prediction_entry(rng, 2**60 + i) for i in range(900)]
        ),
        "offer_replies": _with_duplicates(
            rng, [_random_reply(rng, i) for i in range(300)]
        ),
        "feature_vectors": [_random_feature_vector(rng, i) for i in range(300)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_constant_tables() -> dict[str, list[dict]]:
    """Build zero-variance tables, each with one class and one customer appearing once or twice."""
    line = ",".join(map(str, ["1", *make_customer().values()]))
    entry = {
        "entry_id": 1,
        "model_name": "only",
        "id": 1,
        "region_code": 1,
        "scored_at": START,
    }
    return {
        "training_lines": [
            {"line_no": n, "file_name": str(n), "line_text": f"{line},1"}
            for n in (1, 2)
        ],
        "scoring_lines": [{"line_no": 2**63 - 1, "file_name": "", "line_text": line}],
        "policyholders": [{"id": -(2**63), **make_customer(), "response": 0}],
        "prospects": [
            {"delivery_id": 1, "id": 1, **make_customer(age=7), "updated_at": START}
        ]
        * 2,
        "prediction_log": [entry | {"score": 0.0, "prediction": 0.0, "label": 0}],
        "offer_replies": [{"reply_id": 1, "id": 1, "replied_at": START, "response": 0}],
        "feature_vectors": [
            {"id": n, "label": 1, "features": [0.1] * 40} for n in (1, 2, 3)
        ],
    }


def _random_features(rng: random.Random) -> dict:
    insured = rng.randrange(2)
    region = rng.choice([3, 3, 3, 8, 28, -1, rng.randrange(40, 60)])
    return {
        "gender": rng.choice(CATEGORY_VALUES["gender"]),
        "age": rng.choice([-15, 0, 240, *range(19, 70, 3)]),
        "driving_license": 1,
        "region_code": region,
        "previously_insured": insured,
        "vehicle_age": rng.choice(CATEGORY_VALUES["vehicle_age"]),
        "vehicle_damage": "Yes" if not insured and rng.random() < 0.7 else "No",
        "annual_premium": rng.choice([-300, 2630, 2630, rng.randrange(90_000)]),
        "policy_sales_channel": rng.choice([26, 26, 124, 152]),
        # Give one region a large offset to test the numerical stability of its moments.
        "vintage": rng.randrange(5, 12) + (10**8 if region == 8 else 0),
    }


def _random_response(rng: random.Random, features: dict) -> int:
    return int(rng.random() < (0.5 if features["vehicle_damage"] == "Yes" else 0.02))


def _corrupt_features(rng: random.Random, features: dict) -> dict:
    if rng.random() < 0.15:
        name = rng.choice(FEATURES)
        return features | {
            name: rng.choice(INVALID_CATEGORIES) if name in CATEGORY_VALUES else None
        }
    return features


def _random_csv_lines(rng: random.Random, header: str, n_lines: int) -> list[dict]:
    invalid_lines = ["", "   ", "\t", header, header.lower(), f"{header} "]
    invalid_lines += ["," * header.count(","), "x" * 9_000]
    lines = [{"line_no": -5, "file_name": "only a header.csv", "line_text": header}]
    for i in range(n_lines):
        features = _random_features(rng)
        fields = [rng.choice(["", "a b", '"', str(i)]), *map(str, features.values())]
        if header == TRAINING_HEADER:
            fields.append(
                rng.choice(["{}", "{}.0", " +0{} "]).format(
                    _random_response(rng, features)
                )
            )
        while rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(
                EDGE_CASE_NUMBERS + INVALID_CATEGORIES[1:]
            )
        text = ",".join(fields)
        if rng.random() < 0.1:
            text = rng.choice(
                [*invalid_lines, text[:20], f"{text},", text.replace(",", ";")]
            )
        file_name = rng.choice(
            ["big.csv", "big.csv", "BIG.csv", "", f"é/{i // 150}.csv"]
        )
        lines.append({"line_no": i**5, "file_name": file_name, "line_text": text})
    return lines


def _random_policyholder(rng: random.Random, customer_id: int) -> dict:
    features = _random_features(rng)
    response = (
        rng.choice([None, 2, -1])
        if rng.random() < 0.05
        else _random_response(rng, features)
    )
    return {"id": customer_id, **_corrupt_features(rng, features), "response": response}


def _random_customer_id(rng: random.Random) -> int | None:
    return (
        None if rng.random() < 0.05 else rng.choice([4242, *rng.sample(range(150), 2)])
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually at or near midnight, to cause ties and hit window boundaries."""
    day_offset = rng.choice([-20_089, -20_100, *range(0, 95, 5)])
    return START + timedelta(
        days=day_offset, microseconds=rng.choice([-1, 0, 0, 1, 5 * 10**10])
    )


def _random_prospect(rng: random.Random, delivery_id: int) -> dict:
    unseen_values = [{}, {}, {}, {"previously_insured": 9}, {"annual_premium": 500_000}]
    unseen_values += [
        {"annual_premium": -9_000, "age": 300},
        {"policy_sales_channel": 0, "vintage": 1},
    ]
    features = _corrupt_features(rng, _random_features(rng) | rng.choice(unseen_values))
    updated_at = None if rng.random() < 0.2 else _random_timestamp(rng)
    return {
        "delivery_id": delivery_id,
        "id": _random_customer_id(rng),
        **features,
        "updated_at": updated_at,
    }


def _random_prediction_entry(rng: random.Random, entry_id: int) -> dict:
    model = rng.choice(MODELS[:2] * 8 + MODELS)
    edge_case_score = rng.choice(
        [None, math.nan, math.inf, -0.1, 1.5, 0.0, -0.0, 1.0, 5e-324]
    )
    return {
        "entry_id": entry_id,
        "model_name": model,
        "id": _random_customer_id(rng),
        "region_code": rng.choice([None, 3, 3, 8, -1]),
        "policy_sales_channel": rng.choice([None, 124, *[26] * 12]),
        "scored_at": _random_timestamp(rng),
        "score": rng.choice(
            [0.5, 0.5, 0.5, rng.random(), rng.random(), 0.25, edge_case_score]
        ),
        "prediction": (
            0.0 if model == "007" else rng.choice([None, -1.0, 0.5, *[0.0, 1.0] * 6])
        ),
        "label": 1 if model == "Tuned" else rng.choice([None, None, 2, 0, 0, 0, 1, 1]),
    }


def _random_reply(rng: random.Random, reply_id: int) -> dict:
    replied_at = None if rng.random() < 0.1 else _random_timestamp(rng)
    response = rng.choice([None, -1, 0, 0, 1, 1, 1])
    return {
        "reply_id": reply_id,
        "id": _random_customer_id(rng),
        "replied_at": replied_at,
        "response": response,
    }


def _random_feature_vector(rng: random.Random, row_id: int) -> dict:
    label = rng.randrange(2)
    autocorrelated = [rng.gauss(label * 3, 1)]
    for _ in range(9):
        autocorrelated.append(-0.7 * autocorrelated[-1] + rng.gauss(0, 0.7))
    values = [
        0.1,
        rng.choice([0.0, -0.0]),
        rng.choice([-2.0, 0.0, -0.0, 2.0, 4.0]),
        rng.choice([-0.5, 3.0]),
        4.0 if row_id == 299 else float(row_id % 4),
        1e9 + rng.randrange(6),
        1e-8 * autocorrelated[0],
        *autocorrelated,
        *(float(rng.randrange(i + 2)) for i in range(23)),
    ]
    if row_id < 30:
        invalid_vectors = [
            [*values[:-1], x] for x in (None, math.nan, math.inf, -math.inf)
        ]
        values = rng.choice(
            [None, [], values[:39], [*values, 1.0, None], *invalid_vectors]
        )
    return {
        "id": row_id,
        "label": rng.choice([None, 2, *[label] * 20]),
        "features": values,
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
