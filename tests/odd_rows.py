"""Landing tables in which nearly every row is an edge case. All values, including malformed JSON, are synthetic."""

import json
import random
from pathlib import Path

from specyard.schemas import NARROW_OPTIONAL_COLUMNS
from tests.support import timestamp_at, make_response_row, write_tables

MAKES = [
    "Alder",
    "Alder",
    "Alder",
    "ALDER",
    " Al-der",
    "Birch Ñ",
    "birchñ",
    "Cedar",
    "",
    " - ",
    "\U0001f3c1",
    "\uffee",
]
WEIGHTS = [
    "142.5 kg (314.2 pounds)",
    "150.0 kg (330.7 pounds)",
    "1425.0 kg (314.2 pounds)",
    " 99.9 kg (220.2 pounds)\t",
    "142.5",
    "1.425e2 kg",
    "142.5kg",
    "142,5 KG",
    "1,200.0kg",
    "1,2,345 Pounds",
    "314.2 pounds",
    "about 7. kg",
    ". kg",
    "NaN kg",
    "Infinity",
    "-3 kg",
    "0 kg",
    "12f kg",
    "0x10",
    "inf",
    "142.5\xa0kg",
    ".5  kg",
    "n/a",
    " ",
    "",
]
VALUES_BY_COLUMN = {
    "make": MAKES,
    "model": [
        "Swift 125",
        "Swift 125",
        "swift-125",
        "Swft 125",
        "Sift 125",
        "Swift 250",
        'Rider\'s "Ñandú"',
        "",
        "a",
        "b",
    ],
    "year": [
        *["2019"] * 8,
        "2015",
        "2022",
        " 2019 ",
        "+2019",
        "2019.",
        "2019.7",
        ".5",
        "-3.9",
        "2e3",
        "99999999999",
        "",
    ],
    "type": ["Scooter"] * 4 + ["Trail", "scooter", ""],
    "dry_weight": WEIGHTS + WEIGHTS[:2] * 15,
    "total_weight": WEIGHTS,
    "displacement": [
        "124.0 ccm (7.57 cubic inches)",
        "7.57 ccm (124.0 cubic inches)",
        "250",
        "125ccm",
        "0",
    ],
    "power": [
        "24.6 HP (18.1  kW)) @ 8250 RPM",
        "11 HP (8 kW) @ 1234567 RPM",
        "9.5",
        "(1.kW) (2.5 kW) @ 5 RPM",
    ],
    "torque": ["23.5 Nm (17.3 ft.lbs) @ 6000 RPM", "23.5 nm @ 6000 rpm"],
    "bore_stroke": [
        "72.0 x 61.2 mm (2.8 x 2.4 inches)",
        " 72 x 61 mm",
        "72.0x61.2 mm",
        "",
    ],
    "compression": ["10.4:1", " 9:1\n", "10.4:10", ""],
    "engine": ["Single", "Twin", ""],
    "front_tire": [
        "140/75-17 ",
        "180/55-ZR17 58W",
        "90/90 - 21",
        "3.50-18",
        "3.5-180",
        "22x5-12",
        "120/70-17\nM",
        " ",
    ],
    "rear_tire": ["150/60B18", "1500/60-18", ""],
    "wheelbase": ["1420 mm (55.9 inches)", "1,420 mm", "1420 mm (5.9 inches)"],
    "rear_brakes": [
        "Drum",
        'a|b\\N\t"c",\r\n\\012\rd\n',
        "\\N",
        "None",
        "é" * 129,
        "x" * 256,
    ],
}
EDGE_CASE_JSON_VALUES = [
    None,
    0,
    0.0,
    2019,
    1.5,
    -7,
    False,
    True,
    "0",
    "false",
    "[]",
    "'quoted",
    ':"',
    [],
    {},
    [0, "1"],
    {"b": "0", "a": 0},
]
UNDECLARED_KEY_VALUES = {
    "seats": [1, 2, None],
    "serial": [1, 2**63 - 1, 2**63],
    "abs": [True, False],
    "service.interval": ["6000", "a`b"],
    "colour options": ["red", ["red"], 3],
    "MAKE": ["shouted"],
    "line_id": [5],
    "never": [None],
}
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[",
    '[{"make": "Al',
    '{"make": "Al',
    '["error"]',
    '"error"',
    "[null]",
    "[[{}]]",
    '[{}, "x"]',
    "<html>",
    '[{"make": "Alder"}] trailing',
    '[{"make": "Alder"}][{}]',
    "{},{}",
    "[{'make': 'Alder'}]",
    '[{"make": "a\tb"}]',
    "17",
]


def _random_spec(rng: random.Random) -> dict:
    return {
        column: rng.choice(options)
        for column, options in VALUES_BY_COLUMN.items()
        if rng.random() < 0.9
    }


def _random_json_record(rng: random.Random) -> dict:
    if rng.random() < 0.05:
        return {}
    record = _random_spec(rng)
    record.update(
        {
            column: rng.choice(EDGE_CASE_JSON_VALUES)
            for column in rng.sample(sorted(VALUES_BY_COLUMN), 2)
        }
    )
    record.update(
        {
            key: rng.choice(options)
            for key, options in UNDECLARED_KEY_VALUES.items()
            if rng.random() < 0.1
        }
    )
    return record


def _random_json_array(rng: random.Random, indent: int | None = None) -> str:
    if rng.random() < 0.3:
        return rng.choice([*MALFORMED_PAYLOADS, '{"error": "busy"}'])
    records = [
        _random_json_record(rng) for _ in range(rng.choice([0, 0, 1, 2, 5, 15]))
    ] * rng.choice([1, 2])
    return json.dumps(records, indent=indent, ensure_ascii=rng.random() < 0.5)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_timestamp():
        return timestamp_at(rng.choice([0, 0, 4.999, 5, 59.999, 60, 61, 2000, 50000]))

    def random_run_id():
        return rng.choice([1, 2, 3, 5, 2**40])

    specs = [_random_spec(rng) for _ in range(250)]
    specs += [
        {**rng.choice(specs[:20]), "starter": rng.choice([None, None, "", "Kick"])}
        for _ in range(150)
    ]
    responses = [
        make_response_row(
            i,
            rng.choice([_random_json_array(rng)] * 6 + ["[]", "[]", None]),
            make=rng.choice(MAKES),
            year=rng.choice([2014, 2015, 2018, 2019, 2019, 2022]),
            run_id=random_run_id(),
            attempt=rng.choice([1, 1, 2]),
            requested_at=random_timestamp(),
            elapsed_ms=rng.randrange(40),
            status=rng.choice([200] * 9 + [None, 404, 429]),
        )
        for i in range(200)
    ]
    file_contents = [
        *MALFORMED_PAYLOADS,
        "[]",
        "[]",
        "{}\n{}",
        *(_random_json_array(rng, rng.choice([None, 4])) for _ in range(30)),
    ]
    json_objects = [json.dumps(_random_json_record(rng)) for _ in range(120)]
    payloads = [
        None,
        *MALFORMED_PAYLOADS,
        *json_objects,
        *json_objects[:20],
        *(_random_json_array(rng) for _ in range(10)),
    ]
    narrow_specs = [
        {
            **{
                column: spec.get(column, "None") for column in ("make", "model", "type")
            },
            **{
                column: spec.get(column) or rng.choice([None] * 80 + [""])
                for column in NARROW_OPTIONAL_COLUMNS
            },
            "year": rng.choice([2019, 2019, 2019, 2016]),
        }
        for spec in rng.sample(specs, 60)
    ]
    return {
        "spec_records": [
            {
                "record_id": record_id,
                "run_id": random_run_id(),
                "fetched_at": random_timestamp(),
                **spec,
            }
            for record_id, spec in zip(
                rng.sample(range(-500, 2**33, 2**20), len(specs)), specs
            )
        ],
        "manufacturers": [
            {"make": make} for make in [*MAKES[:-1], None, "Never Asked"]
        ],
        "api_responses": _with_duplicates(rng, responses),
        "raw_files": [
            {
                "file_id": -i,
                "run_id": 1,
                "file_path": f"raw/{i}.json",
                "written_at": random_timestamp(),
                "content": content,
            }
            for i, content in enumerate(file_contents + file_contents[-5:])
        ],
        "record_lines": _with_duplicates(
            rng,
            [
                {
                    "line_id": i,
                    "run_id": random_run_id(),
                    "fetched_at": random_timestamp(),
                    "payload": payload,
                }
                for i, payload in enumerate(payloads)
            ],
        ),
        "narrow_specs": _with_duplicates(rng, narrow_specs),
        "extract_runs": [
            {
                "run_id": 1,
                "started_at": timestamp_at(0),
                "ended_at": timestamp_at(30),
                "run_state": "success",
            },
            {
                "run_id": 2,
                "started_at": timestamp_at(29.999),
                "ended_at": timestamp_at(60),
                "run_state": "success",
            },
            {
                "run_id": 3,
                "started_at": timestamp_at(0),
                "ended_at": None,
                "run_state": "success",
            },
            {
                "run_id": 4,
                "started_at": timestamp_at(0),
                "ended_at": timestamp_at(1),
                "run_state": "running",
            },
            {
                "run_id": 5,
                "started_at": timestamp_at(0),
                "ended_at": timestamp_at(1),
                "run_state": "failed",
            },
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    return write_tables(output_dir, **generate_edge_case_tables(seed))
