"""Edge-case rows for the standard tables. All data, including chat messages and malformed files, is synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.columns import READING_COLUMNS
from millwright.sources.tables import SCHEMAS
from tests.support import (
    HEADER_LINE,
    make_csv_record,
    make_timestamp,
    make_raw_line,
    make_reading,
)

BASE_ID = 900_000_000
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
WRENCH_EMOJI = "\N{WRENCH}"

_NUMBERS = [
    "+41.5",
    ".5",
    "7.",
    "415E-1",
    "-0",
    "1,5",
    "41.5d",
    "inf",
    "1e999",
    "0x1p3",
    "1e",
    ".",
    "-3",
    "1 2",
]
_IDS = [
    "12.0",
    "12e0",
    "120e-1",
    "12.5",
    "9223372036854775807",
    "9223372036854775808",
    "0",
    "-5",
    " n/a ",
]
_CELL_OVERRIDES = [
    *({"torque_nm": cell} for cell in _NUMBERS),
    *({"udi": cell} for cell in _IDS),
    {"tool_wear_min": "\N{ARABIC-INDIC DIGIT THREE}"},
    {"product_id": f"\tm77{NO_BREAK_SPACE}", "product_type": " m", "twf": "1.0"},
    {"product_id": "M77\nX"},
    {"product_type": "L", "machine_failure": "2"},
    dict.fromkeys(READING_COLUMNS),
]
_RAW_LINES = [
    make_raw_line(
        BASE_ID + index,
        delivery_id=BASE_ID + index // 2,
        exported_at=make_timestamp(2, 23),
        **overrides,
    )
    for index, overrides in enumerate(_CELL_OVERRIDES)
]

_READINGS = [
    make_reading(BASE_ID, torque_nm=math.inf, air_temperature_k=math.nan),
    make_reading(BASE_ID + 1, **dict.fromkeys(READING_COLUMNS[2:])),
    make_reading(BASE_ID + 2, machine_failure=1, twf=1, hdf=1, tool_wear_min=None),
    make_reading(BASE_ID + 3, product_type="odd", machine_failure=None),
    make_reading(
        BASE_ID + 4,
        product_type="odd",
        machine_failure=2,
        tool_wear_min=-4,
        torque_nm=50.0,
    ),
    make_reading(-1500, product_type=""),
    make_reading(0, rotational_speed_rpm=1400, torque_nm=30.0),
]

CSV_FILES = {
    "blank.csv": f"{BYTE_ORDER_MARK}\r\n \n",
    "nothing.csv": "",
    "header_only.csv": HEADER_LINE,
    "cut_header.csv": f'"{HEADER_LINE}\n{make_csv_record(1)}\n',
    "cut_record.csv": f'{HEADER_LINE}\n{make_csv_record(1)}\n"4""1',
    "overlong.csv": f"{HEADER_LINE}\n{make_csv_record(1)},\n",
    "overlong_and_incomplete.csv": "UDI\n1,2\n",
    "short.csv": f'{HEADER_LINE}\n{make_csv_record(1)}\n2,M2\n""\n',
    "lower_case.csv": f"{HEADER_LINE.replace('UDI', 'udi')}\n{make_csv_record(1)}\n",
    "twice.csv": f"{HEADER_LINE}, Type \n{make_csv_record(1)},x\n{make_csv_record(1)},x\n",
    "indexed.csv": f"{BYTE_ORDER_MARK}\r\n,UNNAMED: 0,{HEADER_LINE}\r\n0,0,{make_csv_record(1)}\r\n\r\n1,1,{make_csv_record(1)}",
    "quoted.csv": f'"Re,mark",{HEADER_LINE}\n"a ""b"",\r\n\nc",{make_csv_record(1)}\n5" pipe\r2,{make_csv_record(2)}\n',
    "extra_differs.csv": f"{HEADER_LINE},Remark\n{make_csv_record(1)},a\n{make_csv_record(1)},b\n",
    "extra_empty.csv": f'{HEADER_LINE},Remark\n{make_csv_record(1)},""\n',
    "mismatch.csv": f"{HEADER_LINE}\n{make_csv_record(1, hdf=1)}\n",
    "long_cell.csv": f'{HEADER_LINE},Remark\n{make_csv_record(1)},"'
    + 'say ""no"",' * 9000
    + '"\n',
}

MANUALS = {
    "no_TITLE_v2b.md": "Only text about a zyzzyva sensor.\r\rAnd more.",
    "blank.md": f" \n{NO_BREAK_SPACE}",
    "shouting.MD": "# Ignored\n\nNot Markdown by name.",
    "headings.md": (
        "preface\n## First\nbody\n#no heading\n####### nor this\n#  \n"
        f"#{NO_BREAK_SPACE}Late HDF title \n## Empty\n## First\n```\n# fenced\n```\nend\N{LINE SEPARATOR}# still text"
    ),
    "only_headings.md": "# One\n## Two",
    "_.md": "a b c",
    "unbroken.md": f"# Long\n{WRENCH_EMOJI * 2500} tail\n \n\t\nnext paragraph",
    "exact.md": "# Exact\n"
    + "x" * 599
    + "\n\n\n"
    + "y" * 599
    + "\n\n"
    + "z" * 1200
    + " w",
    "wordy.md": "# Wordy\nshort\n\n"
    + f"turn the{NO_BREAK_SPACE} \tspindle\n" * 190
    + "\nlast",
    **{
        f"copy_{index}.md": "# Copy\n## OSF and TWF\nThe zyzzyva sensor drifts."
        for index in range(7)
    },
}

_TEXTS = [
    None,
    f" {NO_BREAK_SPACE}\n",
    f"GOOD{NO_BREAK_SPACE}Morning !.",
    "hello\nsensor",
    "asterisk",
    "one two three",
    "zyzzyva sensor",
    "Is osf worse than TWF or hdf?",
    "mlp of  QQQ",
    "MLP of qqq",
    "sensor " + WRENCH_EMOJI * 1493,
    "sensor " + WRENCH_EMOJI * 1494,
]
_PREDICTIONS = [
    {"model_name": "100%s", "failure_probability": 0.12345, "threshold": 0.0625},
    {"model_name": "tie", "failure_probability": 0.5, "threshold": 0.5},
    {"model_name": "broken", "failure_probability": math.nan, "threshold": 0.5},
]
_MESSAGES = [
    {
        "message_id": BASE_ID + index,
        "session_id": BASE_ID,
        "sent_at": make_timestamp(3, index),
        "message_text": text,
        "prediction": _PREDICTIONS[index % 3],
    }
    for index, text in enumerate(_TEXTS)
]
_REQUESTS = [
    {
        "request_id": BASE_ID + index,
        "session_id": BASE_ID,
        "requested_at": make_timestamp(3, hour),
        **features,
    }
    for index, (hour, features) in enumerate(
        [
            (1, {"product_type": "L"}),
            (
                1,
                {
                    "product_type": " m",
                    "torque_nm": 12345.25,
                    "tool_wear_min": math.inf,
                },
            ),
            (
                6,
                {
                    "torque_nm": -0.04,
                    "rotational_speed_rpm": 2.0,
                    "torque_speed": math.nan,
                },
            ),
        ]
    )
]
_SCORES = [
    {"udi": udi, "model_id": BASE_ID + model_offset, "holdout": holdout, "score": score}
    for model_offset, holdout, scores in [
        (0, "validation", (0.05, 0.95)),
        (1, "validation", (0.25, 0.25)),
        (2, "test", (math.inf, -3.0)),
        (3, "test", (0.3, None)),
    ]
    for udi, score in zip((BASE_ID, BASE_ID + 2), scores)
]

EDGE_CASE_ROWS = {
    "csv_exports": [
        {"file_name": name, "file_text": text} for name, text in CSV_FILES.items()
    ],
    "raw_readings": _RAW_LINES * 2,
    "reading_history": [
        row | {"batch_id": BASE_ID + index} for index, row in enumerate(_READINGS)
    ],
    "products": _READINGS,
    "observations": [
        *_READINGS,
        make_reading(BASE_ID + 10, product_id=None),
        make_reading(BASE_ID + 11),
    ],
    "failures": [*_READINGS, make_reading(BASE_ID + 10), make_reading(BASE_ID + 12)],
    "model_registry": [
        {
            "model_id": BASE_ID,
            "model_name": "edges",
            "model_kind": "classifier",
            "threshold": math.nan,
        },
        {
            "model_id": BASE_ID + 1,
            "model_name": "constant",
            "model_kind": "detector",
            "threshold": 0.25,
        },
        {
            "model_id": BASE_ID + 2,
            "model_name": "one class",
            "model_kind": "detector",
            "threshold": -3.0,
        },
    ],
    "model_scores": _SCORES * 2,
    "scoring_requests": _REQUESTS * 2,
    "manual_files": [
        {"file_name": name, "file_text": text} for name, text in MANUALS.items()
    ],
    "chat_messages": _MESSAGES * 2,
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    """Copy the standard tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            f"{target_dir}/{name}.parquet",
        )
