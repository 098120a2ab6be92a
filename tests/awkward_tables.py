"""Synthetic tables sampled from small pools of edge-case values, so that duplicate keys and nulls are common."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
NAN = float("nan")
INFINITY = float("inf")
LARGEST = 2**63 - 1

NUMBERS = ["hot"] * 6 + ["1", "2", "3", " 1", "+1", "", "S1", None]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Chat",
    "Chat",
    "chat",
    "Chat ",
    "Video",
    "",
    None,
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
]
DAYS = [
    dt.date(2025, 9, 24) + dt.timedelta(days=n)
    for n in (0, 1, 2, 4, 5, 6, 7, 7, 7, 7, 8, 11, 11, 12, 16)
]
BAD_DAYS = [
    None,
    "",
    "2025-02-30",
    "20251001",
    "2025-10-1",
    " 2025-10-01",
    "2025-10-01\n",
    "0000-01-01",
    "a/b=c%",
]
BAD_STARTS = [
    None,
    "",
    "2025100",
    "20251001",
    "2025-10-01",
    "20251301000000",
    "20251001240000",
    "20251001235960",
]
BAD_STARTS += [
    "20251001120000 ",
    "202510011200001",
    "00000101000000",
    "19700101000000",
    "19691231235959",
]
MEASURES = [1, 2, 3, 60, 900, 1800, 7200] * 4 + [0, -1, None]
BYTES = [*MEASURES, 5_000_000, 9_999_999, 60_000_000, 2_000_000_000, 10**15]
DELAYS = [
    0,
    0,
    1,
    900,
    900,
    3600,
    7200,
    7200.000001,
    7201,
    -1,
    86_400,
    604_800,
    604_801,
]
RECEIPT_NUMBERS = [
    "1",
    "1",
    "001",
    " 1 ",
    "+1",
    "2",
    "2",
    "5",
    "0",
    "-3",
    "7.0",
    "1e1",
    "N/A",
    "",
    None,
]
RECEIPT_NUMBERS += ["4095", "4097", str(2**40), str(LARGEST), str(LARGEST + 1)]
AMOUNTS = [
    "10.00",
    "10.00",
    "2.5",
    " 3.10 ",
    "-4.00",
    "1.005",
    "-1.005",
    "1e2",
    ".5",
    "0",
]
AMOUNTS += [
    "bad",
    "NaN",
    "1,200.00",
    "",
    None,
    "9999999999999999.99",
    "99999999999999999",
]


def _make_random_table(
    rng: random.Random, rows: int, **column_specs: tuple[pa.DataType, list]
) -> pa.Table:
    return pa.table(
        {
            name: pa.array(rng.choices(values, k=rows), dtype)
            for name, (dtype, values) in column_specs.items()
        }
    )


def _with_ids(id_column: str, table: pa.Table) -> pa.Table:
    return table.add_column(0, id_column, pa.array(range(len(table)), LONG))


def _with_duplicates(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table[: len(table) // 5]])


def _make_timestamp(day: dt.date, seconds: float) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=seconds)


def _make_events(rng: random.Random) -> pa.Table:
    start_times = [
        _make_timestamp(
            rng.choice(DAYS), 900 * rng.randrange(-4, 28) + rng.choice([0, 0, 1])
        )
        for _ in range(1200)
    ]
    start_strings = [
        rng.choice(BAD_STARTS) if rng.random() < 0.1 else f"{start:%Y%m%d%H%M%S}"
        for start in start_times
    ]
    events = _make_random_table(
        rng,
        len(start_times),
        msisdn=(TEXT, NUMBERS),
        ld_hour=(pa.int32(), [-1, 0, 5, 6, 11, 12, 17, 18, 23, 24, None]),
        application=(LONG, [1, 1, 2, 3, 4, 5, 99, -7, None]),
        time_cnt=(LONG, MEASURES),
        duration_sec=(LONG, MEASURES),
        dw_byte=(LONG, BYTES),
        ul_kbyte=(LONG, MEASURES),
    )
    events = _with_duplicates(
        events.add_column(1, "starttime", pa.array(start_strings, TEXT))
    )
    load_times = [
        start + dt.timedelta(seconds=rng.choice(DELAYS))
        for start in (start_times * 2)[: len(events)]
    ]
    return events.append_column("loaded_at", pa.array(load_times, TIME))


def _make_models(rng: random.Random) -> pa.Table:
    def make_classifier_head(name: str, classes: list[str], scale: float) -> dict:
        class_weights = [[rng.gauss(0, scale) for _ in range(64)] for _ in classes[1:]]
        return {
            "model_name": name,
            "task": "features",
            "img_size": 224,
            "classes": classes,
            "conv_weight": [],
            "conv_bias": [],
            # The first and last classes share weights, so their scores always tie.
            "head_weight": sum([*class_weights, class_weights[0]], []),
            "head_bias": [0.5] * len(classes),
        }

    weight_fields = [
        (name, pa.list_(pa.float32()))
        for name in ("conv_weight", "conv_bias", "head_weight", "head_bias")
    ]
    fields = [
        ("model_name", TEXT),
        ("task", TEXT),
        ("img_size", pa.int32()),
        ("classes", pa.list_(TEXT)),
        *weight_fields,
    ]
    heads = [
        make_classifier_head("head_v1", ["b", "a", "A"], 0.1),
        make_classifier_head("head_v3", ["A", "a", "b", "c"], 500),
    ]
    return pa.Table.from_pylist(heads, pa.schema(fields))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every table as Parquet, except those that hold raw files."""
    rng = random.Random(seed)
    loaded_at_spec = (
        TIME,
        [
            _make_timestamp(day, seconds)
            for day in [dt.date(2025, 9, 14), *DAYS]
            for seconds in (0, 1, 9000)
        ],
    )
    line_key_specs = {
        "location_id": (LONG, [1, 1, 1, 2, 3, None]),
        "sales_date": (pa.date32(), [*DAYS, None]),
        "running_no": (TEXT, RECEIPT_NUMBERS),
        "product_code": (TEXT, ["A", "A", "A", "B", "a", "A ", "", None]),
    }
    integers = [0, 1, 3, 3, -2, LARGEST, -LARGEST - 1, None]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    vectors += [None, [], [0.0] * 64, [1.0] * 63, [1.0] * 65]
    vectors += [
        [1.0] * 63 + [invalid_value]
        for invalid_value in (None, NAN, INFINITY, -INFINITY)
    ]
    tables_to_duplicate = {
        "app_usage_daily": _make_random_table(
            rng,
            900,
            mobile_no=(TEXT, NUMBERS),
            subscription_identifier=(
                TEXT,
                ["S1"] * 4 + ["S2", "S3", "s1", "1", "", None],
            ),
            partition_date=(TEXT, [str(day) for day in DAYS] * 3 + BAD_DAYS),
            **{f"category_level_{n}": (TEXT, NAMES) for n in range(1, 5)},
            **dict.fromkeys(["count_trans", "duration"], (LONG, MEASURES)),
            **dict.fromkeys(
                ["total_byte", "download_byte", "upload_byte"], (LONG, BYTES)
            ),
            loaded_at=loaded_at_spec,
        ),
        "app_categories": _make_random_table(
            rng,
            15,
            application_id=(LONG, [1, 2, 3, 4, 5, 6, None]),
            **dict.fromkeys(
                ["application_name", "level_1", "level_2", "level_3", "level_4"],
                (TEXT, NAMES),
            ),
            priority=(TEXT, ["1", "2", "10", "", None, None]),
            updated_at=(TIME, [dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), None]),
        ),
        "sales_detail": _make_random_table(
            rng,
            500,
            **line_key_specs,
            total_amount=(TEXT, AMOUNTS),
            loaded_at=loaded_at_spec,
        ),
        "sales_promotion": _make_random_table(
            rng,
            600,
            **line_key_specs,
            discount_amount=(TEXT, AMOUNTS),
            loaded_at=loaded_at_spec,
        ),
        "bills": _with_ids(
            "bill_id",
            _make_random_table(
                rng,
                300,
                **dict.fromkeys(
                    ["location_id", "quantity", "unit_cost"], (LONG, integers)
                ),
                **dict.fromkeys(
                    ["price", "discount_pct"],
                    (pa.float64(), [0.0, 12.5, 100.0, 150.0, -3.0, NAN, None]),
                ),
                **dict.fromkeys(["amount_due", "amount_paid"], (LONG, integers)),
            ),
        ),
        "training_history": _make_random_table(
            rng,
            100,
            run_id=(LONG, range(40)),
            epoch=(pa.int32(), range(1, 5)),
            val_acc=(pa.float64(), [0.0, 0.5, 0.5, 0.7, NAN, None]),
        ),
    }
    people = _make_random_table(
        rng,
        60,
        mobile_no=(TEXT, ["hot", "2", "9", "", None]),
        sex=(TEXT, ["female", "female", "Female", "female ", "male", None]),
        age=(LONG, [-1, 24, 25, 26, 40, None]),
        height=(LONG, [150, 151, 169, 170, None]),
        weight=(LONG, [39, 40, 50, 51, None]),
    )
    labelled_features = _make_random_table(
        rng,
        200,
        split=(TEXT, ["train", "train", "val", "val", "Val", None]),
        class_name=(TEXT, ["A", "a", "b", "c", "unknown", None]),
        features=(pa.list_(pa.float32()), vectors),
    )
    tables = {
        **{
            name: _with_duplicates(table) for name, table in tables_to_duplicate.items()
        },
        "usage_events": _make_events(rng),
        "people": _with_ids("person_id", people),
        "labelled_features": _with_ids("item_id", labelled_features),
        "model_checkpoints": _make_models(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
