"""Test data builders. All people, card numbers and corrupted text are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.sources.schemas import RECORD_SCHEMA, TABLE_SCHEMAS, TRANSACTION_SCHEMA

TRANSACTION_VALUES = {
    "trans_date_trans_time": "2024-03-09 23:15:00",
    "cc_num": 9900000000000001,
    "merchant": "Quill & Co",
    "category": "fuel_pos",
    "amt": 42.5,
    "first": "Ula",
    "last": "Brex",
    "gender": "F",
    "street": "1 Fen Row",
    "city": "Vexby",
    "state": "QA",
    "zip": 11111,
    "lat": 40.0,
    "long": -100.0,
    "city_pop": 999,
    "job": "Tutor, canal",
    "dob": "1990-03-09",
    "trans_num": "t0",
    "unix_time": 1710026100,
    "merch_lat": 41.0,
    "merch_long": -100.0,
    "is_fraud": 0,
}

# Daylight saving time starts in New York the next day, when clocks skip from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 9)
CATEGORIES = [
    "fuel_pos",
    "shopping_net",
    "misc_net",
    "FUEL_POS",
    "fuel_pos ",
    "",
    "Unknown",
    None,
]
MERCHANTS = ["Quill & Co", 'Zed, "Ltd"', "Café", "Café", "～", "\U0001f6d2", None]
INVALID_FIELD_OVERRIDES = [
    {"trans_date_trans_time": text}
    for text in (
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10 01:00:00\n",
    )
] + [
    {name: value}
    for name, values in {
        "amt": [None, math.nan, math.inf, 0.0, -0.0, -3.0, -0.5],
        "lat": [None, math.nan, 90.0, 90.0001],
        "merch_long": [-180.0, 181.0],
        "cc_num": [None],
        "is_fraud": [None, -1],
        "dob": [None, "1981-02-29", "1990-3-9", "2030-01-01"],
        "city_pop": [None, 0, -1],
        "zip": [None],
        "gender": [None, "f"],
    }.items()
    for value in values
]


def make_transaction(row_id=0, **overrides):
    return {"row_id": row_id, **TRANSACTION_VALUES, **overrides}


def make_record(**overrides):
    return {
        **{name: TRANSACTION_VALUES[name] for name in RECORD_SCHEMA.names},
        **overrides,
    }


def make_request(
    request_id, body, endpoint="single", received_at=START_TIME + timedelta(days=30)
):
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "received_at": received_at,
        "endpoint": endpoint,
        "body": payload,
    }


def delivery(delivery_id, trans_num, time, delay=timedelta(0), **overrides):
    record = make_record(trans_date_trans_time=time, dob=date(1990, 3, 9))
    return {
        "delivery_id": delivery_id,
        "arrived_at": time + delay,
        "trans_num": trans_num,
        **record,
        **overrides,
    }


def make_csv_line(**overrides):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [7, *(make_transaction(**overrides)[name] for name in TRANSACTION_SCHEMA.names)]
    )
    return buffer.getvalue()


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir, **rows_by_table):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


class IncrementalTables:
    """A copy of the input tables in which txn_feed and api_requests initially contain only half of their rows."""

    def __init__(self, data_dir, output_dir, in_arrival_order=True):
        self.path, self._rest = str(output_dir), {}
        for name in TABLE_SCHEMAS:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            (output_dir / f"{name}.parquet").mkdir(parents=True)
            if name in ("txn_feed", "api_requests"):
                table, midpoint = (
                    table.sort_by(table.column_names[0]).sort_by(table.column_names[1]),
                    len(table) // 2,
                )
                table, remaining = (
                    (table[:midpoint], table[midpoint:])
                    if in_arrival_order
                    else (table[1::2], table[::2])
                )
                self._rest[output_dir / f"{name}.parquet" / "rest.parquet"] = remaining
            pq.write_table(table, output_dir / f"{name}.parquet" / "first.parquet")

    def add_the_rest(self):
        for path, table in self._rest.items():
            pq.write_table(table, path)


def edge_case_tables():
    rng = random.Random(5)
    feed = _edge_case_feed(rng)
    return {
        "txn_train": _edge_case_transactions(rng, 420, range(200)),
        "txn_test": _edge_case_transactions(rng, 120, range(190, 260), unix_time=None),
        "csv_lines": _edge_case_csv_lines(rng),
        "api_requests": _edge_case_requests(rng),
        "txn_feed": feed,
        "model_scores": _edge_case_scores(rng),
        "cv_scores": _edge_case_fold_scores(rng),
    }


def _random_purchase(rng):
    """Generate a purchase. One card is a hot key with half of all rows; another has a constant amount."""
    card = rng.choice([1, 1, 1, 1, 2, 3, 4, rng.randrange(5, 40)])
    return {
        "cc_num": 9900000000000000 + card,
        "amt": (
            9.99
            if card == 2
            else rng.choice([100.0, 500.0, round(rng.lognormvariate(4, 1.2), 2)])
        ),
        "category": rng.choice(CATEGORIES),
        "merchant": rng.choice([*MERCHANTS, f"Shop {rng.randrange(200)}"]),
        "state": rng.choice(["QA", "QB", "QC"]),
        "gender": rng.choice("FM"),
        "city_pop": rng.randrange(10_000),
        "merch_lat": round(rng.uniform(35, 45), 3),
        "merch_long": round(rng.uniform(-105, -95), 3),
    }


def _random_timestamp(rng, half_hour_offsets):
    """Sample from a 30-minute grid, so ties and gaps of exactly 30 minutes, 1 hour and 24 hours are common."""
    return START_TIME + timedelta(minutes=30 * rng.choice(half_hour_offsets))


def _edge_case_transactions(rng, num_base_rows, half_hour_offsets, **overrides):
    rows = []
    for i in range(num_base_rows):
        values = {
            **_random_purchase(rng),
            "trans_date_trans_time": _random_timestamp(
                rng, half_hour_offsets
            ).isoformat(rng.choice(" T")),
            "dob": str(date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))),
            "trans_num": f"t{i}",
            "is_fraud": int(rng.random() < 0.1),
        }
        rows.append(
            {
                **values,
                **(
                    INVALID_FIELD_OVERRIDES[i]
                    if i < len(INVALID_FIELD_OVERRIDES)
                    else {}
                ),
                **overrides,
            }
        )
    for row in rows[::9]:
        iso_timestamp = (row["trans_date_trans_time"] or "").replace(" ", "T") or None
        rows += [
            row,
            {**row, "trans_date_trans_time": iso_timestamp},
            {**row, "job": None},
        ]
    row_ids = rng.sample(range(-50, 2000), len(rows))
    return [make_transaction(row_id, **row) for row_id, row in zip(row_ids, rows)]


def _edge_case_csv_lines(rng):
    valid = make_csv_line()
    lines = [
        None,
        "",
        ",trans_date_trans_time,cc_num",
        valid,
        valid,
        valid + ",",
        valid[:60],
        valid[:-1] + '"0',
        "," * 22,
    ]
    lines += [make_csv_line(**_random_purchase(rng)) for _ in range(20)]
    lines += [
        make_csv_line(amt=text)
        for text in ("1e3", "1e999", "NaN", " 5", "$5", "5,0", ".5", "5d")
    ]
    lines += [make_csv_line(zip=text) for text in ("+7", "7.0", 2**31)]
    return [
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _edge_case_requests(rng):
    def random_record():
        overrides = rng.choice(
            [{}] * 8 + [{"amt": "12.5"}, {"state": 12}, {"lat": 91}, {"city_pop": 5.0}]
        )
        return make_record(
            **{
                **_random_purchase(rng),
                "trans_date_trans_time": str(_random_timestamp(rng, range(300))),
                **overrides,
            }
        )

    bodies = [("single", random_record()) for _ in range(30)]
    bodies += [
        ("batch", {"transactions": [random_record() for _ in range(size)]})
        for size in (1, 3, 40)
    ]
    bodies += [("single", text) for text in (None, "", "[]", "{}", '{"amt": 1', "7")]
    bodies += [
        ("batch", {"transactions": value})
        for value in ([], "none", [None, 3, [], random_record()])
    ]
    bodies += [("other", random_record()), bodies[0]]
    return [
        make_request(
            request_id, body, endpoint, START_TIME + timedelta(days=5 + request_id % 3)
        )
        for request_id, (endpoint, body) in enumerate(bodies)
    ]


def _edge_case_feed(rng):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [timedelta(0)] * 4 + [
        timedelta(minutes=45),
        timedelta(hours=13),
        day,
        day + microsecond,
        -microsecond,
    ]
    overrides = [{}] * 30 + [
        {name: None}
        for name in ("cc_num", "amt", "trans_date_trans_time", "merch_lat", "dob")
    ]
    overrides += [
        {"amt": math.nan},
        {"amt": math.inf},
        {"amt": -1.0},
        {"lat": 999.0},
        {"dob": date(2005, 1, 1)},
    ]
    # Sampling trans_num with replacement creates duplicate keys whose other fields differ, including event time.
    return [
        delivery(
            delivery_id,
            rng.choice([None] + [f"t{rng.randrange(600)}"] * 40),
            _random_timestamp(rng, range(240)),
            rng.choice(delays),
            **{**_random_purchase(rng), **rng.choice(overrides)},
        )
        for delivery_id in rng.sample(range(500), 500)
    ]


def _score(rng, label):
    if rng.random() < 0.1:
        return rng.choice([None, math.nan, -1.0, 0.0, 1.0])
    return round(rng.betavariate(4 if label == 1 else 1, 3), 2)


def _edge_case_scores(rng):
    rows = []
    for i in range(0, 640, 2):
        label, split = rng.choice([0] * 12 + [1, 1, 1, None]), rng.choice(
            ["validation", "test"]
        )
        models = (
            ["boosted", "leafwise", "forest"]
            + ["no frauds"] * (label == 0)
            + ["only frauds"] * (label == 1)
        )
        models += ["no test frauds"] * (label == 0 or split == "validation")
        base_row = {"trans_num": f"t{i}", "split": split, "is_fraud": label}
        rows += [
            {**base_row, "model": model, "probability": _score(rng, label)}
            for model in models
        ]
    return rows + rows[::7]


def _edge_case_fold_scores(rng):
    rows = []
    for i in range(400):
        label, fold = int(rng.random() < 0.2), 1 + i % 5
        base_row = {"trans_num": f"c{i}", "fold": fold, "is_fraud": label}
        tied_score = _score(rng, label)
        rows += [
            {**base_row, "config": config, "probability": tied_score}
            for config in ("untuned", "twin")
        ]
        configs = ["tuned"] * (fold != 5 or label == 0) + ["one fold"] * (fold == 2)
        rows += [
            {**base_row, "config": config, "probability": _score(rng, label)}
            for config in configs
        ]
    return rows + rows[::7]
