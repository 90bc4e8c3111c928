"""Generate a small dataset of edge cases.

All data is synthetic, including the malformed text. The data is skewed: one sensor has a third of the
readings and one row is duplicated hundreds of times. It also has null and empty keys, values and
timestamps exactly on boundaries, and arrival times that are out of message id order.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from loamflow import schemas
from loamflow.operators.requests import ROUTES
from loamflow.plans import dataset
from tests.support import make_arrow_table, reading, make_weather_document

START_TIME = datetime.datetime(2024, 2, 10, tzinfo=datetime.UTC)
ARCHIVE_DAYS, FEED_DAYS = range(60), range(55, 72)

SITES = ["5000", "5000", "5000", "7", " 7", "", "Ö'\"x", "\U0001f331", "￦"]
PROBES = ["1000001", "1000001", "2", ""]
MEASURES = {
    "%VWC": ["Moisture at 10cm", "ch2 MOISTURE 030 CM", "1000cm 5  cm"],
    "°C": ["Temperature at 10cm", "Temperature at 20cm"],
    "µS/cm": ["Salinity"],
    "μS/cm": ["Salinity"],
}
NONSTANDARD_UNITS = ["%vwc", "%VWC ", "", "μm"]
THRESHOLDS = ["12.5", "37.5", "40", "0", "100"]
EDGE_VALUES = [
    *THRESHOLDS,
    "-0.0",
    "+19",
    "19.0",
    " 24.5 ",
    "2.25e1",
    ".5",
    "7.",
    "-999.0",
    "6553.5",
]
BAD_VALUES = [
    "",
    "NaN",
    "Infinity",
    "21,5",
    "1e999",
    "1d",
    "0x10",
    "\t3",
    "3\n",
    "٣",
    "1_0",
    ".",
    "e5",
]
BAD_TIMES = [
    "",
    "2024-03-01",
    "2024-02-30T06:00:00+11:00",
    "2024-03-01T24:00:00",
    "2024-03-01T23:59:60Z",
    "2024-03-01T06:00:00+18:01",
    "2024-03-01T06:00:00+1100",
    "2024-03-01T06:00:00.1234567",
    "2024-03-01T06:00:00Z\n",
    "2024-03-01t06:00:00",
    "0000-01-01T00:00:00",
]
BAD_DATES = ["", "2024-04-31", "2024-4-7", "07/04/2024", "2024-04-07 ", "0000-01-01"]
BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "ping",
    '[{"sensor_data": {"id": "1"}}]',
    "{'sensor_data': {}}",
]


def _random_local_time(rng: random.Random, days: range, step_minutes: int) -> str:
    if rng.random() < 0.02:
        return rng.choice(BAD_TIMES)
    timestamp = START_TIME + datetime.timedelta(
        days=rng.choice(days), minutes=rng.randrange(0, 1440, step_minutes)
    )
    timestamp += datetime.timedelta(
        microseconds=rng.choice([0] * 12 + [1, -1, 500_000])
    )
    tz = datetime.timezone(
        datetime.timedelta(hours=rng.choice([11, 11, 10, 0, -9.5, 18]))
    )
    text = (
        timestamp.astimezone(tz).isoformat(rng.choice("TT ")).replace(".500000", ".5")
    )
    return text.replace("+00:00", rng.choice(["Z", "", "-00:00"]))


def _random_reading(rng: random.Random, days: range) -> dict:
    common_fields = {
        "id": str(rng.randrange(3_000)),
        "site_name": rng.choice(["North", "north ", 'a"b\\c']),
    }
    if rng.random() < 1 / 3:
        time = _random_local_time(rng, days, 10)
        # The hot-key sensor reports a constant value for days at a time, first dry and then wet.
        value = (
            rng.uniform(5, 45) if time[8:10] > "20" else 10 + 16 * int(time[8:9] or 0)
        )
        return reading(
            round(value, 2),
            time,
            site_id="5000",
            probe_id="1000001",
            probe_measure="Busy 5cm",
            **common_fields,
        )

    unit = rng.choice(["%VWC", "%VWC", *MEASURES])
    value = rng.choices(
        [round(rng.uniform(5, 45), 1), rng.choice(EDGE_VALUES), rng.choice(BAD_VALUES)],
        [15, 4, 1],
    )[0]
    row = reading(
        value,
        _random_local_time(rng, days, 720),
        site_id=rng.choice(SITES),
        probe_id=rng.choice(PROBES),
        probe_measure=rng.choice(MEASURES[unit]),
        unit=rng.choice(NONSTANDARD_UNITS) if rng.random() < 0.03 else unit,
        json_featuretype=rng.choice(
            ["reading"] * 8 + ["two\r\nlines \x00", "long " * 300]
        ),
        **common_fields,
    )
    return {name: None if rng.random() < 0.02 else text for name, text in row.items()}


def _random_weather(rng: random.Random) -> dict:
    temperature = round(rng.uniform(5, 30), 1)
    rain = rng.choice([0.0, 0.0, 0.9, 1, 12.3, 95.0])
    document = make_weather_document(temperature, rain, et0=rng.randrange(8))
    document["daily"]["weather_code"] = [3]
    if rng.random() < 0.25:
        malformed_array = rng.choice(
            [[], [None], None, ["1.5"], [2.5, "x"], [[1]], "[1.5]", 7, {"a": 1}]
        )
        document["daily"][rng.choice(schemas.WEATHER_VARIABLES)] = malformed_array
    if rng.random() < 0.2:
        field = rng.choice(
            ["latitude", "utc_offset_seconds", "timezone", "daily_units", "daily"]
        )
        document[field] = rng.choice(["12", "", 3, 1.5, True, [1, "a"], {"time": 5}])
    return document


def _serialize_with_corruption(
    rng: random.Random, document: dict, corruption_rate: float
) -> str | None:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() >= corruption_rate:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [*BAD_JSON, truncated, text + "}", text + text, f"{text}, {text}", text + " x"]
    )


def _random_response(rng: random.Random, day_offset: int) -> dict:
    return {
        "request_date": (START_TIME + datetime.timedelta(days=day_offset)).date(),
        "fetched_at": START_TIME,
        "status_code": rng.choice([200] * 12 + [429, None]),
        "body": _serialize_with_corruption(rng, _random_weather(rng), 0.08),
    }


def _random_payload(rng: random.Random, row: dict) -> str | None:
    date = (
        rng.choice([*BAD_DATES, None, "2024-04-07"])
        if rng.random() < 0.05
        else (row["local_time"] or "")[:10]
    )
    sensor_data = row | {"date": date, "time": "06:00:00", "firmware": {"id": 4}}
    if rng.random() < 0.1:
        sensor_data[rng.choice(["soil_value", "id"])] = rng.choice(
            [11, 41.25, 30.0, True, [1, "a"], {"a": None}]
        )
    if rng.random() < 0.02:
        sensor_data = rng.choice([None, 5, "text", [sensor_data]])
    return _serialize_with_corruption(
        rng,
        {
            "sensor_data": sensor_data,
            "weather_data": rng.choice([_random_weather(rng)] * 8 + [None, 3]),
        },
        0.05,
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    def random_date() -> str:
        feed_date = str(
            (START_TIME + datetime.timedelta(days=rng.choice(FEED_DAYS))).date()
        )
        return rng.choice([feed_date] * 25 + BAD_DATES + ["0001-01-01", "9999-12-31"])

    params = {
        "route": rng.choice([*ROUTES * 3, "unit", "SITE"]),
        "site_id": rng.choice([*SITES, "' OR ''='"]),
        "probe_id": rng.choice(PROBES),
        "unit": rng.choice([*MEASURES, "%vwc"]),
        **{name: random_date() for name in ("on_date", "start_date", "end_date")},
    }
    sampled_params = {
        name: text for name, text in params.items() if rng.random() > 0.04
    }
    return {"request_id": request_id, "requested_at": START_TIME, **sampled_params}


def _random_setting(rng: random.Random, setting_id: int) -> dict:
    return {
        "setting_id": setting_id,
        "site_id": rng.choice([*SITES[:5], "elsewhere"]),
        "valid_from": (
            START_TIME + datetime.timedelta(days=rng.randrange(10, 90, 10))
        ).date(),
        "field_capacity": rng.choice([None, 0.0, 45.5]),
        "base_temperature": rng.choice([None, 8.0]),
        "dry_below": rng.choice([None, 19.0, 42.0]),
        "adequate_above": rng.choice([None, 24.5]),
    }


def _random_crop(rng: random.Random, crop_id: int) -> dict:
    constants = [
        *sorted(rng.choices([0, 90, 200, 450, 9_000], k=4)),
        *(rng.uniform(0.3, 1.2) for _ in range(4)),
    ]
    if crop_id % 3 == 0:
        constants[rng.randrange(8)] = rng.choice([None, float("nan"), float("inf")])
    return {
        "crop_id": crop_id,
        "crop_name": rng.choice(["Bean", None]),
        **dict(zip(schemas.CROP_CONSTANTS, constants)),
    }


def _random_planting(rng: random.Random, planting_id: int) -> dict:
    sown_on = (START_TIME + datetime.timedelta(days=rng.randrange(-400, 90, 30))).date()
    fields = {
        "site_id": rng.choice([*SITES[:7], "elsewhere"]),
        "crop_id": rng.randrange(7),
        "sown_on": sown_on,
    }
    return {"planting_id": planting_id} | {
        name: value for name, value in fields.items() if rng.random() > 0.1
    }


def write(folder: Path, seed: int, n_readings: int = 3_000) -> str:
    """Write all input tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    archive = [_random_reading(rng, ARCHIVE_DAYS) for _ in range(n_readings)]
    archive += rng.sample(archive, n_readings // 30)
    archive += [reading(9, "2024-03-03T03:00:00Z", site_id="7")] * (n_readings // 8)

    live_readings = [
        _random_reading(rng, FEED_DAYS) for _ in range(n_readings // 2)
    ] + rng.sample(archive, n_readings // 30)
    payloads = [_random_payload(rng, row) for row in live_readings]
    payloads += rng.sample(payloads, n_readings // 30) + payloads[:1] * (
        n_readings // 6
    )
    rng.shuffle(payloads)
    messages = [
        {
            "message_id": 7 * index - 100 + rng.randrange(7),
            "received_at": START_TIME
            + datetime.timedelta(days=66, hours=index // 20 + rng.randrange(-9, 9)),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]

    tables = {
        dataset.READINGS: (archive, schemas.READINGS),
        dataset.MESSAGES: (messages, schemas.MESSAGE_LOG),
        dataset.RESPONSES: (
            [_random_response(rng, n) for n in rng.sample(range(-2, 72), 68)],
            schemas.WEATHER_RESPONSES,
        ),
        dataset.REFETCHES: (
            [
                {"fetch_id": n, **_random_response(rng, rng.randrange(72))}
                for n in range(50)
            ],
            schemas.WEATHER_REFETCHES,
        ),
        dataset.REQUESTS: (
            [_random_request(rng, n) for n in range(300)],
            schemas.LOOKUP_REQUESTS,
        ),
        dataset.SETTINGS: (
            [_random_setting(rng, n) for n in range(30)],
            schemas.SITE_SETTINGS,
        ),
        dataset.CROPS: ([_random_crop(rng, n) for n in range(6)], schemas.CROP_TYPES),
        dataset.PLANTINGS: (
            [_random_planting(rng, n) for n in range(20)],
            schemas.SITE_PLANTINGS,
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)
