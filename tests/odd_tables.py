"""Small edge-case versions of every input table. All data, including malformed text, is synthetic.

Rows are skewed toward one device. Names differ only in case or are not path-safe, timestamps stall,
jump or predate 1970, IDs can be negative, and every nullable column contains some nulls.
"""

import json
from datetime import UTC, datetime
from itertools import count
from random import Random

from tests.building import MIDNIGHT_EPOCH_SECONDS
from wattloom.schemas import SENSOR_RECORD

SECONDS_BY_DEVICE = {
    "hub": 1500,
    "Hub": 200,
    "a b/c=%41+é": 330,
    "007": 140,
    "": 70,
    "tiny": 1,
}
START_EPOCH_SECONDS = MIDNIGHT_EPOCH_SECONDS + 7 * 60

INVALID_JSON = [
    None,
    "",
    " \n\t",
    "17",
    '"ok"',
    "null",
    "[1,2]",
    "{",
    '{"a":1} x',
    '{"a":1}{"b":2}',
]
EDGE_CASE_SENSOR_JSON = [
    "{}",
    '{"sensor_id":"1","sensor_timestamp":5}',
    '{"sensor_id":1.0,"sensor_timestamp":5}',
    '{"sensor_id":1,"sensor_timestamp":9223372036854775808}',
    '{"sensor_id":1,"sensor_timestamp":5,"sensor_energy_value":"NaN"}',
    '{"SENSOR_ID":1,"SENSOR_TIMESTAMP":5}',
    ' {\r\n "sensor_id": 1, "x": {"y": [null, "}😀"]}, "sensor_timestamp": 5, "recordId": null}\n',
    '{"recordId":{"n":1},"sensor_id":1,"sensor_timestamp":5,"sensor_energy_value":1e2}',
]
EDGE_CASE_USER_JSON = [
    '{"name":" Ω \\"x\\" ","age":30,"salary":2147483647}',
    '{"name":"","age":null}',
    '{"name":null,"salary":-1,"more":{"name":3}}',
    '{"name":17}',
    '{"name":["a"]}',
    '{"name":"a","age":2147483648}',
    '{"name":"a","salary":1.5}',
    '{"NAME":"a"}',
]
MALFORMED_LINES = [
    "",
    "1",
    "1,2",
    "x" * 5000,
    "id,aprt_power,timestamp",
    "1;2;2026-04-30 00:00:00+00",
]
EDGE_CASE_NUMBERS = [
    "NaN",
    "Infinity",
    "n/a",
    "",
    "1e999",
    "+.5",
    "-3.",
    "6.5e1",
    "75.0",
    "0x10",
    "1d",
]


def _maybe_null(rng: Random, value, null_rate: float = 0.02):
    return None if rng.random() < null_rate else value


def _generate_watts(rng: Random, device: str, second: int) -> float:
    return (
        5.0 if device == "Hub" else (second // 40 % 3) * 100 + rng.randint(-20, 20) / 4
    )


def _generate_event_times(rng: Random, duration: int):
    """Yield (elapsed seconds, event time reported by the meter) pairs."""
    for elapsed in range(duration):
        for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0] if elapsed else 1):
            clock_skew = rng.choices(
                [0, -4, -65, -150, 9, -START_EPOCH_SECONDS - 100], [150, 9, 3, 3, 2, 1]
            )[0]
            is_stalled = 300 <= elapsed < 330
            yield elapsed, START_EPOCH_SECONDS + (
                300 if is_stalled else elapsed + clock_skew
            )


def _readings(rng: Random) -> list[tuple]:
    arrivals = []
    for device, duration in SECONDS_BY_DEVICE.items():
        for elapsed, timestamp in _generate_event_times(rng, duration):
            pause_ms = 61_000 * (elapsed // 170)
            arrival_ms = (
                (START_EPOCH_SECONDS + elapsed) * 1000
                + rng.choice([0] * 9 + [1])
                + pause_ms
            )
            fields = (
                rng.choice([1, 1, 1, -2]),
                (
                    None
                    if timestamp // 60 % 11 == 0
                    else _generate_watts(rng, device, timestamp)
                ),
                timestamp + (500 if (device, elapsed) == ("hub", 700) else 0),
                None if device == "007" else arrival_ms - rng.randint(-50, 900),
            )
            arrivals.append(
                (device, arrival_ms, *(_maybe_null(rng, field) for field in fields))
            )
    arrivals.sort(key=lambda arrival: arrival[1])
    return [(index**3 - 500, *arrival) for index, arrival in enumerate(arrivals)]


def _generate_sensor_messages(rng: Random, readings: list[tuple]) -> list[tuple]:
    payloads = [
        json.dumps(dict(zip(SENSOR_RECORD, reading[3:]))) for reading in readings
    ]
    for payload in 2 * (INVALID_JSON + EDGE_CASE_SENSOR_JSON):
        payloads[rng.randrange(len(payloads))] = payload
    return [(*reading[:3], payload) for reading, payload in zip(readings, payloads)]


def _generate_appliance_messages() -> list[tuple]:
    timestamps = [
        0,
        -1,
        1999,
        MIDNIGHT_EPOCH_SECONDS * 1000 + 59_999,
        253_402_300_799_999,
        253_402_300_800_000,
    ]
    texts = [
        json.dumps({"sensor_timestamp": timestamp, "sensor_energy_value": 2.5})
        for timestamp in timestamps
    ]
    texts += [
        "{ }",
        '{"sensor_id":7}',
        '{"n":null,"sensor_id":{"a":1},"big":12345678901234567890}',
    ]
    texts += [text for text in INVALID_JSON + EDGE_CASE_SENSOR_JSON if text is not None]
    payloads = [None, b'{"a":"\xc3("}', *(text.encode() for text in texts)]
    return [
        (index, f"/site/{index % 2}", payload) for index, payload in enumerate(payloads)
    ]


def _add_redeliveries(rng: Random, messages: list[tuple]) -> list[tuple]:
    return messages + rng.sample(messages, len(messages) // 8) + 40 * [messages[2]]


def _format_timestamp(seconds: int, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    return datetime.fromtimestamp(seconds, UTC).strftime(pattern)


def _format_device_line(rng: Random, sensor_id: int, value: str, timestamp: int) -> str:
    offset_hours = rng.choice([0, 0, 2, -5])
    return f"{sensor_id}, {value} ,{_format_timestamp(timestamp + 3600 * offset_hours)}{offset_hours:+03d}"


def _format_batch_line(rng: Random, sensor_id: int, value: str, timestamp: int) -> str:
    return f"{_format_timestamp(timestamp)},{sensor_id},{value}" + rng.choice(
        ["", "", ',"more']
    )


def _format_legacy_line(rng: Random, sensor_id: int, value: str, timestamp: int) -> str:
    return f"{sensor_id} {value} {_format_timestamp(timestamp, '%Y:%m:%d %H:%M:%S')}'{rng.randint(0, 99):02d}"


def _generate_csv_lines(rng: Random, header: str, format_line) -> list[tuple]:
    rows = [("header_only", 1, "\ufeff" + header)]
    for device, duration in SECONDS_BY_DEVICE.items():
        lines = [] if device == "007" else [header]
        for elapsed, timestamp in _generate_event_times(rng, duration):
            value = _maybe_null(rng, str(_generate_watts(rng, device, timestamp)), 0.04)
            sensor_id = 2 if elapsed > 800 and elapsed % 2 else 1
            line = format_line(
                rng, sensor_id, value or rng.choice(EDGE_CASE_NUMBERS), timestamp
            )
            malformed_line = rng.choice(
                [*MALFORMED_LINES, line.replace("04-30", "02-30"), line[:-1]]
            )
            lines.append(_maybe_null(rng, line) or malformed_line)
        rows += [(device, line_no, line) for line_no, line in enumerate(lines, 1)]
    return rows


def _generate_stored_rows(rng: Random) -> list[tuple]:
    rows, ids = [], count(-20, 3)
    for device, duration in SECONDS_BY_DEVICE.items():
        for minute in range(START_EPOCH_SECONDS, START_EPOCH_SECONDS + duration, 60):
            null_rate = rng.choice([0, 0, 0, 0.03])
            for _ in range(rng.choices([0, 1, 2], [1, 10, 2])[0]):
                for timestamp in range(
                    minute, min(minute + 60, START_EPOCH_SECONDS + duration)
                ):
                    fields = (1, timestamp, _generate_watts(rng, device, timestamp))
                    rows.append(
                        (
                            next(ids),
                            device,
                            *(_maybe_null(rng, f, null_rate) for f in fields),
                        )
                    )
    return rows


def _generate_models(rng: Random) -> list[tuple]:
    versions = [
        "initial",
        "initial",
        "2026-04-30-00-00-00-2026-04-30-00-09-59-model",
        "Initial",
    ]
    scalers = [(0.0, 200.0), (5.0, 5.0), (-5.0, 90.0), (10.0, 150.0), (None, 1.0), None]
    rows = []
    for model_id in range(70):
        weights = [rng.uniform(-0.01, 0.02) for _ in range(59)] + [0.6]
        rows.append(
            (
                model_id,
                rng.choice(["missingtimestamp", "missingtimestamp", "batch"]),
                rng.choice(["hub", "hub", "Hub", "a b/c=%41+é", "gone"]),
                rng.choice([1, 1, 1, -2]),
                rng.choice(versions),
                START_EPOCH_SECONDS + rng.choice([-9999, 60, 60.5, 120, 180, 600]),
                rng.choice(scalers),
                rng.choice(5 * [weights] + [None, weights[1:], [None, *weights[1:]]]),
                _maybe_null(rng, 0.05, 0.1),
            )
        )
    return rows


def _generate_networks(rng: Random) -> list[tuple]:
    def make_network_row(
        network_id,
        device,
        uploaded_at,
        scaler=(0.0, 200.0),
        lengths=(100, 2500, 100, 25),
    ):
        weight_arrays = [
            [rng.uniform(-0.4, 0.4) for _ in range(length)] for length in lengths
        ]
        return network_id, device, 1, uploaded_at, scaler, *weight_arrays, 0.25

    return [
        make_network_row(1, "hub", START_EPOCH_SECONDS),
        make_network_row(2, "hub", START_EPOCH_SECONDS),
        make_network_row(3, "hub", START_EPOCH_SECONDS - 1),
        make_network_row(4, "hub", START_EPOCH_SECONDS + 1, scaler=None),
        make_network_row(5, "Hub", START_EPOCH_SECONDS, scaler=(5.0, 5.0)),
        make_network_row(6, "007", START_EPOCH_SECONDS, lengths=(100, 2499, 100, 25)),
    ]


def _generate_versioned_networks(rng: Random) -> list[tuple]:
    live_bucket = "missingtimestamp"
    bucket_versions = [
        (live_bucket, "initial"),
        (live_bucket, "Initial"),
        ("batch", "initial"),
    ]
    return [
        (10 * index + network[0], *network[1:], *bucket_version)
        for index, bucket_version in enumerate(bucket_versions)
        for network in _generate_networks(rng)
    ]
