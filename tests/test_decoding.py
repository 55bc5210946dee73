"""Test message and line validation. All malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import collect_rows
from tests.odd_tables import INVALID_JSON, EDGE_CASE_SENSOR_JSON
from wattloom.functions.json_text import set_numeric_field
from wattloom.operators.decoding import decode_sensor_messages, good_lines
from wattloom.schemas import SENSOR_RECORD


def parse_strict_json_object(text) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def coerce_to_type(value, data_type: str):
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def expected_decoding(text) -> tuple:
    if not (text or "").strip(" \t\r\n"):
        return ("empty",)
    if (fields := parse_strict_json_object(text)) is None:
        return ("not_object",)
    values = {
        name: coerce_to_type(fields.get(name), data_type)
        for name, data_type in SENSOR_RECORD.items()
    }
    if any(values[name] is None and fields.get(name) is not None for name in values):
        return ("bad_type",)
    return None, *values.values()


def test_decoding_fuzzed_messages_matches_strict_parser(spark):
    rng = Random(5)
    seed_payloads = [
        '{"sensor_id":12,"sensor_timestamp":-30,"sensor_energy_value":1.5}',
        *EDGE_CASE_SENSOR_JSON,
    ]
    fragments = [
        *"{}[],:\"'\\ \t\n.-0e",
        "",
        "null",
        "NaN",
        "true",
        "/**/",
        "\x00",
        "\ufeff",
        "},{",
    ]
    texts = [*INVALID_JSON, *seed_payloads]
    for _ in range(5000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        texts.append(text)

    decoded = decode_sensor_messages(
        frame(spark, "payload string", [(text,) for text in texts])
    )
    for text, reason, *fields in collect_rows(
        decoded.select("payload", "reason", *SENSOR_RECORD)
    ):
        assert ((reason,) if reason else (None, *fields)) == expected_decoding(
            text
        ), repr(text)


def test_set_numeric_field_preserves_other_fields_verbatim(spark):
    other_fields = f'"big":{"9" * 45},"e":1e999,"t":5.0,"in":{{"a":1,"a":[",}}\\"",{{"sensor_id":2}}]}}'
    payload = f'{{"sensor_id":[7,8],{other_fields},"sensor\\u005fid":"x"}}'
    texts = frame(spark, "text string", [(payload,)])
    result = texts.select(set_numeric_field(F.col("text"), "sensor_id", 1))
    assert collect_rows(result) == [(f'{{{other_fields},"sensor_id":1}}',)]


def test_decodes_messages_with_deeply_nested_or_long_extra_fields(spark):
    extras = ["[" * 1200 + "]" * 1200, "1" * 1200]
    messages = [(f'{{"extra":{extra},"more":{{}},"sensor_id":4}}',) for extra in extras]
    decoded = decode_sensor_messages(frame(spark, "payload string", messages))
    assert collect_rows(decoded.select("reason", "sensor_id")) == [(None, 4), (None, 4)]
