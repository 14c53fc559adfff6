"""Numbers in tracking messages keep the characters they were sent with."""

import json
import random

import pytest

from tidewater.operators.tracker import decode_tracker

SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_value string"


def decoded(spark, values):
    topic = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], SCHEMA)
    return {r.kafka_offset: r for r in decode_tracker(topic).collect()}


def test_numbers_keep_their_text(spark):
    numbers = ["1.10", "1e2", "-0.50E+3", "12345678901234567890.123456789012345678", "7", "-3", "0.0", "123456789012345678901234567890"]
    rows = decoded(spark, [f'{{"ip":"10.0.0.1","appid": {n} ,"fronttime":{n}, "os":{n}}}' for n in numbers])
    assert [rows[i].appid for i in range(len(numbers))] == numbers == [rows[i].os for i in range(len(numbers))]
    assert [rows[i].fronttime for i in range(len(numbers))] == [0, 0, 0, 0, 7, -3, 0, 0]


def test_strings_and_nested_values_stay(spark):
    texts = ['a:1.10,b', '\\\\":1.5,', "x" * 20000 + ":2.50}", '{"k":1.5,']
    values = [json.dumps({"search": t, "os": 0}).replace('"os": 0', '"os": 1.50, "display": {"a": [1, {"b": "]"}]}, "appid":2.0') for t in texts]
    rows = decoded(spark, values)
    assert [(rows[i].search, rows[i].os, rows[i].display, rows[i].appid) for i in range(len(texts))] == [
        (t, "1.50", '{"a":[1,{"b":"]"}]}', "2.0") for t in texts]


@pytest.mark.parametrize("value", ['{"os":01.5}', '{"os":1.}', '{"os":.5}', '{"os":1.5 2.5}', '{1.5:2}', '{"os":1.5', '{"os":1.5e}', '{"os":+1.5}', '{1.5}', '[1.5]', '1.5'])
def test_what_is_no_json_stays_undecoded(spark, value):
    assert not decoded(spark, [value])


def test_decoding_equals_a_json_parser(spark):
    random.seed(8)
    def number():
        return random.choice(["1.50", "2e3", "-4", "0", "9.99E-2", "17"])
    values = ["{" + ", ".join(f'"{f}":{random.choice([number(), json.dumps(random.choice(["a", ":1.5,", "{", chr(34)])), "null", "true", "[1.5]"])}'
                               for f in ("ip", "guid", "os", "search")) + "}" for _ in range(300)]
    rows = decoded(spark, values)
    for i, value in enumerate(values):
        sent = json.loads(value, parse_float=str, parse_int=str)
        for field in ("ip", "guid", "os", "search"):
            want = sent[field]
            assert rows[i][field] == ("true" if want is True else "[1.5]" if isinstance(want, list) else want)
