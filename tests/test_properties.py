"""Property tests: rules against plain-Python versions on random inputs.

Each test draws a batch of random values and checks them in one Spark job.
"""

import datetime as dt
import random
import re

from strata.functions import rules as R
from strata.schemas import MAX_TEXT_LENGTH, RAW_SCHEMAS


def _expected_int_date(v):
    if v is None or v == 0 or len(str(v)) != 8 or v < 0:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def test_parse_int_date_against_calendar(spark):
    rnd = random.Random(5)
    values = [rnd.randint(-99999999, 99999999) for _ in range(3000)]
    values += [rnd.randint(10000101, 99991231) for _ in range(3000)]
    values += [None, 0, 1, -1, 10000000, 99999999, 20000229, 19000229, 21000229]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r["v"]: r["d"] for r in df.select("v", R.parse_int_date("v").alias("d")).collect()}
    for v in values:
        assert got[v] == _expected_int_date(v), v


INT_RE = re.compile(r"^-?[0-9]+$")


def _field_reason(value, dtype):
    if value == "":
        return None
    kind = dtype.simpleString()
    if kind in ("int", "bigint"):
        limit = 2 ** 31 if kind == "int" else 2 ** 63
        if not INT_RE.match(value) or not (-limit <= int(value) < limit):
            return "bad_integer"
    elif kind == "date":
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", value):
            return "bad_date"
        try:
            dt.date(int(value[:4]), int(value[5:7]), int(value[8:10]))
        except ValueError:
            return "bad_date"
    elif len(value) > MAX_TEXT_LENGTH:
        return "too_long"
    return None


def _expected_failure(table, line):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    schema = RAW_SCHEMAS[table]
    if len(fields) != len(schema.fields):
        return ("field_count", None)
    for value, field in zip(fields, schema.fields):
        reason = _field_reason(value, field.dataType)
        if reason:
            return (reason, field.name)
    return (None, None)


def _random_value(rnd, kind):
    # Made-up field values for the test, including deliberately bad ones.
    choices = {
        "int": lambda: rnd.choice([str(rnd.randint(-10 ** 9, 10 ** 9)), " 12", "1.5e3", "", "2147483648",
                                   "-2147483648", "+5", "0x1F", "12a"]),
        "bigint": lambda: rnd.choice([str(rnd.randint(-10 ** 12, 10 ** 12)), "", "9223372036854775808", "--1"]),
        "date": lambda: rnd.choice(["2024-02-29", "2023-02-29", "2023-13-01", "2023-1-1", "", "20230101",
                                    f"{rnd.randint(1900, 2100)}-{rnd.randint(1, 12):02d}-{rnd.randint(1, 31):02d}"]),
        "string": lambda: rnd.choice(["", " a ", "x" * rnd.randint(45, 55), "\"q", "Ünïcødé", "tab\there"]),
    }
    return choices[kind]()
