"""Numbers, times and JSON are read strictly. All broken text here is made up for the tests."""

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import from_json, struct
from pyspark.sql.types import StructType

from loamflow.functions import clock, parsing
from loamflow.functions.documents import variants_to_doubles, with_parsed_json
from tests.support import make_df, collect_records


def evaluate(spark, function, texts) -> dict:
    rows = make_df(spark, [{"text": text} for text in texts], "text string")
    return {
        row["text"]: row["result"]
        for row in collect_records(rows.withColumn("result", function("text")))
    }


def utc(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("either_ansi_mode")
def test_numbers(spark):
    good = {
        "19": 19.0,
        "+19.": 19.0,
        " -.5 ": -0.5,
        "2.25E+1": 22.5,
        "1e-999": 0.0,
        "007": 7.0,
    }
    bad = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "21,5",
        "1d",
        "0x1p3",
        "\t3",
        "3\n",
        "1 2",
        "٣",
    ]
    expected = good | dict.fromkeys([*bad, "1" * 50_000 + "x"])
    assert evaluate(spark, parsing.numeric_value, expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_dates(spark):
    good = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    bad = [
        None,
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05T00:00:00",
    ]
    expected = {
        text: datetime.date.fromisoformat(text) for text in good
    } | dict.fromkeys(bad)
    assert evaluate(spark, parsing.valid_date, expected) == expected


def test_day_and_clock_are_as_written_and_the_instant_applies_the_offset(spark):
    def read(text):
        return struct(
            *(
                f(text).alias(f.__name__)
                for f in (parsing.local_day, parsing.wall_clock, parsing.instant)
            )
        )

    april_7 = datetime.date(2024, 4, 7)
    expected = {
        "2024-04-07T02:00:00+11:00": (april_7, "02:00:00", utc(2024, 4, 6, 15)),
        "2024-04-07T02:00:00+10:00": (april_7, "02:00:00", utc(2024, 4, 6, 16)),
        "2024-04-07 02:00:00.000": (april_7, "02:00:00", utc(2024, 4, 7, 2)),
        "2024-04-07T23:59:59.05-18:00": (
            april_7,
            "23:59:59.050000",
            utc(2024, 4, 8, 17, 59, 59, 50_000),
        ),
    }
    for bad in (
        "2024-04-07",
        "2024-04-31T02:00:00",
        "2024-04-07T24:00:00",
        "2024-04-07T02:00:00+18:01",
        None,
    ):
        expected[bad] = (None, None, None)
    assert {
        text: tuple(parts.values())
        for text, parts in evaluate(spark, read, expected).items()
    } == expected


def test_utc_dates_are_cut_downwards_before_1970_too(spark):
    expected = {
        "1969-12-31T23:59:59.999999Z": "1969-12-31",
        "2024-01-01T10:59:59+11:00": "2023-12-31",
    }
    assert (
        evaluate(
            spark,
            lambda text: clock.utc_date(parsing.instant(text)).cast("string"),
            expected,
        )
        == expected
    )


def test_depths(spark):
    expected = {
        "ch2 moisture 30 cm": 30,
        "MOISTURE (005CM)": 5,
        "1000cm then 7Cm": 7,
        "5  cm": None,
        "Battery": None,
    }
    assert evaluate(spark, parsing.depth_cm, expected) == expected


def test_a_wrong_type_beside_a_repeated_name_spoils_only_its_own_field(spark):
    texts = [
        '{"a": "x", "n": "wrong", "fw": 1, "fw": 2}',
        '{"a": "old", "a": "x", "n": []}',
        *(
            f'{{"a": "x", "n": [], "fw": {broken}}}'
            for broken in ("01", "'1'", '"\t"', '{"k", 1}', '["k": 1]', "NaN")
        ),
    ]
    rows = make_df(
        spark,
        [{"place": place, "text": text} for place, text in enumerate(texts)],
        "place int, text string",
    )
    parsed = with_parsed_json(
        rows, "parsed", "text", StructType.fromDDL("a string, n int")
    )
    assert [row["parsed"] for row in collect_records(parsed, "place")] == [
        {"a": "x", "n": None}
    ] * 2 + [None] * 6


def _is_single_json_object(text: str) -> bool:
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=refuse), dict)
    except ValueError:
        return False


DOCUMENT = (
    '{"a": {"b": "x", "c": [1.5, {"d": null}]}, "n": 2, "other": [true, "\\u00b0"]}'
)
CORRUPTION_STRATEGY = st.tuples(
    st.integers(0, len(DOCUMENT)),
    st.integers(0, 3),
    st.sampled_from(
        [
            "",
            "}",
            "]",
            "{",
            "[",
            ",",
            '"',
            "'",
            "\\",
            "\n",
            "NaN",
            "0",
            " ",
            ",{}",
            '],"x":[',
            "]}",
        ]
    ),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(CORRUPTION_STRATEGY, min_size=1, max_size=3), min_size=20, max_size=60
    )
)
def test_a_document_is_readable_exactly_if_it_is_one_whole_object(spark, damages):
    texts = {DOCUMENT[:cut] for cut in range(len(DOCUMENT) + 1)} | {
        f"[{DOCUMENT}]",
        DOCUMENT * 2,
        f" {DOCUMENT}\n",
    }
    texts |= {
        DOCUMENT + ',{"_end_of_frame":true}]} junk',
        f'{DOCUMENT}],"items":[{DOCUMENT}',
    }
    for edits in damages:
        text = DOCUMENT
        for place, removed, inserted in edits:
            text = text[:place] + inserted + text[place + removed :]
            texts |= {text, DOCUMENT + inserted}
    rows = make_df(spark, [{"text": text} for text in texts], "text string")
    schema = StructType.fromDDL("a struct<b: string, c: array<double>>, n int")
    for row in collect_records(with_parsed_json(rows, "parsed", "text", schema)):
        assert (row["parsed"] is not None) == _is_single_json_object(row["text"]), row[
            "text"
        ]


def test_json_numbers_reads_arrays_of_any_length_alike(spark):
    elements = {
        "1.5": 1.5,
        "2": 2.0,
        "-1e3": -1000.0,
        '"1.5"': None,
        "true": None,
        "null": None,
        "[1]": None,
    }
    expected = {f"[{text}]": [number] for text, number in elements.items()}
    expected |= {
        f"[{','.join(elements)}]": list(elements.values()),
        "[]": [],
        None: None,
    }
    rows = make_df(spark, [{"text": text} for text in expected], "text string")
    parsed = rows.withColumn("items", from_json("text", "array<variant>")).withColumn(
        "items", variants_to_doubles("items")
    )
    assert {row["text"]: row["items"] for row in collect_records(parsed)} == expected
