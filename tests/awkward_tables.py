"""Small input tables of edge cases: nulls, NaN, duplicates, skewed keys, inconsistent spellings and malformed text.

All data is synthetic, including the deliberately corrupted CSV lines and JSON bodies.
"""

import datetime as dt
import json
import math
import random

from aerolag import schemas

CITIES = [
    "Alder, AA",
    "Ølby, ZH",
    "alder, aa",
    "Alder, AA ",
    'Quote "Q", QQ',
    "Back\\slash, BS",
    "",
    "𝔚ide, WW",
]
CONDITIONS = [
    "Clear",
    "Rain, Overcast",
    "Snow, Rain, Overcast",
    "Partially cloudy",
    "rain",
    "Rain,Overcast",
]
CONDITIONS += ["Snow, ", "Rain, Rain", "Freezing Rain, Overcast", "", None]
REMARKS = [' a, "b" ', "two\nlines", "cr\r\nlf", "\\", '""', "#x", " ", "", "é" * 6000]
DATES = [
    dt.date(2019, 12, 31) - dt.timedelta(days=offset)
    for offset in [*range(45), 184, 200, 364, 365, 400, 729, 800]
]

JSON_BODIES = [
    '{"locations":{"Z":{"values":[{"wspd":3,"visibility":null,"conditions":"Rain"}]},"A":{"values":[{"wspd":9}]}}}',
    '{"locations":{"A":{"values":[{"wspd":"4.5","visibility":"n/a","weathertype":"","conditions":" Clear "},{}]}}}',
    '{\n "locations" : {"A\\u00e9": {"values": [ {"wspd": 1e1, "conditions": "Sn\\u006fw, \\"deep\\""} ]}}\n}\n',
    '{"locations":{"A":{"values":[{"wspd":true,"visibility":{"km":3},"conditions":"Fog"},7]},"B":"closed"}}',
    '{"locations":{"A":{"values":[{"wspd":"NaN","visibility":"Infinity"}]}}}',
    '{"locations":{"A":{"values":[{"wspd":"7d","visibility":[1]}]}}}',
    '{"locations":{"A":{"values":[{}]}}}',
    '{"locations":{"A":{"values":[null,{"wspd":2}]}}}',
    '{"locations":{"A":{"values":[7,{"wspd":2}]}}}',
    '{"locations":{"A":null,"B":{"values":[{"wspd":2}]}}}',
    '{"locations":{"A":7,"B":{"values":[{"wspd":2}]}}}',
    '{"locations":{"A":{"values":{"wspd":2}}}}',
    '{"locations":{"A":{"values":[]},"B":{"values":[{"wspd":2}]}}}',
    '{"locations":{"A":{"label":"A"}}}',
    '{"locations":{"A":{"values":"none"}}}',
    '{"locations":{}}',
    '{"locations":[{"values":[{"wspd":2}]}]}',
    '[{"locations":{"A":{"values":[{"wspd":2}]}}}]',
    '{"errorCode":106}',
    '{"locations":{"A":{"values":[{"wspd":5}]}},"credits":',
    '{"locations":{"A":{"values":[{"wspd":5}]}}',
    '{"locations":{"A":{"values":[{"wspd":5}]}}} trailing',
    '{"locations":{"A":{"values":[{"wspd":5}]}}}}',
    "{'locations':{'A':{'values':[{'wspd':5}]}}}",
    "<html>try again</html>",
    "",
    None,
]


def build_input_tables(seed=5):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    flights = [
        _inject_missing_values(rng, _make_flight(rng, rng.choice(DATES)))
        for _ in range(1200)
    ]
    flights += [_make_flight(rng, DATES[10])] * 600 + rng.sample(flights, 30)
    flights += [
        {**flights[0], "dep_delay": zero, "taxi_in": missing}
        for zero, missing in [(0.0, None), (-0.0, math.nan)]
    ]
    rng.shuffle(flights)
    january_dates = [dt.date(2020, 1, rng.randint(1, 16)) for _ in range(120)]
    schedule = [
        _inject_missing_values(rng, _make_flight(rng, date)) for date in january_dates
    ]
    schedule.append(
        {
            **schedule[0],
            "mkt_carrier": "N3",
            "origin": "NEW",
            "origin_airport_id": 99,
            "tail_num": "N0",
        }
    )
    return {
        "flights": [{**row, "flight_id": 3 * i - 50} for i, row in enumerate(flights)],
        "flights_test": [{**row, "flight_id": i} for i, row in enumerate(schedule)],
        "flight_csv_lines": _to_line_records(_make_flight_csv_lines()),
        "weather": [
            {**_inject_missing_values(rng, _reading(rng)), "row_idx": i % 100}
            for i in range(900)
        ],
        "weather_responses": _make_weather_responses(rng),
        "weather_csv_lines": _to_line_records(_make_weather_csv_lines()),
        "holidays": _make_holidays(),
        "holdout_scores": _make_scores(rng),
        "events": [
            {**_inject_missing_values(rng, _make_event(rng)), "event_id": i // 2}
            for i in range(300)
        ],
    }


def _inject_missing_values(rng, row):
    def choose_missing_value(value):
        return math.nan if isinstance(value, float) and rng.random() < 0.5 else None

    return {
        name: choose_missing_value(value) if rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _make_flight(rng, date):
    row = {
        field.name: float(rng.randint(0, 3))
        for field in schemas.FLIGHTS
        if field.dataType == schemas.DOUBLE
    }
    for role in ("origin", "dest"):
        airport = rng.choice([0, 0, 0, *range(len(CITIES))])
        row |= {
            f"{role}_airport_id": 10_000 + airport,
            role: CITIES[airport][:3],
            f"{role}_city_name": CITIES[airport],
        }
    for time_col in ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time"):
        row[time_col] = rng.choice(
            [0, 5, 830, 845, 1759, 2359, 2400] * 8 + [-5, 1275, 2401]
        )
    taxi_out = float(rng.randint(8, 32))
    taxi_in = rng.uniform(2, 14)
    air_time = float(rng.randint(30, 300))
    dep_delay = float(round(rng.expovariate(1 / 15)) - 10)
    scheduled = rng.choice([air_time + 28] * 60 + [0.0])
    actual = taxi_out + air_time + taxi_in
    return row | {
        "fl_date": date,
        "mkt_carrier": rng.choice(["Q1", "Q1", "Q4", "X1", "q1", "Q", "AB1", "*", ""]),
        "mkt_carrier_fl_num": rng.choice([1, 2, 3, 4, 77, 9000]),
        "tail_num": rng.choice(
            ["N101", "N101", "n101", "N101 ", "", "Ñ7", f"S{rng.randint(0, 40)}"]
        ),
        "dep_delay": dep_delay,
        "taxi_out": taxi_out,
        "taxi_in": taxi_in,
        "air_time": air_time,
        "crs_elapsed_time": scheduled,
        "actual_elapsed_time": actual + rng.choice([0.0] * 30 + [0.25, 3.0]),
        "arr_delay": float(round(dep_delay + actual - scheduled)),
        "distance": air_time * 8 + rng.randint(0, 50),
        "cancelled": int(rng.random() < 0.05),
        "diverted": 0,
        "dup": "N",
        "flights": 1.0,
        "no_name": rng.choice([None] * 20 + REMARKS),
    }


def _reading(rng):
    return {
        "fl_date": rng.choice(DATES),
        "city_name": rng.choice(CITIES[:-1]),
        "wspd": rng.uniform(0, 40),
        "visibility": rng.choice([0.0, -0.01, 8.5, 16.0, rng.uniform(1, 16)]),
        "weathertype": "",
        "conditions": rng.choice(CONDITIONS),
    }


def _make_weather_responses(rng):
    def make_valid_body():
        reading = {
            "wspd": round(rng.uniform(0, 40), 1),
            "visibility": 16,
            "conditions": rng.choice(CONDITIONS),
        }
        return json.dumps({"locations": {"Somewhere": {"values": [reading]}}})

    bodies = JSON_BODIES * 6 + [make_valid_body() for _ in range(100)]
    rng.shuffle(bodies)
    responses = [
        {
            "response_id": i,
            "fl_date": rng.choice([*DATES[:12], None]),
            "city_name": rng.choice([*CITIES, None]),
            "fetched_at": dt.datetime(2020, 1, rng.randint(1, 3), tzinfo=dt.UTC),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return responses + responses[:20]


def make_flight_csv_line(**fields):
    """Build a flight extract line with only the date and the given fields (raw CSV text) populated."""
    return ",".join(
        {"fl_date": "2019-03-01", **fields}.get(name, "")
        for name in schemas.FLIGHT_EXTRACT.names
    )


def _make_flight_csv_lines():
    long_text = '"' + 'x"", ' * 3000 + '"'
    variants = {
        "fl_date": [
            "",
            "2020-02-29",
            '"2019-04-01"',
            "2019-02-29",
            "2019-3-1",
            "03/01/2019",
            " 2019-03-01",
        ],
        "dep_time": [
            "1230",
            "1230.0",
            "-5",
            '"7"',
            "12.5",
            "12.00",
            "2147483647",
            "2147483648",
            "1e3",
            " 7",
            "x",
        ],
        "origin_airport_id": [
            "9223372036854775807",
            "9007199254740993.0",
            "9223372036854775808",
        ],
        "arr_delay": [
            "-4.0",
            "7",
            "0.25",
            '""',
            "--4.0",
            "n/a",
            "NaN",
            "Infinity",
            "4d",
            "0x10",
            "1,5",
        ],
        "no_name": [
            '"a, b"',
            '"say ""hi"""',
            " padded ",
            "Ølby\\",
            '""""',
            '"open',
            '"a""',
            long_text,
        ],
    }
    lines = [
        make_flight_csv_line(**{name: value})
        for name, values in variants.items()
        for value in values
    ]
    header = ",".join(schemas.FLIGHT_EXTRACT.names)
    return [
        header,
        *lines,
        "",
        " ",
        lines[1][:-1],
        lines[1] + ",",
        header,
        *[lines[1]] * 25,
        *lines[8:30],
    ]


def _make_weather_csv_lines():
    header = ",fl_date,city_name,wspd,visibility,weathertype,conditions"
    valid = [
        '0,2019-01-01,"Ølby, ZH",9.5,16.0,,"Rain, Overcast"',
        "x,,,,,,",
        '"1,5",2019-01-02, padded ,3,,"""",Clear',
    ]
    malformed = [
        "1,2019-02-30,A,1,1,,",
        "2,2019-01-01,A,n/a,1,,",
        '3,2019-01-01,"A,1,1,,',
        "4,2019-01-01,A,1,1,",
        "5,,,,,,,",
    ]
    return [header, *valid, "", *malformed, header, *valid]


def _to_line_records(csv_lines):
    files = {
        "a.csv": csv_lines,
        "b.csv": csv_lines[:12],
        "only_header.csv": csv_lines[:1],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_holidays():
    holidays = [
        (dt.date(2019, 12, 25), "Federal holiday"),
        (dt.date(2019, 12, 25), "Federal holiday"),
        (dt.date(2019, 12, 25), "Observance"),
        (dt.date(2019, 12, 24), "federal holiday"),
        (dt.date(2019, 12, 23), "Federal holiday "),
        (dt.date(2019, 12, 22), None),
        (dt.date(2019, 12, 1), "State holiday"),
        (dt.date(2019, 12, 2), "Local holiday"),
        (dt.date(2020, 1, 1), "Federal holiday"),
        (None, "Federal holiday"),
    ]
    return [
        {"holiday_date": date, "holiday_type": holiday_type}
        for date, holiday_type in holidays
    ]


def _make_scores(rng):
    def make_score(run_name, **overrides):
        delay = float(rng.randint(-20, 40))
        row = {
            "fl_date": rng.choice(DATES),
            "mkt_carrier": rng.choice(["Q1", "q1", "unknown"]),
            "origin_airport_id": rng.randint(1, 30),
            "arr_delay": delay,
            "predicted_delay": delay / 3 + rng.gauss(0, 5),
            "late_probability": min(
                max(0.4 + delay / 200 + rng.gauss(0, 0.2), 0.0), 1.0
            ),
        }
        return {**_inject_missing_values(rng, row | overrides), "run_name": run_name}

    return [
        *[make_score("plain") for _ in range(500)],
        *[
            make_score("stepped", late_probability=rng.randint(0, 20) / 20)
            for _ in range(150)
        ],
        *[
            make_score("crowded", late_probability=0.5 + rng.random() * 1e-9)
            for _ in range(150)
        ],
        *[
            make_score("constant", late_probability=0.3, predicted_delay=0.1)
            for _ in range(60)
        ],
        *[make_score("one label", arr_delay=-0.1) for _ in range(60)],
        *[
            make_score("unscored", late_probability=math.nan, predicted_delay=None)
            for _ in range(5)
        ],
    ]


def _make_event(rng):
    timestamp = dt.datetime(2024, 1, rng.randint(1, 30), rng.choice([0, 12, 23]), 59)
    return {
        "ts": timestamp,
        "user_id": rng.choice([1, 1, 1, 2, 3, 4]),
        "value": rng.uniform(0, 100),
    }
