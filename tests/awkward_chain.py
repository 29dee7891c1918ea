"""Synthetic test data for a small retail chain, with edge cases in every table."""

import math
import random
from datetime import date, datetime, time, timedelta

FIRST_DAY = date(2015, 3, 1)
LAST_DAY = date(2015, 7, 31)
HOT_STORE = 1
STEADY = 2
SILENT = 3
CONSTANT = 4
NEWCOMER = 5
UNLISTED = -6
NEVER_CLOSED = 2**40
NAN, INF = math.nan, math.inf


def tables():
    rng = random.Random(5)
    history = store_days(rng)
    eval_row_ids = [row["row_id"] for row in rng.sample(history, 60)] + [10**15]
    return {
        "store_days": history,
        "future_days": future_days(rng),
        "stores": STORES,
        "store_states": [
            (1, "N"),
            (2, "N"),
            (3, None),
            (4, "S"),
            (5, "n"),
            (2**40, "S"),
            (9, ""),
        ],
        "weather_days": weather_days(rng),
        "model_runs": model_runs(rng),
        "run_predictions": run_predictions(rng, eval_row_ids),
        "holdout_rows": [
            (row_id, rng.choice(["public", "private", "private", "Private", None]))
            for row_id in eval_row_ids[10:]
        ],
        "csv_lines": to_numbered_rows(CSV_FILES),
        "weather_lines": to_numbered_rows(WEATHER_FILES),
    }


def days(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def make_future_day(rng, store, day):
    is_closed = (
        day.isoweekday() == 7
        or date(2015, 4, 6) <= day <= date(2015, 4, 8 + store % 5)
        or date(2015, 7, 28) <= day <= date(2015, 8, 4)
    )
    holiday_codes = ["0", "a", "c", "A", " a", "", "0.0"]
    row = {
        "day_of_week": day.isoweekday(),
        "is_open": int(store == NEVER_CLOSED or not is_closed),
        "promo": int(day.toordinal() % 15 < 5 + store % 3),
        "state_holiday": rng.choices(holiday_codes, [60, 3, 2, 1, 1, 1, 1])[0],
        "school_holiday": rng.choices([0, 1, -3, 10, 2], [60, 20, 1, 1, 1])[0],
    }
    populated_fields = {
        name: value for name, value in row.items() if rng.random() > 0.02
    }
    return {"store": store, "sale_date": day, **populated_fields}


def generate_sales(rng, row):
    if row["store"] in (SILENT, CONSTANT):
        return 0 if row["store"] == SILENT else 700
    sales = round(rng.lognormvariate(8, 0.1) * (1.4 if row.get("promo") else 1))
    if row.get("is_open") == 0 and row["store"] != HOT_STORE:
        return rng.choices([0, sales], [20, 1])[0]
    return rng.choices(
        [sales, sales * 9, sales // 9, 0, -sales, None], [94, 2, 1, 1, 1, 1]
    )[0]


def store_days(rng):
    stores = (HOT_STORE, STEADY, SILENT, CONSTANT, UNLISTED, NEVER_CLOSED)
    keys = [
        (s, day)
        for s in stores
        for day in days(FIRST_DAY, LAST_DAY)
        if rng.random() > 0.03
    ]
    keys += [(NEWCOMER, day) for day in days(date(2015, 7, 1), LAST_DAY)]
    keys += [(STEADY, day) for day in days(date(2013, 12, 18), date(2014, 1, 2))]
    keys += [
        (s, day)
        for s in (1, 1, 1, 1, 2)
        for day in days(date(2014, 7, 20), date(2014, 8, 9))
    ]
    keys += [(HOT_STORE, date(2015, 6, 14))] * 400 + [(7, date(2014, 5, 3))]
    rows = []
    for row_id, (store, day) in zip(rng.sample(range(-50, 10**12), len(keys)), keys):
        row = make_future_day(rng, store, day)
        sales = generate_sales(rng, row)
        row["sales"] = sales
        row["customers"] = rng.choices([abs(sales or 0) // 9, 0, None], [40, 1, 1])[0]
        row["received_at"] = datetime.combine(
            day + timedelta(rng.choice([1, 1, 1, 40])), time()
        )
        rows.append({"row_id": row_id, **row})
    rng.shuffle(rows)
    return rows


def future_days(rng):
    stores = (HOT_STORE, HOT_STORE, STEADY, SILENT, UNLISTED, 8, 99)
    keys = [
        (store, day) for store in stores for day in days(LAST_DAY, date(2015, 8, 25))
    ]
    return [
        {"id": row_id, **make_future_day(rng, *key)} for row_id, key in enumerate(keys)
    ]


STORES = [
    (1, "a", "c", 1270.9, 9, 2008, 1, 13, 2010, "Mar,Jun,Sept,Dec"),
    (2, "A", "", NAN, 0, 1905, None, 0, 2015, "Jan,Sep, Apr,feb,"),
    (3, None, "a", INF, 13, 2016, 0, 53, 2012, "Feb,May,Aug,Nov"),
    (4, "\U0001f3ea", None, -5.0, None, 2009, 1, None, 2013, ""),
    (5, "～", "a ", 0.0, 12, 2016, 1, 5, 2016, "Jul"),
    (2**40, "a", "a", 30.0, 1, 2**31 - 1, 1, 54, 1600, "Apr," * 3000 + "Jul"),
    (8, "b", "a", None, 4, None, 1, 2**31 - 1, -(2**31), "Jan"),
    (9, "b", "c", 60030.0, 2, 1, 1, 1, 9998, None),
    (10, None, None, 1200.6, None, None, None, None, None, None),
]


def weather_days(rng):
    def random_reading():
        return rng.choices(
            [round(rng.expovariate(0.3), 1), None, NAN, INF], [50, 1, 1, 1]
        )[0]

    dates = [day for day in days(FIRST_DAY, date(2015, 8, 20)) if rng.random() > 0.05]
    rows = [
        (state, day, random_reading(), random_reading())
        for state in ("N", "S", "W")
        for day in dates
    ]
    return rows + rng.choices(rows, k=100)


SUITE_SIZES = {"big": 23, "Big": 3, "": 2, "a/b=c d%": 2, "007": 1, "idle": 2}


def model_runs(rng):
    edge_case_scores = [0.12, None, NAN, 1.0, -0.1]
    rows = [
        (
            suite,
            seed,
            datetime(2014, 6, 1, 2, 3, 4, rng.randrange(10**6)),
            rng.choices(
                [rng.uniform(0.1, 0.13), *edge_case_scores], [12, 3, 1, 1, 1, 1]
            )[0],
            rng.choices([rng.uniform(0.08, 0.14), None, INF], [12, 1, 1])[0],
            rng.choices(["boosted", None], [9, 1])[0],
            rng.choice(["{}", None, '{"note": "' + "x" * 5000 + '"}']),
            rng.choices([rng.randrange(100, 900), 0, None], [12, 1, 1])[0],
            2000,
        )
        for suite, size in SUITE_SIZES.items()
        for seed in range(size)
    ]
    return rows + rng.choices(rows, k=10)


def run_predictions(rng, row_ids):
    def random_prediction():
        return rng.choices(
            [rng.gauss(8, 0.2), None, NAN, 41.0, -40.0], [60, 1, 1, 1, 1]
        )[0]

    runs = [
        (suite, seed)
        for suite, size in SUITE_SIZES.items()
        for seed in range(1, size + 1)
    ]
    rows = [
        (row_id, suite, seed, random_prediction())
        for suite, seed in runs
        for row_id in row_ids
        if suite != "idle" and rng.random() > 0.15
    ]
    copied_rows = [
        (row_id, suite, 0, value) for row_id, suite, seed, value in rows if seed == 1
    ]
    rows += (
        copied_rows + [(row_id, "flat", 0, 0.0) for row_id in row_ids] + [rows[0]] * 500
    )
    rng.shuffle(rows)
    return rows


def to_numbered_rows(files):
    """Return (file name, line number, text) rows. An ellipsis skips that line number."""
    return [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
        if text is not ...
    ]


# Synthetic files with deliberately malformed lines.
CSV_FILES = {
    "train_a.csv": [
        "Store,Date,Sales,Open,StateHoliday,Note",
        "1,2015-01-31,500,1,0,",
        "1,2015-01-31,500,1,0,",
        '"2","2015-02-01","-0","007","0","say ""hi"", twice"\r',
        '3,1582-10-10,,"",""" a"",é",',
        "4,2015-02-02,9223372036854775807,2147483647, ,\r\r",
        '5,2015-02-03,1,1,a,"' + 'x,""' * 50_000 + '"',
        "",
        "\r",
        None,
        " ",
        "1,2015-01-31,500,1,0",
        "1,2015-01-31,500,1,0,,",
        '"",' * 50_000,
        '1,2015-01-31,500,1,0,"open',
        '1,2015-01-31,500,1,0,st"ray',
        '1,2015-01-31,500,1,"0" ,',
        "Store,Date,Sales,Open,StateHoliday,Note",
        "1,2015-02-29,500,1,0,",
        "1,31.01.2015,500,1,0,",
        "1,2015-1-31,500,1,0,",
        "1,0000-01-01,500,1,0,",
        "x,,500,1,0,",
        ",2015-01-31,500,1,0,",
        "1,2015-01-31,+500,1,0,",
        "1,2015-01-31, 500,1,0,",
        "1,2015-01-31,500.0,1,0,",
        "1,2015-01-31,٥٠٠,1,0,",
        "1,2015-01-31,500\r,1,0,",
        "1,2015-01-31,9223372036854775808,1,0,",
        "1,2015-01-31,500,2147483648,0,",
    ],
    "test_b c+d%.csv": [
        '"Date","Id","Store"\r',
        '"2015-08-01","17","3"\r',
        '"2015-08-01",,3',
    ],
    "train_header_only.csv": ["Store,Date"],
    "train_no_header.csv": [..., "1,2015-01-31", ""],
    "train_null_header.csv": [None, "1,2015-01-31"],
    "train_misquoted_header.csv": ['Store,"Date', "1,2015-01-31"],
    "train_no_date.csv": ["Store,date", "1,2015-01-31"],
    "training.csv": ["Store,Date", "1,2015-01-31"],
    "store_a.csv": [
        "PromoInterval,Store,CompetitionDistance,Promo2SinceWeek,StoreType",
        '"Jan,Apr,Jul,Oct",1,1270.50,99,a',
        ",1,-3,,",
        "Jan,Apr,2,10,1,a",
        ",3,1e3,1,a",
        ",3,10.,1,a",
        ",3,.5,1,a",
        ",3,NaN,1,a",
        ",3," + "9" * 400 + ",1,a",
        ",,10,1,a",
    ],
}

WEATHER_FILES = {
    "N.csv": [
        "Sky;Date;Precipitationmm;Max_TemperatureC\r",
        '"rain; fog";2012-02-29;0.25;-3\r',
        "grésil;2012-03-01;;\r",
        "rain; fog;2012-03-02;1;1",
        ";2012-03-03;0,5;1",
        ";2012-02-30;1;1",
        ";2012-03-04;1;-" + "9" * 400,
    ],
    "S.csv": ["Date;Max_TemperatureC", "2012-01-01;4", "2012-01-01;4", None],
    "W.csv": ["Date;Max_TemperatureC", "2012-01-01;5"],
    "N.CSV": ["Date;Max_TemperatureC", "2012-01-01;6"],
}
