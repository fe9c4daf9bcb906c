from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from tradegrid.functions.dates import date_from_file_name, parse_report_date
from tradegrid.functions.names import contains_ci, normalize_name
from tradegrid.functions.periods import (
    GRAINS,
    grain_of,
    period_name,
    period_start,
    run_ending_on,
)
from tradegrid.functions.quantities import (
    below_threshold,
    contribution_share,
    flag_below_benchmark,
    safe_ratio,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each key of ``cases`` and maps each key to its result."""

    def evaluate_cases(column_func, schema: str, cases) -> dict:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(rows, schema)
        results = df.select(column_func(*map(col, df.columns))).collect()
        return {case: result for case, (result,) in zip(cases, results)}

    return evaluate_cases


def test_normalize_name_uppercases_without_trimming(evaluate):
    cases = {"Crème ": "CRÈME ", "\xa0piñon": "\xa0PIÑON", "": "", None: None}
    assert evaluate(normalize_name, "name string", cases) == cases


def test_contains_ci_ignores_case_but_not_whitespace(evaluate):
    cases = {"RE: DAILY fill (2)": True, "daily  fill": False, None: None}
    assert (
        evaluate(lambda text: contains_ci(text, "Daily Fill"), "text string", cases)
        == cases
    )


def test_parse_report_date(evaluate):
    cases = {
        "5 Feb 2024": date(2024, 2, 5),
        "05 FEB 2024": date(2024, 2, 5),
        "29 feb 2024": date(2024, 2, 29),
        "31 Dec 0999": date(999, 12, 31),
        **{
            f"1 {date(2023, month, 1):%b} 2023": date(2023, month, 1)
            for month in range(1, 13)
        },
    }
    invalid_dates = [
        *(
            "29 Feb 2023",
            "31 Apr 2024",
            "0 Feb 2024",
            "005 Feb 2024",
            "5 Feb 0000",
            "5 Feb 24",
        ),
        *(" 5 Feb 2024", "5 Feb 2024\n", "5  Feb 2024", "5\xa0Feb 2024", "٥ Feb 2024"),
        *(
            "5 February 2024",
            "5 Sept 2024",
            "5 ſep 2024",
            "2024-02-05",
            "45306",
            "",
            None,
        ),
    ]
    cases |= dict.fromkeys(invalid_dates)
    assert evaluate(parse_report_date, "text string", cases) == cases


def test_date_from_file_name(evaluate):
    cases = {
        "Daily fill report 05 Feb 2024_all.xlsx": date(2024, 2, 5),
        "Daily fill report 5 february 2024_all.xlsx": date(2024, 2, 5),
        " a\tb\xa0c  5   May 2024123456789 copy": date(2024, 5, 5),
        "a b c 5 Feb 2024_\U0001f4e6\U0001f4e6\U0001f4e6.xlsx": date(2024, 2, 5),
        "Daily fill report 30 Feb 2024_all.xlsx": None,
        "Daily fill report 5 Feb 2024.xlsx": None,
        "Daily fill report 5 Feb 2024_all (1).xlsx": None,
        "Copy of Daily fill report 5 Feb 2024_all.xlsx": None,
        "logo.png": None,
        "": None,
        None: None,
    }
    assert evaluate(date_from_file_name, "name string", cases) == cases


def test_every_day_of_leap_year_maps_to_its_period_at_each_grain(evaluate):
    def get_period_names(day):
        return array(
            *[period_name(period_start(day, grain), lit(grain)) for grain in GRAINS]
        )

    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    cases = {
        day: [
            str(day),
            f"{day:%Y-%m}-TDP{1 + (day.day > 10) + (day.day > 20)}",
            f"{day:%Y-%m}-MTD",
        ]
        for day in days
    }
    assert evaluate(get_period_names, "day date", cases) == cases


def test_grain_is_inferred_from_period_name():
    assert tuple(map(grain_of, ["2024-02-05", "2024-02-TDP3", "2024-02-MTD"])) == GRAINS


def test_run_ending_on_counts_consecutive_days(evaluate):
    def make_case(days, end_day):
        return sum(1 << day for day in days), date(2024, 1, end_day)

    cases = {
        make_case([], 5): 0,
        make_case([1], 1): 1,
        make_case([1, 2, 3, 4], 5): 0,
        make_case([1, 3, 4, 5], 5): 3,
        make_case([4, 5, 6, 7], 5): 2,
        make_case(range(1, 32), 31): 31,
    }
    assert evaluate(run_ending_on, "days long, last date", cases) == cases


def test_below_threshold_excludes_ratio_equal_to_threshold(evaluate):
    raw_cases = {
        ("0.99", "1.1"): False,
        ("0.989999", "1.1"): True,
        ("0.000009", "0.00001"): False,
        ("-1", "10"): True,
        ("-8", "-10"): True,
        ("-10", "-10"): False,
        ("1", "0"): None,
    }
    cases = {
        (Decimal(num), Decimal(denom)): is_below
        for (num, denom), is_below in raw_cases.items()
    }
    schema = "top decimal(38,6), bottom decimal(38,6)"
    assert 0.99 / 1.1 < 0.9
    assert (
        evaluate(lambda num, denom: below_threshold(num, denom, 0.9), schema, cases)
        == cases
    )


def test_flag_below_benchmark_includes_both_bounds(evaluate):
    cases = {
        (0.001, 0.5): True,
        (0.5, 0.5): True,
        (0.9, 0.99 / 1.1): True,
        (0.500001, 0.5): False,
        (0.0009, 0.5): False,
        (-0.2, 0.5): False,
        (None, 0.5): False,
        (0.2, None): False,
    }
    assert (
        evaluate(flag_below_benchmark, "value double, benchmark double", cases) == cases
    )


def test_null_or_zero_denominator_gives_null_ratio_and_zero_share(evaluate):
    ratios = {
        (1, 4): 0.25,
        (1, 0): None,
        (0, 0): None,
        (None, 4): None,
        (1, None): None,
    }
    assert evaluate(safe_ratio, "a int, b int", ratios) == ratios
    shares = {case: ratio or 0.0 for case, ratio in ratios.items()}
    assert evaluate(contribution_share, "a int, b int", shares) == shares
