"""Person-level analysis of bureau enquiries across loans and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.bureau.reports import PERSON_ID
from creditloom.functions.dates import month_start, to_day
from creditloom.functions.literals import lookup
from creditloom.grades.scores import BUREAU_GRADES, BUREAU_UNGRADED
from creditloom.operators.grouping import aggregate

GRADE_ORDER = (*BUREAU_GRADES, *BUREAU_UNGRADED)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _filter_valid_dated_enquiries(enquiries_df: DataFrame) -> DataFrame:
    day_expr = f"coalesce({to_day('created_time')}, cbs_request_date) AS day"
    return enquiries_df.selectExpr("*", day_expr).filter(
        "status = 'ok' AND day IS NOT NULL"
    )


def count_grade_migrations(enquiries_df: DataFrame) -> DataFrame:
    """Count grade transitions between each person's consecutive enquiry dates, using the worst grade per day."""
    grade_rank = lookup(
        "cbs_risk_grade", {grade: rank for rank, grade in enumerate(GRADE_ORDER)}
    )
    daily_grades_df = aggregate(
        _filter_valid_dated_enquiries(enquiries_df),
        [PERSON_ID, "day"],
        f"max({grade_rank}) AS step",
    ).filter("step IS NOT NULL")
    transitions_df = daily_grades_df.selectExpr(
        "*",
        f"lag(struct(day, step)) OVER (PARTITION BY {PERSON_ID} ORDER BY day) AS earlier",
    )
    grade_by_rank = dict(enumerate(GRADE_ORDER))
    return aggregate(
        transitions_df.filter("earlier IS NOT NULL"),
        [
            f"{lookup('earlier.step', grade_by_rank)} AS from_grade",
            f"{lookup('step', grade_by_rank)} AS to_grade",
        ],
        "count(*) AS n_moves",
        f"count(DISTINCT {PERSON_ID}) AS n_people",
        "avg(datediff(day, earlier.day)) AS mean_days",
    ).selectExpr("*", "n_moves / sum(n_moves) OVER (PARTITION BY from_grade) AS share")


def estimate_distinct_people(enquiries_df: DataFrame) -> DataFrame:
    """Estimate distinct people per month, and over the trailing twelve months by merging the monthly HLL sketches."""
    monthly_sketches_df = aggregate(
        _filter_valid_dated_enquiries(enquiries_df),
        [f"{month_start('day')} AS month"],
        "count(*) AS n_enquiries",
        f"hll_sketch_agg(xxhash64({PERSON_ID}), {HLL_LG_CONFIG_K}) AS people",
    )
    return aggregate(
        monthly_sketches_df.selectExpr("*", "explode(sequence(0, 11)) AS age"),
        ["add_months(month, age) AS month_start"],
        "max(IF(age = 0, n_enquiries, NULL)) AS n_enquiries",
        "max(IF(age = 0, hll_sketch_estimate(people), NULL)) AS people_month",
        "hll_sketch_estimate(hll_union_agg(people)) AS people_12m",
    ).filter("n_enquiries IS NOT NULL")
