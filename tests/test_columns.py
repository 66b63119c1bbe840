"""Names and order of the columns that reports promise, and field counts of odd CSV lines."""

import pytest
from pyspark.sql import functions as F

from tarmac.plans import loading, profiling, reports, sketches, streams
from tarmac.schema import SILVER_COLUMNS
from tarmac.sources.landing import field_count
from tests.helpers import data_dir

COLUMNS = [
    (profiling.table_profile, "position column_name data_type non_null n_rows n_columns"),
    (profiling.top_correlations, "rank col_a col_b corr abs_corr"),
    (loading.top_null_columns, "rank column_name nulls pct"),
    (reports.yearly_trend_by_carrier, "carrier n_years first_year last_year slope"),
    (reports.top_airports_by_delay_minutes, "year rank airport delay_minutes"),
    (sketches.stratified_sample_by_carrier, " ".join([*SILVER_COLUMNS, "weight"])),
    (streams.stream_monthly_counts, "year month total"),
    (streams.stream_raw_to_silver, " ".join(c for c in SILVER_COLUMNS if c != "is_outlier_arr_delay")),
]


@pytest.mark.parametrize("job, columns", COLUMNS, ids=[job.__name__ for job, _ in COLUMNS])
def test_columns(spark, job, columns):
    assert job(spark, data_dir("sf0.001")).columns == columns.split()


def test_profile_report_holds_every_correlation(spark):
    pairs = profiling.correlation_pairs(spark, data_dir("sf0.001")).count()
    assert profiling.raw_profile_report(spark, data_dir("sf0.001")).where("section = 'correlations'").count() == pairs


@pytest.mark.parametrize("line, fields", [('2020,5"x,y"z', 3), ('"a,b",c', 2), ('"a ""q"", b",', 2), ("", 1), ('"' + "x," * 100_000 + '",1', 2)])
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "text string").select(field_count(F.col("text"))).first()[0] == fields
