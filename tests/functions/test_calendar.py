import datetime as dt

from pyspark.sql import functions as F

from cardmart.functions import calendar
from tests.builders import apply_rule, make_df


def test_months_spanned_is_complete_when_dst_skips_midnight(spark, settings):
    # In this time zone, DST moved clocks from 00:00 to 01:00 on 1 October 2023.
    settings({"spark.sql.session.timeZone": "America/Asuncion"})
    months = [dt.date(2023, month, 1) for month in (10, 11, 12)]
    df = make_df(spark, "first date, last date", [(dt.date(2023, 10, 31), months[-1])])
    assert (
        df.select(calendar.months_spanned(df["first"], df["last"])).first()[0] == months
    )


def test_to_epoch_seconds_ignores_dst_transitions(spark):
    expected = {
        "1969-12-31 23:59:59": -1,
        "2023-03-12 02:30:00": 19_428 * 86_400 + 9_000,
    }
    actual = apply_rule(
        spark,
        lambda text: calendar.to_epoch_seconds(F.to_timestamp_ntz(text)),
        expected,
    )
    assert actual == expected
