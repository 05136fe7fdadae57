from hypothesis import given, settings
from hypothesis import strategies as st

from yieldlens.functions.numeric import delta_pct, round_tenths_half_even


def test_delta_matches_python_on_ties(spark):
    pairs = [(17.0, 16.0), (2003.0, 2000.0), (2001.0, 2000.0), (15.0, 16.0), (5.0, 0.0)]
    df = spark.createDataFrame(pairs, "this double, last double")
    got = [r[0] for r in df.select(delta_pct(df["this"], df["last"])).collect()]
    assert got == [6.2, 0.1, 0.1, -6.2, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False),
                          st.integers(-100000, 100000).map(lambda i: i / 20)), min_size=1, max_size=200))
def test_rounding_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_tenths_half_even(df["x"])).collect()]
    assert got == [round(v, 1) + 0.0 for v in values]
