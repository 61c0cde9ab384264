"""The daily report agrees with a direct Python computation on generated bars."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailybars.operators.daily import daily_report
from tests.bars_fixture import bars_df

TIMES = ["9:05", "09:05", "10:00", "17:00", "9:59", "10:00"]
DATES = ["2021-04-15", "2021-04-16", "2021-04-19"]
PRICES = [0.0, 0.125, 0.545, 1.015, 2.0, 10.0, float("nan")]

bar = st.tuples(
    st.sampled_from(["A", "B"]), st.sampled_from(["M", None]), st.sampled_from(DATES),
    st.sampled_from(TIMES), st.sampled_from(PRICES), st.sampled_from([1.0, None]),
    st.sampled_from(PRICES), st.sampled_from(PRICES), st.integers(0, 10**6),
)


def rint2(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return round(x * 100) / 100  # Python's round is half-to-even on the binary value


def expected_report(rows, cutoff):
    complete = [r for r in rows if all(v is not None for v in r)
                and not any(isinstance(v, float) and math.isnan(v) for v in r)]
    days = {}
    for r in complete:
        days.setdefault((r[0], r[2]), []).append(r)
    out = {}
    for isin in sorted({k[0] for k in days}):
        prev = None
        for date in sorted(d for i, d in days if i == isin):
            group = sorted(days[(isin, date)], key=lambda r: (r[3], r[4]))
            o, c = group[0][4], group[-1][4]
            if prev is None:
                change = None
            elif prev == 0:
                change = math.inf if o > 0 else -math.inf if o < 0 else None
            else:
                change = rint2((o - prev) / prev * 100)
            if date >= cutoff:
                out[(isin, date)] = (rint2(o), rint2(c), rint2(min(r[6] for r in group)),
                                     rint2(max(r[7] for r in group)), sum(r[8] for r in group), change)
            prev = o
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(bar, min_size=0, max_size=14))
def test_report_matches_direct_computation(spark, rows):
    got = {(r[0], r[1]): tuple(r[2:]) for r in daily_report(bars_df(spark, rows), "2021-04-16").collect()}
    assert got == expected_report(rows, "2021-04-16")
