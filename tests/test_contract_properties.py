"""Random records (generated here, made up for the test) checked against the plain-Python contract rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.operators import contract as ct
from feedyard.operators import messages as msg
from tests import brute

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from([35.0, 0.0, -1.0, 1.5, 1e3, 2.5e-3]),
    st.text(max_size=12),
    st.sampled_from(["2024-02-29", "2023-02-29", "2024-2-3", "01/07/2023", "BE", "be", "BEL", " BE", "BE\n", "6,30", "35"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
record = st.dictionaries(st.sampled_from(brute.CONTRACT + ["store", "ean", "promo"]), values, max_size=9)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=40))
def test_rules_and_typing_match_plain_python(spark, records):
    lines = [json.dumps({"type": "RECORD", "stream": "products", "record": r}) for r in records]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")
    recs = msg.records(df).select("line_no", ct.violations(ct.PRODUCTS, F.col(msg.REC)).alias("v"), *ct.typed_columns(ct.PRODUCTS, F.col(msg.REC)))
    got = {r["line_no"]: r for r in recs.collect()}
    assert len(got) == len(records)
    for i, rec in enumerate(records):
        row = got[i]
        assert row["v"] == brute.violations(rec), (rec, row["v"])
        typed = brute.typed(rec)
        for k, want in zip(brute.CONTRACT, typed):
            have = row[k]
            if k == "price" and want is not None and have is not None:
                assert abs(have - want) <= 1e-9 * max(1.0, abs(want)), (rec, k, have, want)
            else:
                assert have == want, (rec, k, have, want)
