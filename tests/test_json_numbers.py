"""JSON text of records keeps the value of every number (numbers made up for the test)."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv

places = st.integers(-300, 299)
number = st.one_of(
    st.integers(-(10**30), 10**30).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.builds(lambda digits, power: f"{digits}e{power}", st.integers(-99999, 99999), places),
    st.decimals(-1000, 1000, places=4).map(str),
)


def texts_of(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [r[1] for r in sorted(df.select("i", jv.canonical_json(jv.parse("line"))).collect())]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number, min_size=1, max_size=60))
def test_numbers_keep_their_value(spark, numbers):
    for number, text in zip(numbers, texts_of(spark, [f'{{"a":{n}}}' for n in numbers])):
        assert json.loads(text)["a"] == float(number) or Decimal(str(json.loads(text)["a"])) == Decimal(number), text


def test_equal_numbers_give_equal_text_and_others_do_not(spark):
    equal = [["1e-20", "10e-21", "0.00000000000000000001"], ["2e-20"], ["1e25", "1" + "0" * 25], ["100", "1e2", "100.00"], ["0", "-0.0", "0e5"], ["1.5", "15e-1"], ["5e-324"], ["1e300", "10e299"]]
    texts = [set(texts_of(spark, [f"[{n}]" for n in numbers])) for numbers in equal]
    assert [len(t) for t in texts] == [1] * len(equal) and len(set().union(*texts)) == len(equal)
