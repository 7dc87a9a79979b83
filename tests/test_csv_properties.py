"""Random CSV lines (made up for the test, written by Python's csv writer) split like the csv reader splits them."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.functions import csv_fields as cf

text = st.text(alphabet=st.characters(blacklist_categories=["Cs"], blacklist_characters="\r\n"), max_size=8)
row = st.lists(st.one_of(text, st.sampled_from(["", ",", '"', '""', "a,b", 'say "hi"', " 4 ", "Niño, Ltd"])), min_size=1, max_size=6)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_fields_match_python_csv(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", cf.fields(F.col("line"), 3).alias("f")).collect()}
    for i, line in enumerate(lines):
        if line:
            want = next(csv.reader([line]))
            assert [v or "" for v in got[i]["values"]] == (want + ["", ""])[:3], (line, got[i], want)
            assert got[i]["complete"] == (len(want) == 3), line


def test_lines_with_very_many_commas(spark):
    """A quoted field may hold any number; very many fields make a line malformed, not a failure."""
    many = "," * 20_000
    lines = [f'"{many}",m,1,2', f'a,"""{many}""",1,2', f'"{many}",m,1,2,3,4', ",".join("x" * 100_000), f'a,b,1,2,"{many}"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", cf.fields(F.col("line"), 4).alias("f")).collect()}
    assert [got[i]["complete"] for i in range(5)] == [True, True, False, False, False]
    assert got[0]["values"] == [many, "m", "1", "2"] and got[1]["values"] == ["a", f'"{many}"', "1", "2"]
