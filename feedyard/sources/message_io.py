"""Write record streams as JSON-lines messages, and land them as CSV.

``write_stream`` writes one text file per task.  Files have no order among
themselves, so every file starts with the stream's SCHEMA message, followed by
one RECORD message per row.  RECORD lines are built with ``to_json`` and
``concat``; the SCHEMA line comes from Spark's CSV writer, which writes a
header line at the top of every file it creates: the single column is named
with the SCHEMA message, and quoting is turned off so lines are written as
they are.  Everything stays in the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators import contract as ct
from feedyard.operators import messages as msg
from feedyard.sources import sinks

# Write each line as it is: no quoting or escaping, a separator JSON text never holds raw.
LINE_OPTIONS = {
    "header": "true",
    "quote": "",
    "escapeQuotes": "false",
    "sep": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def record_message(stream: str, record_json: Column) -> Column:
    """A RECORD message line around a record given as JSON text."""
    head = json.dumps({"type": "RECORD", "stream": stream})[:-1] + ', "record": '
    return F.concat(F.lit(head), record_json, F.lit("}"))


def write_stream(records: DataFrame, contract: ct.Contract, path: str, record_col: str = "record") -> None:
    """Write a message stream folder: each file holds the SCHEMA line, then its RECORD lines."""
    lines = records.select(record_message(contract.stream, F.col(record_col)).alias(contract.schema_message()))
    lines.write.mode("errorifexists").options(**LINE_OPTIONS).csv(path)


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The record of each RECORD message that ``write_stream`` wrote to ``path``, as the JSON text it was given.

    These lines are known to be whole messages of one stream, so nothing in a record is looked at.
    """
    message = F.from_json("value", "type string, record string")
    return spark.read.text(path).select(F.inline(F.array(message))).where("type = 'RECORD'").select("record")


def land_stream_as_csv(lines: DataFrame, contract: ct.Contract, path: str) -> None:
    """Land the RECORD messages of a stream as CSV with the contract's properties as text columns."""
    recs = msg.records(lines, contract.stream)
    sinks.write_csv(recs.select(*ct.text_columns(contract, F.col(msg.REC))), path)
