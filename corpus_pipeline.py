"""The corpus pipeline: from crawled documents to token ids for training.

Each stage reads what the one before has written, so a lost executor or a
failed stage costs no more than that stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from feedyard.llm import bpe, mixing, pii, quality, simhash
from feedyard.llm.text import documents
from feedyard.session import run_dir

STAGES = [
    ("quality", quality.good_documents),
    ("near_duplicates", simhash.one_of_each),
    ("personal_data", pii.sanitised),
    ("mixing", mixing.mixed),
    ("tokens", bpe.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is the last stage's, as written."""
    docs = documents(spark, sf_dir)
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
