"""From raw documents to token ids: each stage works on all that the one before it kept.

Every stage is a function of (spark, documents, data_dir). Its result is written as Parquet and read again as
the documents of the next one, so a lost executor never sets the run back by more than a stage.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokes.llm.bpe import encode_documents
from spokes.llm.decontaminate import drop_leaked_documents
from spokes.llm.line_dedup import drop_repeated_lines
from spokes.llm.quality import keep_good_documents
from spokes.llm.simhash import keep_one_of_each_group
from spokes.session import work_root

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the token ids of those that are left."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/stage-{number}")
        documents = spark.read.parquet(f"{folder}/stage-{number}")
    return documents
