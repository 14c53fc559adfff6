"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the session, the documents that the one before it kept and the
folder of stored tables.  ``run`` writes every stage's result as Parquet to the
shared work folder and reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import encoded, read_tokenizer
from tidewater.llm.mixing import mix_sources, mixed_documents, numbered
from tidewater.llm.passages import remove_repeated_passages
from tidewater.llm.queries import labelled_documents, source_weights
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under one half; those without text stay."""
    model = fit_toxicity(labelled_documents(docs, tables_dir))
    return score_toxicity(docs, model).where("score < 0.5").select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Rows that share an id are one document.  Rows without an id stay, since
    nothing tells which of them a group could spare.
    """
    groups = near_duplicates(docs, shingle=3, max_distance=3)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = numbered(docs.where("doc_id is not null")).where("copy = 1")
    return named.join(first, "doc_id", "left_semi").select(*COLUMNS).union(docs.where("doc_id is null").select(*COLUMNS))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 20 words or more that start earlier."""
    return _with_length(remove_repeated_passages(docs.select(*COLUMNS), window=20))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as a mix of their sources reads them: a row for every time that a document is read."""
    return _with_length(mixed_documents(docs.select(*COLUMNS), mix_sources(docs, source_weights)))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encoded(docs, read_tokenizer()).select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
