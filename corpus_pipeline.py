"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the one before kept, written as Parquet in the
shared folder, and returns documents with the same columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.llm.decontaminate import without_benchmark
from spotless.llm.language import NoLanguages, in_known_language, learn_languages
from spotless.llm.mix import mix_sources
from spotless.llm.shard import into_shards
from spotless.llm.similar import one_of_each_group
from spotless.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that no language's sample compresses better than the others'. Where no
    document has a language, none can be told and all stay."""
    try:
        return in_known_language(docs, learn_languages(docs))
    except NoLanguages:
        return docs


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % of its five-word shingles in common."""
    return one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item, or a whole short one."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source by weight, a document up to twice; repeats are rows."""
    taken = mix_sources(docs).where("mix_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard, 0 to 23, that the document's id decides."""
    return into_shards(docs, "doc_id", 24)


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark", decontaminated),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
