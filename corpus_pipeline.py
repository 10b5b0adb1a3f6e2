"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and reweight sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the input table directory. The four filter stages return a subset of ``docs`` with values and schema
unchanged. Null text is treated as empty, null ids sort last, duplicate rows are removed by the exact
dedup stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.llm.decontamination import drop_contaminated
from reelcast.llm.exact_dedup import drop_exact_duplicates
from reelcast.llm.mixing import mix_sources
from reelcast.llm.queries import SOURCE_MIX, read, toxicity_model
from reelcast.llm.simhash import drop_near_duplicates
from reelcast.llm.toxicity import drop_toxic
from reelcast.sources.workspace import ScratchSpace, new_folder, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``repetition`` indexes a document's copies."""
    return mix_sources(docs, SOURCE_MIX)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage writes its output to the cluster's shared storage, where the next stage reads it. Only the
    final output is retained; earlier outputs and intermediate tables are deleted as soon as possible.
    """
    docs = read(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            output_dir = (
                new_folder(spark, name)
                if stage_number == len(STAGES)
                else scratch.new_folder(name)
            )
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(output_dir)
            docs = spark.read.parquet(output_dir)
            scratch.clear(keep_newest=1)
    return docs
