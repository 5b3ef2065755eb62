"""Prepares a text corpus for training, stage by stage.

Run it over a folder of tables that has ``documents`` and ``benchmark``:

    spark-submit corpus_pipeline.py /path/to/tables

Every stage takes the documents that the one before it kept.  What it returns
is written to the shared folder and read again, so a lost executor costs at
most the work of one stage; what earlier stages wrote is then deleted.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tableload.llm import contamination, fingerprints, language, mixing, token_store
from tableload.llm.common import folders_made, read_table, saved
from tableload.sinks.targets import remove_own_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return fingerprints.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.apply_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids in files, and where each one is."""
    return token_store.tokenized(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    with folders_made() as made:
        for name, stage in STAGES:
            before = len(made)
            docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
            # Of the last stage all is kept: its list of token files tells which ones count.
            for folder in made[:before] if name == STAGES[-1][0] else made[:-1]:
                remove_own_folder(spark, folder)
            del made[:-1]
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
