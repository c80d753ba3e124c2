"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode its documents.

Each stage takes ``(spark, docs, root)``: the documents that the stage before it kept, and the folder of
landed tables that holds labels and benchmark items. All but the last return the
columns of ``docs``; the last returns the subword ids of every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm.contamination import drop_contaminated
from candela.llm.near_copies import drop_near_copies
from candela.llm.quality import drop_poor
from candela.llm.repeats import drop_repeats
from candela.llm.subwords import encode_stage
from candela.llm.tables import Stage
from candela.sources.landed import landed_table

STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_contaminated),
    ("subword ids", encode_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the landed ``documents``, each written to the shared folder and read again."""
    stage = Stage(spark, "corpus")
    docs = landed_table(spark, root, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.keep(step(spark, docs, root), f"stage-{number}")
    return docs
