"""From raw documents to packed training tokens, in five stages.

1. quality: documents that the certified quality rules reject go;
2. lines: boilerplate lines of each source go;
3. near_duplicates: one document of each SimHash group stays, the one with the smallest id; of a passage
   that several of these share, one copy stays;
4. mix: sources are brought to their target weights, repeating or leaving out documents;
5. tokens: texts become packed token ids, which ``decode_ids`` turns back into text.

A stage takes (spark, docs, folder) and returns a DataFrame; all but the last
keep the columns of ``documents``.  ``folder`` holds the tables beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclim.llm.bpe_lexicon import encode_texts
from agroclim.llm.line_dedup import drop_boilerplate, keep_passages_once
from agroclim.llm.mixing import repeat_documents
from agroclim.llm.quality import keep_good_documents
from agroclim.llm.simhash import one_of_each
from agroclim.llm.tables import stored
from agroclim.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rule and their language's certified cutoffs."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    return drop_boilerplate(docs).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Exactly one document of each near-duplicate group, also where ids are missing or shared, and each passage once."""
    return keep_passages_once(stored(one_of_each(docs), "distinct-documents"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return repeat_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids (packed), a row per document of the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", distinct_documents),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's table is written before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
