"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has.  Here the
whole text is encoded once; the tokens' lengths give their spans, which are
joined to the sections' spans.  A token that crosses a boundary goes to one
section by an explicit rule, so the counts add up to the document's tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.sources.tables import read_table

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A token across a boundary belongs to the section where it starts, or to the one with most of its bytes.
RULES = ("start", "most")
# Rows handed back to Spark at a time.
BATCH_SECTIONS = 1 << 15


def allocate(lengths: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, from the tokens' lengths and the sections' ends (both in bytes, covering one text)."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, ends, side="left")
        for i in np.nonzero(owner != last)[0]:
            cuts = np.concatenate(([starts[i]], section_ends[owner[i] : last[i]], [ends[i]]))
            owner[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(section_ends))


def section_tokens(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary: str = "byte_bpe_50k",
    rule: str = "start",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens of every line of every document: id, section, start, end, n_tokens.

    Sections are numbered from 0; ``start`` and ``end`` (exclusive) count code
    points, and a line includes the newline that ends it.  With ``rule``
    'start' a token across a boundary belongs to the line it starts in, with
    'most' to the line that holds most of it, the earlier one in a tie.  NULL
    and empty texts have one empty section.  Repeated ids stay separate rows.

    ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) holds the
    vocabulary as ranks (``.tiktoken``) and as ``.json``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        path = os.path.join(folder, vocabulary)
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding(vocabulary, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            token_bytes[rank] = len(token)

        @cache
        def other_library() -> Tokenizer:
            slow = Tokenizer.from_file(f"{path}.json")
            slow.encode_special_tokens = True
            return slow

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text)
            except ValueError:  # white space too long for its pattern matcher; the other library takes it
                return np.array(other_library().encode(text, add_special_tokens=False).ids, dtype=np.int64)

        rows: list[list] = []

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*(r[1:] for r in rows))]
            ids = pa.array([r[0] for r in rows for _ in r[1]], pa.int64())
            rows.clear()
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "section", "start", "end", "n_tokens"])

        for batch in batches:
            waiting = 0
            for doc_id, value in zip(batch["id"], batch["text"]):
                text = value.as_py() or ""
                sections = text.split("\n")
                widths = np.array([len(s) + 1 for s in sections], np.int64)
                sizes = widths if text.isascii() else np.array([len(s.encode()) + 1 for s in sections], np.int64)
                widths[-1] -= 1
                if sizes is not widths:
                    sizes[-1] -= 1
                tokens = allocate(token_bytes[encode(text)], np.cumsum(sizes), rule)
                ends = np.cumsum(widths)
                rows.append([doc_id.as_py(), np.arange(len(widths)), ends - widths, ends, tokens[: len(widths)]])
                waiting += len(widths)
                if waiting >= BATCH_SECTIONS:
                    yield flush()
                    waiting = 0
            if rows:
                yield flush()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(count, "id long, section long, start long, end long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_tokens(read_table(spark, folder, "documents"))
