"""BPE encoding with a lexicon of frequent words, and decoding.

The corpus' most frequent words are compiled, with their token ids as output,
into a minimal acyclic transducer: an automaton in which words share their
beginnings and their endings, and whose edges carry numbers that add up to the
word's row in the id table.  It is one flat array that executors map into
memory.  Words it lacks are merged exactly.  The results equal those of the
``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.tables import in_small_batches, stored
from agroclim.session import scratch_folder
from agroclim.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Words compiled into the lexicon; others are merged when they occur.
LEXICON_WORDS = 50_000
# Memory for pieces that a task remembers or counts before it starts afresh, and what an entry takes besides its text.
CACHE_BYTES, ENTRY_BYTES = 48 << 20, 200
# Bytes of text or ids handed back to Spark at a time.
BATCH_BYTES = 4 << 20
# Longest piece of a text that is looked at at once, in characters.
SLICE_CHARS = 1 << 19
# Characters outside the scripts in which Python and the library surely normalise alike.
_UNCOMMON = re.compile(r"[^\u0000-\u0557\u2010-\u2069\u20a0-\u20bf\u3000-\u9fff]")
# How the tokenizer splits lower-case ASCII.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+").findall


class Lexicon:
    """A minimal acyclic transducer from words to token ids, in one array of whole numbers.

    An edge's key is its state times 256 plus its byte; byte 0 ends a word.
    """

    def __init__(self, data: np.ndarray):
        edges, words = int(data[0]), int(data[1])
        cuts = np.cumsum([2, edges, edges, edges, words + 1])
        self.keys, self.targets, self.outputs, self.starts = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        # Ids as they are handed out: packed, cut at four times these starts.
        self.packed, self.starts = data[cuts[-1] :].astype("<u4").tobytes(), (4 * self.starts).tolist()

    @staticmethod
    def compile(entries: dict[str, list[int]]) -> np.ndarray:
        """The array for ``entries``.  States with equal edges are one state, which makes the automaton minimal."""
        words = sorted((word.encode() + b"\0", ids) for word, ids in entries.items())
        known: dict[tuple, int] = {(): 0}  # edges of a finished state -> its number; state 0 has none
        sizes = [1]  # words that can be completed from a state
        path: list[list[tuple[int, int]]] = [[]]  # open states along the last word, with their edges

        def close(depth: int, last: bytes) -> None:
            """Finish the open states below ``depth``, bottom up."""
            while len(path) > depth + 1:
                edges = tuple(path.pop())
                if edges not in known:
                    known[edges] = len(known)
                    sizes.append(sum(sizes[to] for _, to in edges))
                path[-1].append((last[len(path) - 1], known[edges]))

        previous = b""
        for word, _ in words:
            shared = len(os.path.commonprefix([previous, word]))
            close(shared, previous)
            path += [[] for _ in word[shared:]]
            previous = word
        close(0, previous)
        root = tuple(path[0])
        known.setdefault(root, len(known))
        rows = []
        for edges, state in known.items():
            # The root is numbered 0 in the array, the empty end state last.
            before = 0
            for byte, to in edges:
                rows.append((_renumbered(state, known[root]) * 256 + byte, _renumbered(to, known[root]), before))
                before += sizes[to]
        keys, targets, outputs = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        starts = np.cumsum([0, *(len(ids) for _, ids in words)])
        ids = np.array([i for _, found in words for i in found], np.int64)
        return np.concatenate(([len(keys), len(words)], keys, targets, outputs, starts, ids)).astype(np.int64)

    def find(self, words: list[str]) -> list[bytes | None]:
        """Packed ids of each word, None for those that the lexicon lacks; all words advance together."""
        encoded = [word.encode() + b"\0" for word in words]
        if not encoded or not len(self.keys):
            return [None] * len(words)
        text = np.frombuffer(b"".join(encoded), np.uint8)
        at = np.cumsum([0, *map(len, encoded[:-1])])
        state, row, open_words = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.arange(len(words))
        while len(open_words):
            byte = text[at[open_words]]
            wanted = state[open_words] * 256 + byte
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            met = self.keys[edge] == wanted
            row[open_words[~met]] = -1
            open_words, edge, byte = open_words[met], edge[met], byte[met]
            row[open_words] += self.outputs[edge]
            state[open_words] = self.targets[edge]
            at[open_words] += 1
            open_words = open_words[byte != 0]
        packed, starts = self.packed, self.starts
        return [None if r < 0 else packed[starts[r] : starts[r + 1]] for r in row.tolist()]


def _renumbered(state: int, root: int) -> int:
    """State numbers with the root as 0."""
    return 0 if state == root else root if state == 0 else state


class WordEncoder:
    """Encodes texts for one task with a lexicon, exactly as the library does."""

    def __init__(self, tokenizer_file: str, lexicon: Lexicon | None = None):
        from tokenizers import Tokenizer

        self.tokenizer, self.lexicon = Tokenizer.from_file(tokenizer_file), lexicon
        with open(tokenizer_file, encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        # Special tokens are found before anything else; a leading space tells them from ordinary chunks.
        self.special = {" " + text: np.array(i, "<u4").tobytes() for text, i in added.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.known, self.known_bytes = dict(self.special), 0

    def slices(self, text: str) -> Iterator[str]:
        """``text`` in pieces of bounded length, cut before spaces, where no word is split."""
        start = 0
        while len(text) - start > SLICE_CHARS:
            cut = text.rfind(" ", start + 1, start + SLICE_CHARS)
            cut = cut if cut > 0 else text.find(" ", start + SLICE_CHARS)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def chunks(self, text: str) -> list[str]:
        """The normalised text cut at spaces and newlines; special tokens stand alone."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        found: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(" " + part)
                continue
            if _UNCOMMON.search(part):
                part = self.tokenizer.normalizer.normalize_str(part)
            else:  # a capital sigma never becomes a final one here
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            found += part.replace("\n", " ").split(" ")
        return found

    def words(self, chunk: str) -> list[str]:
        """The chunk's words in the vocabulary's byte characters, which printable ASCII is already in."""
        if chunk.isascii() and chunk.isprintable():
            return _ASCII_WORDS(chunk)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]

    def learn(self, chunks: set[str]) -> None:
        """Find the ids of new chunks: from the lexicon, or by merging."""
        split = {chunk: self.words(chunk) for chunk in chunks}
        words = list({word for found in split.values() for word in found})
        ids = dict(zip(words, self.lexicon.find(words) if self.lexicon else [None] * len(words)))
        merge = self.tokenizer.model.tokenize
        for word, packed in ids.items():
            if packed is None:
                ids[word] = b"".join([t.id.to_bytes(4, "little") for t in merge(word)])
        learnt = {chunk: b"".join([ids[word] for word in found]) for chunk, found in split.items()}
        self.known.update(learnt)
        self.known_bytes += sum(ENTRY_BYTES + getsizeof(chunk) + len(packed) for chunk, packed in learnt.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, packed as little-endian unsigned 32-bit numbers."""
        results: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        length = 0

        def flush() -> None:
            if self.known_bytes > CACHE_BYTES:
                self.known, self.known_bytes = dict(self.special), 0
            self.learn(set().union(*[chunks for _, chunks in waiting]).difference(self.known))
            for i, chunks in waiting:
                results[i].append(b"".join(map(self.known.__getitem__, chunks)))
            waiting.clear()

        for i, text in enumerate(texts):
            for piece in self.slices(text):
                waiting.append((i, self.chunks(piece)))
                length += len(piece)
                if length >= SLICE_CHARS:
                    flush()
                    length = 0
        flush()
        return [b"".join(r) for r in results]


def frequent_words(docs: DataFrame, tokenizer_file: str, text_column: str, limit: int) -> list[str]:
    """The words that occur most in all texts, up to ``limit``.

    Words are taken down to the lowest frequency band that still fits, so what
    reaches the driver never exceeds the limit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        seen: Counter[str] = Counter()
        text_bytes = 0  # of all text counted since the last flush; its pieces take no more

        def flush() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for chunk, n in seen.items():
                if chunk not in encoder.special:
                    for word in encoder.words(chunk):
                        words[word] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for piece in encoder.slices(text.as_py() or ""):
                    seen.update(encoder.chunks(piece))
                    text_bytes += getsizeof(piece)
                    if len(seen) * ENTRY_BYTES + text_bytes > CACHE_BYTES:
                        yield flush()
                        text_bytes = 0
        yield flush()

    counted = in_small_batches(docs.select(F.col(text_column).alias("text"))).mapInArrow(count, "word string, n long")
    totals = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    band = F.floor(8 * F.log2("n")).cast("int")
    taken, lowest = 0, None
    for row in sorted(totals.groupBy(band.alias("band")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        lowest = row["band"]
    return [] if lowest is None else [row["word"] for row in totals.where(band >= lowest).collect()]


def share_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compile ``words`` and send the file to all executors, later ones too; returns its name."""
    encoder = WordEncoder(tokenizer_file)
    merge = encoder.tokenizer.model.tokenize
    data = Lexicon.compile({word: [t.id for t in merge(word)] for word in words})
    path = scratch_folder(spark, "lexicon") + ".bin"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    file.write(bytearray(data.astype("<i8").tobytes()))
    file.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """id, n_tokens and ``ids`` (packed little-endian unsigned 32-bit numbers) of every row.

    Special tokens written out in a text get their ids; none are added.  NULL
    and empty texts have no tokens.  The lexicon's size, ``lexicon_words``, only
    changes the speed.  ``tokenizer_file`` is a BPE file of the ``tokenizers``
    library that lower-cases and never joins words across white space, by
    default word_bpe_49k.json in the environment's TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    name = share_lexicon(docs.sparkSession, frequent_words(docs, path, text_column, lexicon_words), path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r")))
        for batch in batches:
            for part in parts_of(batch, "text"):
                ids = encoder.encode([text.as_py() or "" for text in part["text"]])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part["id"], counts, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return in_small_batches(rows).mapInArrow(encode, "id long, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def parts_of(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose ``column`` holds a few MB, or a single row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BATCH_BYTES
    edges = [0, *(np.nonzero(np.diff(sizes))[0] + 1), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the tokens of column ``ids`` joined by spaces, in its place.

    Special tokens are written out.  The tokens are those of the vocabulary:
    bytes beyond ASCII have stand-in characters and words end in its end mark.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    kept = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokens = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
        for batch in batches:
            for part in parts_of(batch, "ids"):
                texts = [
                    " ".join([tokens[i] for i in np.frombuffer(packed.as_py() or b"", "<u4").tolist()]) for packed in part["ids"]
                ]
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(texts, pa.string())], [*kept, "decoded"])

    schema = encoded.select(*kept, F.lit("").alias("decoded")).schema
    return encoded.select(*kept, "ids").mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, folder, "documents"))
    digested = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(digested).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
