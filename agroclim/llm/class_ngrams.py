"""Scoring texts with a language model over word classes.

Every word belongs to a class, and a text's probability is that of its classes'
transitions times that of each word within its class.  Classes are found by
exchange: starting from any classes, words move to the class that makes the
training texts most likely, until they settle.

Frequent words are clustered one by one.  Rarer words, and unseen ones, are
clustered by their form, a number made of their last two bytes; within a form,
words count by their frequency.  So all words get a class, while tables in
memory keep their size however large the vocabulary grows.  The vocabulary
itself, with the count of every word, is a table.

The end of a text is a word, too: the empty one, which also stands before a
text's first word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.bpe_lexicon import parts_of
from agroclim.llm.tables import stored
from agroclim.sources.tables import read_table

END = b""
CLASSES = 128
# Frequent words that tasks know by heart, and how many of them are clustered one by one.
KNOWN_WORDS = 1 << 17
CLUSTERED_WORDS = 1 << 14
FORMS = 1 << 10
ROUNDS = 8
# Stop when a round raises the likelihood by less than this share.
LEAST_GAIN = 1e-3
# Transitions that a class's general frequency counts for.
PRIOR_WEIGHT = 20
# Units whose neighbours lie in one row.
UNITS_PER_BLOCK = 64
# Entries that a task counts before it hands them on.
COUNTED = 1 << 19
# One document in so many is held out, to measure the model on unseen text.
HOLDOUT_STEP, HOLDOUT_REST = 7, 2


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of ``text`` with A to Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def form_of(word: bytes) -> int:
    return crc32(word[-2:]) % FORMS


def count_words(texts: DataFrame) -> DataFrame:
    """word and n, its number of occurrences in the binary column ``text``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens_of(text.as_py()))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Frequent words, most frequent first, with their counts and units; rarer words' units are their forms."""

    words: list[bytes]
    counts: np.ndarray

    @property
    def clustered(self) -> int:
        return min(len(self.words), CLUSTERED_WORDS)

    @property
    def units(self) -> int:
        return self.clustered + FORMS

    def numbers(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words)}

    def unit_of_number(self) -> np.ndarray:
        """Unit of each known word and, after these, of each form."""
        rarer = [self.clustered + form_of(word) for word in self.words[self.clustered :]]
        return np.concatenate((np.arange(self.clustered), rarer, self.clustered + np.arange(FORMS))).astype(np.int64)


def numbered(tokens: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """Numbers of known words; other words get that of their form, after the known ones."""
    known = len(numbers)
    return np.array([i if (i := numbers.get(t)) is not None else known + form_of(t) for t in tokens], np.int64)


def frequent_words(vocabulary: DataFrame, limit: int = KNOWN_WORDS) -> Lexicon:
    """The most frequent words, at most ``limit``, of those that occur twice or more."""
    band = F.floor(8 * F.log2("n")).cast("int")
    repeated, taken, lowest = vocabulary.where("n > 1"), 0, 1 << 10
    for row in sorted(repeated.groupBy(band.alias("band")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        lowest = row["band"]
    found = sorted((-row["n"], bytes(row["word"])) for row in repeated.where(band >= lowest).collect())
    return Lexicon([word for _, word in found], np.array([-n for n, _ in found], np.int64))


def neighbour_blocks(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Blocks of units with what stands after and before them: packed units, sides (0 after, 1 before), neighbours, n."""
    units = lexicon.units

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, unit_of = lexicon.numbers(), lexicon.unit_of_number()
        start, held, size = unit_of[numbered([END], numbers)], [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for text in batch["text"]:
                line = np.concatenate((start, unit_of[numbered(tokens_of(text.as_py()), numbers)]))
                held.append(line[:-1] * units + line[1:])
                size += len(line)
                if size > 8 * COUNTED:
                    yield counted()
                    held, size = [], 0
        yield counted()

    counts = stored(texts.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "unit-pairs")
    first, second = F.floor(F.col("pair") / units).cast("int"), F.pmod("pair", F.lit(units)).cast("int")
    sides = F.array(
        F.struct(first.alias("unit"), F.lit(0).alias("side"), second.alias("other")),
        F.struct(second.alias("unit"), F.lit(1).alias("side"), first.alias("other")),
    )
    rows = counts.select(F.inline(sides), "n")

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("unit", "ascending"), ("side", "ascending"), ("other", "ascending")])
        return pa.table({c: [group[c].to_numpy().astype("<i8" if c == "n" else "<i4").tobytes()] for c in ("unit", "side", "other", "n")})

    block = F.floor(F.col("unit") / UNITS_PER_BLOCK)
    packed = rows.groupBy(block.alias("block")).applyInArrow(pack, "unit binary, side binary, other binary, n binary")
    return stored(packed, "unit-neighbours")


def class_neighbours(row: dict, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's units and, for each, how often every class stands after and before it."""
    unit, side, other = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("unit", "side", "other"))
    found, at = np.unique(unit, return_inverse=True)
    cells = (at * 2 + side) * CLASSES + classes[other]
    counts = np.bincount(cells, np.frombuffer(row["n"], "<i8"), len(found) * 2 * CLASSES)
    return found, counts.reshape(len(found), 2, CLASSES)


def transition_counts(blocks: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class in the training texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                units, counts = class_neighbours(row, classes)
                np.add.at(total, classes[units], counts[:, 0].astype(np.int64))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["cell", "n"])

    total = np.zeros(CLASSES * CLASSES, np.int64)
    for row in blocks.mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[row["cell"]] = row["n"]
    return total.reshape(CLASSES, CLASSES)


def best_classes(counts: np.ndarray, own: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The class of each unit that makes the texts most likely, all other units staying where they are.

    ``counts`` are the classes after and before each unit, ``own`` its present
    class, whose counts are taken without the unit.
    """
    after, before = counts[:, 0], counts[:, 1]

    def log(x: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(x, 0) + 0.1)

    left, right = transitions.sum(axis=1), transitions.sum(axis=0)
    n_after, n_before = after.sum(axis=1), before.sum(axis=1)
    gains = after @ log(transitions).T + before @ log(transitions) - np.outer(n_after, log(left)) - np.outer(n_before, log(right))
    stay = (after * log(transitions[own] - after)).sum(axis=1) + (before * log(transitions.T[own] - before)).sum(axis=1)
    gains[np.arange(len(own)), own] = stay - n_after * log(left[own] - n_after) - n_before * log(right[own] - n_before)
    return gains.argmax(axis=1)


def likelihood(transitions: np.ndarray) -> float:
    """The part of the training texts' log probability that depends on the classes."""

    def weighed(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return weighed(transitions) - weighed(transitions.sum(axis=0)) - weighed(transitions.sum(axis=1))


def exchange(blocks: DataFrame, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units, and the transition counts between classes, after exchanging units until they settle.

    In each round one half of the units moves, so that neighbours seldom move at once.
    """
    classes = np.arange(units) % CLASSES
    transitions = transition_counts(blocks, classes)
    best = (likelihood(transitions), classes, transitions)
    for turn in range(ROUNDS):

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    found, counts = class_neighbours(row, classes)
                    mine = found % 2 == turn % 2
                    chosen = best_classes(counts[mine], classes[found[mine]], transitions)
                    yield pa.RecordBatch.from_arrays([pa.array(found[mine]), pa.array(chosen)], ["unit", "class"])

        moved = blocks.mapInArrow(move, "unit long, class long").collect()
        classes = classes.copy()
        classes[[m["unit"] for m in moved]] = [m["class"] for m in moved]
        transitions = transition_counts(blocks, classes)
        reached = likelihood(transitions)
        settled = reached - best[0] < LEAST_GAIN * abs(best[0])
        if reached > best[0]:
            best = (reached, classes, transitions)
        if settled and turn % 2:
            break
    return best[1], best[2]


@dataclass
class ClassModel:
    """What scoring needs; arrays are by word number, forms after the known words."""

    lexicon: Lexicon
    vocabulary: DataFrame  # word, n
    tokens: int
    types: int
    classes: np.ndarray
    transitions: np.ndarray  # log10 probability of a class (column) after a class (row)
    emissions: np.ndarray  # log10 probability of a word in its class; for forms, what remains besides log10(n + 1)


def train(texts: DataFrame) -> ClassModel:
    """A class model of the binary column ``text``; without any text, every word gets the same low probability."""
    vocabulary = stored(count_words(texts), "vocabulary")
    tokens, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon = frequent_words(vocabulary)
    classes, counts = exchange(neighbour_blocks(texts, lexicon), lexicon.units)

    # Tokens and words of each form, without the words that are clustered themselves.
    form_tokens, form_types = np.zeros(FORMS, np.int64), np.zeros(FORMS, np.int64)
    form = F.crc32(F.substring("word", -2, 2)) % FORMS
    for row in vocabulary.groupBy(form.alias("form")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        form_tokens[row["form"]], form_types[row["form"]] = row["n"], row["words"]
    for word, n in zip(lexicon.words[: lexicon.clustered], lexicon.counts):
        form_tokens[form_of(word)] -= n
        form_types[form_of(word)] -= 1

    general = (counts.sum(axis=0) + 1) / (tokens + CLASSES)
    transitions = np.log10((counts + PRIOR_WEIGHT * general) / (counts.sum(axis=1, keepdims=True) + PRIOR_WEIGHT))
    unit_tokens = np.concatenate((lexicon.counts[: lexicon.clustered], form_tokens))
    in_class = np.bincount(classes, unit_tokens + 1, CLASSES)
    unit_emissions = np.log10((unit_tokens + 1) / in_class[classes])
    unit_of = lexicon.unit_of_number()
    emissions = unit_emissions[unit_of]
    within_form = unit_of >= lexicon.clustered
    emissions[within_form] -= np.log10(form_tokens + form_types + 1)[unit_of[within_form] - lexicon.clustered]
    rarer = slice(lexicon.clustered, len(lexicon.words))
    emissions[rarer] += np.log10(lexicon.counts[rarer] + 1)
    return ClassModel(lexicon, vocabulary, tokens, types, classes[unit_of], transitions, emissions)


def score_texts(docs: DataFrame, model: ClassModel, text_column: str = "text") -> DataFrame:
    """``row`` (the row of ``docs`` without its text), n_tokens, n_known, base_score and score of every row.

    Scores are log10 probabilities of the whole text: ``score`` by the class
    model, ``base_score`` by the words' add-one frequencies alone.  ``n_known``
    counts the tokens that occur in the training texts.  NULL, empty and blank
    texts consist of their end.
    """
    lexicon, classes, transitions, emissions = model.lexicon, model.classes, model.transitions, model.emissions

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, known = lexicon.numbers(), len(lexicon.words)
        frequencies = np.concatenate((np.log10(lexicon.counts + 1), np.zeros(FORMS)))
        start = classes[numbered([END], numbers)]
        for batch in batches:
            for part in parts_of(batch, "text"):
                results, words, counts, ends = [], [], [], [0]
                for text in part["text"]:
                    tokens = tokens_of(text.as_py())
                    ids = numbered(tokens, numbers)
                    path = np.concatenate((start, classes[ids]))
                    rare = Counter(tokens[i] for i in np.flatnonzero(ids >= known))
                    likely = transitions[path[:-1], path[1:]].sum() + emissions[ids].sum()
                    results.append((len(ids), len(ids) - rare.total(), frequencies[ids].sum(), likely))
                    words += rare.keys()
                    counts += rare.values()
                    ends.append(len(words))
                rare_words = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])
                columns = [pa.array(c, t) for c, t in zip(zip(*results), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["key"], *columns, pa.ListArray.from_arrays(ends, rare_words)], schema.names
                )

    kept = [c for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("key"), F.col(text_column).cast("binary").alias("text"))
    number, zero = F.lit(0).cast("long"), F.lit(0.0)
    rare = F.array(F.struct(F.lit(b"").alias("word"), number.alias("n")))
    schema = rows.select("row", "key", number.alias("n_tokens"), number.alias("n_known"), zero.alias("base_score"), zero.alias("score"), rare.alias("rare")).schema
    local = stored(rows.mapInArrow(score, schema), "text-scores")

    # Words that tasks don't know by heart get their counts from the vocabulary.
    asked = local.select("key", F.inline("rare"))
    met = asked.join(model.vocabulary.withColumnRenamed("n", "count"), "word").groupBy("key").agg(
        F.sum("n").alias("met"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    least = F.log10(F.lit(float(model.tokens + model.types + 1)))
    return local.join(met, "key", "left").select(
        "row",
        "n_tokens",
        (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more - F.col("n_tokens") * least).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every document, by a model of those that aren't held out."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_STEP
    held_out = F.coalesce(rest == HOLDOUT_REST, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = train(docs.where(~F.col("held_out")).select(F.col("text").cast("binary").alias("text")))
    return score_texts(docs, model).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
