"""Finding secrets in texts with a trigram index in front of the patterns.

From each rule's pattern follows a Boolean query over trigrams: every match
contains all trigrams of at least one of its alternatives.  The texts' posting
lists for those trigrams are intersected per alternative, and only documents
that remain are searched with the pattern.  A pattern without mandatory
trigrams is searched in every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.tables import stored
from agroclim.llm.text import let
from agroclim.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Public formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("platform_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
# Alternatives a pattern's fixed parts may have; beyond that a part is skipped.
MAX_ALTERNATIVES = 24
# Matches whose spans are listed at a time.
MATCH_BLOCK = 256


def fixed_texts(pattern) -> tuple[set[str] | None, list[set[str]]]:
    """What a parsed pattern can match if that is a short list, and the fixed parts every match contains.

    Texts are in lower case.  A part is a set of texts, one of which occurs.
    """
    parts: list[set[str]] = []
    run, whole = {""}, True
    for op, value in pattern:
        name, texts, inner = str(op), None, []
        if name == "LITERAL":
            texts = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            texts = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            texts, inner = fixed_texts(value[3])
        elif name == "BRANCH":
            each = [fixed_texts(branch)[0] for branch in value[1]]
            texts = set().union(*each) if None not in each else None
        elif name == "MAX_REPEAT":
            low, high, repeated = value
            once, found = fixed_texts(repeated)
            inner = found if low else []
            if once is not None and high == 1:
                texts = once if low else once | {""}
        if texts is not None and len(run) * len(texts) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in texts}
        else:
            parts += [run, *inner]
            run, whole = texts if texts is not None else {""}, False
    return (run if whole else None), [*parts, run]


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of trigrams that must all occur; empty if the pattern has no mandatory ones."""
    queries = []
    for part in fixed_texts(regex_parser.parse(pattern))[1]:
        needs = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in part}
        if frozenset() not in needs:  # an alternative that asks for more than another one adds nothing
            queries.append(sorted(sorted(n) for n in needs if not any(other < n for other in needs)))
    return max(queries, key=lambda q: min(map(len, q)), default=[])


def candidates(docs: DataFrame, rules: Sequence[Rule], id_column: str, text_column: str) -> DataFrame:
    """id and ``kinds``: the indexed rules that may match a document with that id."""
    asked = [
        (rule.kind, number, trigrams) for rule in rules for number, trigrams in enumerate(trigram_query(rule.pattern))
    ]
    wanted = sorted({t for _, _, trigrams in asked for t in trigrams})
    found = let(
        F.lower(F.col(text_column)),
        lambda text: F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(text, t)),
    )
    postings = docs.select(F.col(id_column).alias("id"), F.explode(found).alias("trigram"))
    query = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("alternative"), F.lit(t).alias("trigram"), F.lit(len(trigrams)).alias("needed"))
            for kind, number, trigrams in asked
            for t in trigrams
        ]
    )
    queries = docs.sparkSession.range(1).select(F.inline(query))
    met = (
        postings.distinct()
        .join(F.broadcast(queries), "trigram")  # a few rows per rule
        .groupBy("id", "kind", "alternative", "needed")
        .count()
        .where("count = needed")
    )
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def spans_of(rule: Rule, rank: int, text: Column) -> Column:
    """start, rank, end and kind of the rule's matches, leftmost first and not overlapping.

    Positions count code points; the text between the matches tells where each starts.
    """
    none = F.array().cast(_SPANS)

    def located(matches: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        pieces = F.zip_with(
            F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)),
            F.zip_with(matches, values, lambda m, v: F.struct(F.length(m).alias("match"), F.length(v).alias("value"))),
            lambda gap, m: F.struct(F.length(gap).alias("gap"), m["match"].alias("match"), m["value"].alias("value")),
        )

        def step(state: Column, piece: Column) -> Column:
            start = state["at"] + piece["gap"]
            end = start + piece["match"]
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            spans = F.when(piece["value"] >= rule.shortest, F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        # Appending copies the list, so matches are taken in blocks, each counted from its own start.
        def block(all_pieces: Column) -> Callable[[Column], Column]:
            start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
            return lambda k: F.aggregate(F.slice(all_pieces, k * MATCH_BLOCK + 1, F.lit(MATCH_BLOCK)), start, step)

        def joined(blocks: Column) -> Column:
            def onward(state: Column, found: Column) -> Column:
                return F.struct((state["at"] + found["at"]).alias("at"), F.array_append(state["starts"], state["at"]).alias("starts"))

            def shifted(found: Column, by: Column) -> Column:
                return F.transform(
                    found["spans"],
                    lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"), s["kind"].alias("kind")),
                )

            origin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
            return F.flatten(F.zip_with(blocks, F.aggregate(blocks, origin, onward)["starts"], shifted))

        numbers = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / MATCH_BLOCK).cast("int"))
        spans = let(let(pieces, lambda p: F.transform(numbers, block(p))), joined)
        return F.when(F.size(matches) == 0, none).otherwise(spans)

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), located)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """id and ``spans`` of every row: start, rank, end and kind of each secret, by start, then rule order.

    ``end`` is exclusive.  NULL and empty texts have no spans.  Rows that share
    an id, or have none, share index entries, but each gets its own spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("_text"))
    listed = stored(candidates(rows, rules, "_id", "_text"), "secret-candidates")
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = [
        F.when(F.array_contains("kinds", rule.kind), spans_of(rule, rank, F.col("_text"))).otherwise(F.array().cast(_SPANS))
        if rule.kind in indexed
        else spans_of(rule, rank, F.col("_text"))
        for rank, rule in enumerate(rules)
    ]
    # A generator is never merged into what reads it, so each text is searched once.
    spans = F.explode(F.array(F.sort_array(F.flatten(F.array(*found)))))
    joined = rows.join(listed, rows["_id"].eqNullSafe(listed["id"]), "left")
    return joined.select(F.col("_id").alias(id_column), spans.alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the base kinds, and all spans as kind:start:end."""
    base = [rule.kind for rule in BASE_RULES]

    def listing(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count, base),
        F.sha2(listing(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )
