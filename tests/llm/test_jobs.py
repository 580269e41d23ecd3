"""The jobs over whole tables, column by column, on a small folder of tables made up for the tests."""

import math
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from agroclim.llm import (
    bpe_lexicon,
    class_ngrams,
    line_dedup,
    merkle,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_spans,
    url_rules,
    vector_codes,
    vector_search,
)

WORDS = [f"{a}{b}" for a in ("stone", "river", "cloud", "ember", "field") for b in ("", "s", "ed", "ing", "ward")]
# The credentials are made up.
ODD = [None, "", " \n\t", "É naïve\ntoken = 'abcdefgh'\npassword: x", "AKIA" + "Q" * 16 + " " + "0a" * 12, "漢字 one\n\ntwo  three\n" * 3]


@pytest.fixture(scope="module")
def documents():
    draw = np.random.default_rng(11)
    texts = [" ".join(draw.choice(WORDS, draw.integers(3, 200))) + f"\nline {i % 4}\nend" for i in range(60)]
    return [(i, t, ("en", "de", None)[i % 3], ("web", "books", None, "news")[i % 4], len(t) if t else None) for i, t in enumerate([*ODD, *texts, *texts[:5]])]


@pytest.fixture(scope="module")
def embeddings():
    draw = np.random.default_rng(12)
    rows = [(i, draw.normal(size=16).astype("float32").tolist(), int(draw.integers(3))) for i in range(130)]
    bad = [None, [None] + [0.5] * 15, [math.nan] + [0.5] * 15, [math.inf] + [0.5] * 15]
    return rows + [(1000 + 20 * i, v, None) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, documents, embeddings):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int"),
        "embeddings": (embeddings, "vec_id long, embedding array<float>, label int"),
        "pages": ([(1, "http://a.example.com/de/x?y", ""), (2, None, None), (3, "http://b.org/en", "")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(frame):
    return {r[0]: r for r in frame.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_digests(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe_lexicon.TOKENIZER_FILE))
    rows = by_id(bpe_lexicon.document_tokens(spark, folder))
    for i, text, *_ in documents:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(rows[i]) == (i, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest())


def test_tokens_of_each_line(spark, folder, documents):
    """Against the library's own offsets: a token belongs to the line in which it starts."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(dict)
    for r in token_spans.document_section_tokens(spark, folder).collect():
        found[r["doc_id"]][r["section"]] = (r["start"], r["end"], r["n_tokens"])
    for i, text, *_ in documents:
        if text and text.isascii():
            ends = list(accumulate(len(line) + 1 for line in text.split("\n")))
            starts = [0, *ends[:-1]]
            ends[-1] -= 1
            encoded = library.encode(text, add_special_tokens=False)
            counts = Counter(bisect_right(starts, a) - 1 for a, _ in encoded.offsets)
            assert sum(n for *_, n in found[i].values()) == len(encoded.ids)
            assert [found[i][k] for k in range(len(starts))] == [(s, e, counts[k]) for k, (s, e) in enumerate(zip(starts, ends))]


def test_neighbours(spark, folder, embeddings):
    vectors = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v, _ in embeddings if i < 1000}
    found = defaultdict(list)
    for r in vector_search.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, rows in found.items():
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:20]
        assert rows == [(k + 1, i, -score) for k, (score, i) in enumerate(best)]


def test_mix(spark, folder, documents):
    rows = by_id(mixing.document_mix(spark, folder))
    sizes = {i: len(words(t)) for i, t, *_ in documents}
    sources = defaultdict(int)
    for i, _, _, source, _ in documents:
        sources[source] += sizes[i]
    order = sorted(sources, key=lambda s: (s is None, s))
    weights = {s: 1 + k % 3 for k, s in enumerate(order)}
    targets, total = {}, sum(sources.values())
    while len(targets) < len(order):  # sources over their limit are set first, the rest share what remains
        rest, share = total - sum(targets.values()), sum(weights[s] for s in order if s not in targets)
        over = [s for s in order if s not in targets and rest * weights[s] / share > 3 * sources[s]]
        targets |= {s: 3 * sources[s] for s in over} or {s: rest * weights[s] / share for s in order if s not in targets}
    taken = defaultdict(int)
    for i, _, _, source, _ in documents:
        assert (rows[i]["size"], rows[i]["source_size"]) == (sizes[i], sources[source])
        assert rows[i]["target"] == pytest.approx(targets[source]) and rows[i]["taken"] in [k * sizes[i] for k in range(4)]
        taken[source] += rows[i]["taken"]
    assert all(abs(taken[s] - targets[s]) <= 210 for s in order)  # the longest text has 203 words


def test_secret_digests(spark, folder, documents):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = by_id(secret_scan.document_secrets(spark, folder))
    for i, text, *_ in documents:
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]{16,}", text or "")]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text or "")]
        listing = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = Counter(kind for *_, kind in spans)
        assert tuple(rows[i]) == (i, counts["assign"], counts["access"], counts["hex"], sha256(listing.encode()).hexdigest(), listing)


def test_shards(spark, folder, documents):
    rows = by_id(sharding.document_shards(spark, folder))
    homes, slots = defaultdict(set), defaultdict(list)
    for i, text, *_ in documents:
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"], rows[i]["law"], rows[i]["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        homes[data].add(rows[i]["shard"])
        slots[rows[i]["shard"]].append(rows[i]["slot"])
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_other_jobs_over_documents(spark, folder, documents):
    """Their operators are compared in full elsewhere; here, one row per document and the columns asked for."""
    wanted = {
        simhash.document_near_duplicates: {"fingerprint", "component_id"},
        quality.document_quality: {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"},
        line_dedup.document_line_dedup: {"text", "dropped_lines"},
        class_ngrams.document_scores: {"held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"},
    }
    for job, columns in wanted.items():
        rows = by_id(job(spark, folder))
        assert set(rows) == {d[0] for d in documents} and columns <= set(rows[0].asDict())
        if job is class_ngrams.document_scores:
            assert all(rows[i]["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2) for i in rows)
            assert all(rows[i]["n_tokens"] == len(words(t)) + 1 for i, t, *_ in documents)


def test_page_verdicts(spark, folder):
    rows = by_id(url_rules.page_verdicts(spark, folder))
    assert tuple(rows[1]) == (1, "a.example.com", "/de/x", "example.com/de/", "block")
    assert tuple(rows[2]) == (2, "", "", None, "allow") and tuple(rows[3]) == (3, "b.org", "/en", None, "allow")


def test_embedding_codes(spark, folder, embeddings):
    rows = by_id(vector_codes.embedding_codes(spark, folder))
    assert set(rows) == {i for i, *_ in embeddings if i < 1000}
    by_label = defaultdict(int)
    for i, _, label in embeddings[:130]:
        by_label[label] += rows[i]["error"]
    assert all(rows[i]["label_error"] == by_label[label] and len(rows[i]["code"]) == 16 for i, _, label in embeddings[:130])
    assert len({r["codebooks_sha256"] for r in rows.values()}) == 1


def test_proofs_fail_for_altered_documents(spark, folder, documents):
    rows = by_id(merkle.document_proofs(spark, folder))
    for i, text, lang, source, n_chars in documents:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)]
        assert rows[i]["leaf"] == sha256("".join(fields).encode()).hexdigest()
        assert rows[i]["verified"] == (n_chars is None or zlib.crc32(str(i).encode()) % 7 != 0) == (rows[i]["folded_root"] == rows[i]["root"])
