"""Text operators against plain versions of the same rules, on small random rows."""

import base64
import hashlib
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dailybars.llm import exact_duplicates, language, quality, toxicity, web_archive
from dailybars.llm.common import key_filter
from dailybars.workspace import new_run_dir


def _texts(seed: int, n: int) -> list[str | None]:
    """Random short texts from few letters, so that many are equal but for their case, and some are null."""
    rng = np.random.default_rng(seed)
    return [None if rng.random() < 0.05 else "".join(rng.choice(list("aAbÄ "), rng.integers(0, 5))) * int(rng.choice([1, 1, 80])) for _ in range(n)]


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_key_filter_loses_no_key_and_passes_few_others(spark):
    wanted, others = spark.range(0, 20_000, 2), spark.range(1, 200_000, 2)
    kept, rest = key_filter(wanted, [F.col("id")], 20_000).split(wanted.union(others), [F.col("id")])
    found = {r.id for r in kept.collect()}
    assert found >= set(range(0, 20_000, 2)) and len(found) < 11_000 + 0.05 * 100_000
    assert len(found) + rest.count() == 110_000
    twice = wanted.where("id < 100").union(wanted)
    kept, _ = key_filter(twice, [F.col("id")], 20_000, repeated=True).split(twice, [F.col("id")])
    assert {r.id for r in kept.collect()} >= set(range(0, 100, 2)) and kept.count() < 600


def test_exact_duplicates(spark):
    rows = list(enumerate(_texts(1, 800)))
    groups = defaultdict(list)
    for key, text in rows:
        groups[_lower(text)].append(key)
    want = [(key, max(own := groups[_lower(text)]), len(own), key == max(own), hashlib.sha256(_lower(text).encode()).hexdigest()) for key, text in rows]
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in rows], "doc_id long, text string, __row int, count int")
    assert sorted(map(tuple, exact_duplicates.mark_exact_duplicates(docs, digest_all=True).collect())) == want
    kept = exact_duplicates.drop_exact_duplicates(docs.withColumnRenamed("__row", "slot"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_archived_pages(spark):
    rows = [*enumerate(_texts(2, 400)), (7, "again"), (7, "again")]
    first = defaultdict(lambda: 1 << 60)
    for key, html in rows:
        first[html or ""] = min(first[html or ""], key)
    want = []
    for key, html in rows:
        payload, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((f"<urn:page:{key}>", "response" if key == origin else "revisit", f"sha1:{digest}", "" if key == origin else f"<urn:page:{origin}>", payload))
    pages = spark.createDataFrame([(k, t, None, b"", 1) for k, t in rows], "page_id long, html string, url string, payload binary, sha256 int")
    web_archive.write_archive(web_archive.record_headers(pages), path := new_run_dir(spark, "w"))
    field = lambda name: F.coalesce(web_archive.header_field(F.col("header"), name), F.lit(""))
    read = web_archive.read_archive(spark, path).select(*map(field, ["WARC-Record-ID", "WARC-Type", "WARC-Payload-Digest", "WARC-Refers-To"]), "payload")
    assert sorted((*r[:4], bytes(r[4])) for r in read.collect()) == sorted(want)
    assert spark.read.parquet(f"{path}/payloads").count() == len(first)
    web_archive.write_archive(web_archive.record_headers(pages.limit(0)), path := new_run_dir(spark, "w"))
    assert web_archive.read_archive(spark, path).count() == 0


def test_toxicity_scores(spark):
    rng, texts = np.random.default_rng(3), _texts(3, 200)
    grams = sorted({bytes(g) for g in rng.choice(np.frombuffer(b"ab \xc3\x84", np.uint8), (900, 5))})
    weights = dict(zip(grams, rng.normal(size=len(grams)), strict=True))
    model = toxicity.ToxicityModel(np.array([int.from_bytes(g, "big") for g in grams], np.uint64), np.array(list(weights.values())), -0.3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    for key, text in enumerate(texts):
        padded = _lower(text).encode() + b" " * 5
        held = {padded[i:i + 5] for i in range(len(padded) - 4)}
        assert scores[key] == pytest.approx(1 / (1 + math.exp(-sum(weights.get(g, 0) for g in held) + 0.3)))


def test_quality_votes():
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    known, asked, labels = unit(rng.normal(size=(50, 6))), unit(rng.normal(size=(20, 6))), rng.integers(0, 2, 50).astype(float)
    model = quality.QualityModel(np.zeros(0), np.zeros((0, 6)), known, labels, 0.5)
    for vector, score in zip(asked, quality.vote(asked, model, 7), strict=True):
        near = sorted(((float(vector @ v), label) for v, label in zip(known, labels, strict=True)), reverse=True)[:7]
        assert score == pytest.approx(sum(max(c, 0) * label for c, label in near) / sum(max(c, 0) for c, _ in near))


def test_quality_learns_from_long_texts(spark):
    # invented words; each text has about 100 KB
    good, bad = ("".join(chr(97 + (i * step) % 26) for i in range(4000)) for step in (3, 5))
    rows = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"), F.concat_ws(
        " ", F.when(F.col("id") % 2 == 1, F.lit(good)).otherwise(F.lit(bad)), F.repeat(F.sha2(F.col("id").cast("string"), 256), 1500)).alias("text"))
    scores = quality.score_quality(rows, quality.train_quality(rows), neighbours=1).collect()
    assert len(scores) == 60 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_the_shortcut_for_texts_in_one_language_changes_nothing(monkeypatch):
    rng = np.random.default_rng(5)
    names = np.array(["a", "b", "c"])
    scripts = np.zeros((len(language.SCRIPT_RANGES) + 1, 3), np.float32)
    model = language.LanguageModel(names, rng.normal(scale=2, size=(language.SLOTS, 3)).astype(np.float32), scripts)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(rng.integers(1, 60))) for _ in range(300)]
    batch = pa.record_batch({"text": texts, "__letter": [True] * len(texts)})
    answers = lambda: [[part.to_pylist() for part in found[1:]] for found in language._label([batch], model, 12.0, "text")]
    short = answers()
    monkeypatch.setattr(language, "_contested", lambda words, home, doc, first, penalty: np.ones(len(first), bool))
    assert short == answers()
    assert 0 < sum(len(spans) > 1 for spans in short[0][2]) < len(texts)
