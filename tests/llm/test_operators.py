"""The text operators on small invented rows: nulls, empty texts, ties, repeats, clashing column names, empty tables."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from dailybars.llm import (byte_pairs, exact_duplicates, language, mixing, near_duplicates, nearest_vectors, quality,
                           token_files, toxicity, web_archive)
from dailybars.llm.components import connected_components
from dailybars.llm.wavelet import WaveletMatrix
from dailybars.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, score double, `count` int, slot int, label string"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
# invented texts: copies in other case, a near copy, an empty and a null text, one without letters, odd characters, a repeated row
BASE = " ".join(f"alpha{i}" for i in range(100))
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE.replace("alpha50", "beta")), (4, ""), (5, None), (6, "12 34 !?"), (7, LONG),
         (8, "Éa’s \x1c  it's 漢字 😀"), (9, "one two"), (9, "one two"), (None, "no key at all"), (10, "ONE two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "en", "a", 0.5, 1, 2, "x") for k, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def test_exact_duplicates_keep_the_largest_key(docs, nothing):
    rows = {r.doc_id: r for r in exact_duplicates.mark_exact_duplicates(docs, digest_all=True).collect()}
    assert (rows[1].keep_id, rows[2].keep_id, rows[1].group_size, rows[1].kept, rows[2].kept) == (2, 2, 2, False, True)
    assert rows[4].keep_id == rows[5].keep_id == 5 and rows[9].keep_id == 10 and rows[9].group_size == 3
    assert rows[7].text_sha256 == hashlib.sha256(LONG.encode()).hexdigest() and rows[3].kept
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8, 10]
    assert not exact_duplicates.drop_exact_duplicates(nothing).count() + exact_duplicates.mark_exact_duplicates(nothing).count()


def test_near_duplicates(docs, nothing):
    rows = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs, words=3, similarity=0.9).collect()}
    assert (rows[1].n_shingles, rows[2].component_id, rows[3].component_id) == (98, 1, 1)
    assert (rows[4].n_shingles, rows[5].n_shingles, rows[5].component_id, rows[9].n_shingles, rows[10].component_id) == (0, 0, 5, 1, 9)
    kept = near_duplicates.drop_near_duplicates(docs, words=3, similarity=0.9)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.find_near_duplicates(nothing).count() == 0


def test_near_duplicates_with_shared_and_missing_keys(spark):
    # invented texts: key 2 is both a copy of key 1 and a text of its own, key 3 has two copies of one text, and two rows have no key
    other, third, fourth = (BASE.replace("alpha", name) for name in ("beta", "gamma", "delta"))
    texts = [(1, BASE), (2, BASE.upper()), (2, other), (3, third), (3, third.replace("gamma50", "x")), (None, fourth), (None, fourth.upper()),
             (None, ""), (None, ""), (2, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(rows, words=3, similarity=0.9).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()[:5]) for r in kept) == [
        (0, ""), (0, ""), (0, "delta"), (1, "alpha"), (2, ""), (2, "beta0"), (3, "gamma")]


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_matching_sets_share_enough_signatures(similarity):
    rng = np.random.default_rng(3)
    for size in (1, 7, 40, 300, 3000):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        gone = int(len(base) * (1 - similarity))  # the most that still matches when only one side loses n-grams
        other = base[gone:]
        if len(other) and len(other) / len(base) >= similarity:
            shared = np.intersect1d(near_duplicates.signatures(base, similarity), near_duplicates.signatures(other, similarity))
            levels = np.bincount((shared & 255).astype(int))
            assert any(n >= near_duplicates.segments_of(i, similarity)[1] for i, n in enumerate(levels) if n)


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_only_like_sets_share_tokens(similarity):
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 40, 300, 3000):
        for _ in range(20):
            base, unlike = (np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)) for _ in range(2))
            near = np.unique(np.concatenate([base[int(size * (1 - similarity) / 2):], unlike[:int(size * (1 - similarity) / 4)]]))
            (tokens, needs), (other, _), (far, _) = (near_duplicates.set_tokens(s, similarity) for s in (base, near, unlike))
            assert not len(np.intersect1d(tokens, far))
            if len(np.intersect1d(base, near)) / len(np.union1d(base, near)) >= similarity:
                need, shared = dict(zip(tokens & 255, needs)), np.bincount(np.intersect1d(tokens, other) & 255, minlength=256)
                assert any(shared[level] >= n for level, n in need.items())


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {found[i] for i in range(21)} == {0} and found[40] == 30


def test_mix_meets_targets_and_repeats_itself(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), "en", s, 0.0, 0, 0, "") for i, s in enumerate(["a", "b", "c", None] * 250)]
    docs = spark.createDataFrame([*rows, (5000, None, "en", "a", 0.0, 0, 0, ""), (None, "w w", "en", "a", 0.0, 0, 0, "")], SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4 and all(r.copies <= 3 for r in own)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.plan_mix(nothing).count() == 0


def test_shares_above_the_limit_go_to_the_others():
    assert mixing.share_targets([10, 100, 100], [5, 2, 1], 210) == [30, 120, 60]
    assert mixing.share_targets([0, 10], [5, 2], 10) == [0, 10]


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    content = (folder() / "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, start = Tokenizer.from_str(content), 0
    shards = token_files.write_token_files(docs, content, new_run_dir(spark, "t"), end_id=2)
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    expected = sorted(TEXTS, key=lambda r: (r[0] or 0, r[1] or ""))
    for row, (key, text) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (key, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.find_token(shards, 2).count() == len(TEXTS)
    empty = token_files.write_token_files(nothing, content, new_run_dir(spark, "t"), end_id=2)
    assert token_files.read_token_files(empty).count() == 0


def test_wavelet_matrix_against_the_plain_sequence():
    tokens = np.random.default_rng(1).integers(0, 37, 3000).astype(np.uint16)
    matrix, extra = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens, 6).to_bytes({"n": np.arange(3)}))
    assert (matrix.tokens() == tokens).all() and extra["n"].tolist() == [0, 1, 2]
    at = np.array([0, 5, 2999, 512, 511])
    assert (matrix.access(at) == tokens[at]).all()
    for token in (0, 36, 37, 63, 64):
        assert matrix.occurrences(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert matrix.count(token, 100, 2000) == (tokens[100:2000] == token).sum()


def test_byte_pairs_match_the_library_and_decode(docs, nothing):
    import tiktoken

    ranks = byte_pairs.load_ranks(str(folder() / "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    want = sorted((k or 0, np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t in TEXTS)
    assert sorted((r.doc_id or 0, bytes(r.ids), bytes(r.decoded)) for r in rows) == want
    assert byte_pairs.encode_texts(nothing, ranks).count() == 0


def test_byte_pairs_keep_blocks_of_equal_content(spark, docs):
    ranks = byte_pairs.load_ranks(str(folder() / "byte_bpe_50k.tiktoken"))
    assert byte_pairs.encode_texts(docs.union(docs), ranks).count() == 2 * len(TEXTS)
    word = "x" * 999 + " "  # each of the three rows fills a block
    long = spark.range(1).selectExpr("1L as doc_id", f"repeat('{word}', {byte_pairs.BLOCK_CHARS // 1000 + 1}) as text", "explode(sequence(1, 3)) as copy")
    assert [r.doc_id for r in byte_pairs.encode_texts(long, ranks).select("doc_id").collect()] == [1, 1, 1]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(3, "u3", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "a\r\nb", None), (4, "u4", ""), (5, "u", "x")],
                                  "page_id long, url string, html string")
    web_archive.write_archive(web_archive.record_headers(pages, revisit_from=3), path := new_run_dir(spark, "w"))
    records = {bytes(r.record) for r in web_archive.read_archive(spark, path).collect()}
    assert len(records) == 5 and spark.read.parquet(f"{path}/payloads").count() == 3
    one = next(r for r in records if b"<urn:page:1>\r\nWARC-Date" in r)
    assert one.startswith(b"WARC/1.1\r\nWARC-Type: response") and one.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    three = next(r for r in records if b"ID: <urn:page:3>" in r)
    assert b"revisit" in three and b"Refers-To: <urn:page:1>" in three and b"Content-Length: 0" in three
    assert sum(b"WARC-Type: revisit" in r for r in records) == 1  # payloads under three bytes are never revisits


def test_nearest_vectors_against_brute_force(spark):
    x = np.random.default_rng(2).standard_normal((3000, 8)).round(1)
    x[100:1500] = x[100]  # many equal vectors
    bad = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0, None] + [1.0] * 6), (None, [1.0] * 8)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), (0, x[0].tolist()), *bad], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest_vectors(table, table.vec_id % 100 == 0, k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(found) == 30
    for query, rows in found.items():
        score = (x * x[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != query][:5]
        assert sorted(rows) == [(n + 1, i, score[i]) for n, i in enumerate(order)]
    assert nearest_vectors.nearest_vectors(table.limit(0), table.vec_id == 0).count() == 0


def test_nearest_vectors_of_several_lengths(spark):
    x = np.random.default_rng(6).standard_normal((40, 8))
    rows = [*((i, v.tolist()) for i, v in enumerate(x)), (100, [1.0] * 9), (110, [2.0] * 3), (111, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors.nearest_vectors(table, table.vec_id % 10 == 0, k=2).collect()}
    want = {(110, 1): 111}
    for query in range(0, 40, 10):
        order = [int(i) for i in np.argsort(-(x @ x[query])) if i != query]
        want |= {(query, 1): order[0], (query, 2): order[1]}
    assert found == want


# invented sentences in three languages and two scripts
SAMPLES = {"en": "the cat and the dog were walking through the old town ", "ru": "кошка и собака гуляли по старому городу вчера ",
           "es": "el gato y la perra caminaban por las calles de la ciudad "}


def test_languages_and_spans(spark, nothing):
    labelled = spark.createDataFrame([(i, t * 5, l) for i, (l, t) in enumerate(SAMPLES.items())] + [(9, None, "en"), (10, "x", None)],
                                     "doc_id long, text string, lang string")
    model = language.train_languages(labelled)
    texts = spark.createDataFrame([(1, SAMPLES["en"]), (2, SAMPLES["es"] * 6 + SAMPLES["ru"] * 3), (3, None), (4, "12 !"), (5, "город")],
                                  "doc_id long, text string")
    rows = {r.doc_id: r for r in language.identify_languages(texts, model).collect()}
    assert [rows[i].lang_pred for i in range(1, 6)] == ["en", "es", "und", "und", "ru"]
    assert [s.lang for s in rows[2].spans] == ["es", "ru"] and rows[2].spans[1].first_word == 72
    assert sorted(r.doc_id for r in language.keep_identified(texts, model).collect()) == [1, 2, 5]
    assert language.identify_languages(texts, language.train_languages(nothing)).where("lang_pred != 'und'").count() == 0


def test_languages_do_not_depend_on_the_next_text(spark):
    labelled = spark.createDataFrame([(i, t * (1 if l == "es" else 40), l) for i, (l, t) in enumerate(SAMPLES.items())],
                                     "doc_id long, text string, lang string")
    model = language.train_languages(labelled)
    numbers = " ".join(str(i * 7919) + "%" for i in range(300))  # invented table of numbers
    texts = spark.createDataFrame([(1, "walking"), (2, numbers), (3, "walking"), (4, " " * 500 + "the dog")], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r.lang_pred for r in language.identify_languages(texts, model).collect()}
    assert rows == {1: "en", 2: "und", 3: "en", 4: "en"}


def test_best_path_matches_plain_viterbi():
    rng = np.random.default_rng(4)
    texts = [rng.normal(size=(n, 3)) * 3 for n in (1, 2, 30, 75)]
    for scores, path in zip(texts, language.label_words(texts, 4.0), strict=True):
        total = scores[0]
        for row in scores[1:]:
            total = row + np.maximum(total, total.max() - 4.0)
        value = scores[np.arange(len(path)), path].sum() - 4.0 * (path[1:] != path[:-1]).sum()
        assert value == pytest.approx(total.max())


def test_classifiers_on_invented_labels(spark, docs, nothing):
    prose = [f"This is calm sentence number {i}, and it goes on for a while." for i in range(60)]
    # invented rude and shouted texts
    rows = [(i, t, 1, 0) for i, t in enumerate(prose)] + [(100 + i, t.upper() + "!!! ***", 0, 1) for i, t in enumerate(prose)]
    rows += [(300 + i, t + " you blockhead", 1, 1) for i, t in enumerate(prose)] + [(999, None, None, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    good = {r.doc_id: r.score for r in quality.score_quality(labelled, quality.train_quality(labelled)).collect()}
    assert all((good[i] >= 0.5) == (i < 100 or i >= 300) for i in good if i != 999) and 0 <= good[999] <= 1
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, toxicity.train_toxicity(labelled)).collect()}
    assert all((toxic[i] >= 0.7) == (i >= 100) for i in toxic if i != 999) and 0 <= toxic[999] <= 1
    plain = nothing.selectExpr("doc_id", "text", "slot as quality", "slot as toxic")
    assert quality.score_quality(docs, quality.train_quality(plain)).count() == len(TEXTS)
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(plain)).count() == len(TEXTS)


def _invented_words(seed: int, n: int) -> list[str]:
    """Random letters that stand for words."""
    letters = np.random.default_rng(seed).integers(97, 123, (n, 9), dtype=np.uint8)
    return [bytes(row).decode() for row in letters]


def test_toxicity_knows_a_broad_vocabulary(spark):
    # invented insults, each in four texts only
    rude, plain, rng = _invented_words(1, 150), _invented_words(2, 300), np.random.default_rng(3)
    say = lambda *extra: " ".join([*rng.choice(plain, 12), *extra, *rng.choice(plain, 12)])
    labelled = spark.createDataFrame([(i, say(rude[i % 150]), 1) for i in range(600)] + [(i, say(), 0) for i in range(600, 3000)],
                                     "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(i, say(word)) for i, word in enumerate(rude)] + [(i, say()) for i in range(150, 300)], "doc_id long, text string")
    rows = toxicity.score_toxicity(texts, toxicity.train_toxicity(labelled)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 150) for r in rows]) > 0.95


def test_quality_depends_on_what_a_text_says(spark):
    # invented words of one length, so good and bad texts have the same layout
    good, bad, rng = _invented_words(4, 60), _invented_words(5, 60), np.random.default_rng(6)
    texts = [(i, " ".join(rng.choice(good if i % 2 else bad, 30)), i % 2) for i in range(500)]
    model = quality.train_quality(spark.createDataFrame(texts[:400], "doc_id long, text string, quality int"))
    rows = quality.score_quality(spark.createDataFrame(texts[400:], "doc_id long, text string, quality int"), model).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows)
