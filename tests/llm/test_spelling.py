"""Spelling variants equal a comparison of all words with each other."""

import random
from collections import Counter

from dailybars.llm import spelling


def _edits(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _edits(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def test_against_all_pairs(spark, monkeypatch):
    # invented words over few letters, so that many are near; chains of forms, and a word of hundreds of letters
    pick = random.Random(3)
    words = ["".join(pick.choice("abnàÿé") for _ in range(pick.choice([7, 7, 8, 9]))) for _ in range(500)]
    long = "abcdefgh" * 60
    counts = Counter({w: pick.choice([1, 2, 3]) for w in words}) | Counter({"marketing": 300, "markting": 30, "marking": 2, long: 40, long[:-1]: 3, "short": 9})
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    expected = _expected({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert expected["marking"][1] == "marketing"
    for open_rows, tile in ((8192, 512), (40, 16)):  # small limits cut blocks into sections and tiles
        monkeypatch.setattr(spelling, "OPEN_ROWS", open_rows)
        monkeypatch.setattr(spelling, "TILE", tile)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(rows).collect()} == expected
    assert spelling.group_spellings(rows.limit(0)).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Don't STOP ÀÉ×x1y"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.word_runs(docs).collect()] == [(1, w) for w in ("don", "t", "stop", "ÀÉ×x", "y")]
