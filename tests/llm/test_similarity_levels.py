"""Near duplicates equal a brute-force join at every similarity, low ones and 1 included."""

import random

import pytest

from dailybars.llm import near_duplicates


def _shingles(text: str, words: int) -> set[tuple[str, ...]]:
    tokens = text.split()
    return {tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Invented texts: families that differ from their first member by more and more words."""
    pick, out = random.Random(5), {}
    for family in range(12):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 8, 40, 300]))]
        for member in range(8):
            own = list(base)
            for _ in range(int(len(base) * member * pick.choice([0, 0.01, 0.03]))):
                own[pick.randrange(len(own))] = f"x{pick.randrange(400)}"
            out[family * 100 + member] = " ".join(own)
    return out


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.6, 0.75, 0.8, 0.9, 1.0])
def test_links_equal_brute_force(spark, texts, similarity):
    sets = {k: _shingles(t, 2) for k, t in texts.items()}
    smallest = {k: k for k in sets}
    for _ in sets:  # labels spread along links until nothing changes
        new = {a: min(smallest[b] for b in sets if a == b or len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9) for a in sets}
        if new == smallest:
            break
        smallest = new
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(table, words=2, similarity=similarity).collect()}
    assert found == smallest


def test_impossible_similarity_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.find_near_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), similarity=0)
