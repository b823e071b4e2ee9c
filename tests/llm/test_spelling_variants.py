import random
from collections import Counter

from carespark.llm import spelling_variants
from tests.llm.cases import documents, no_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    counts = Counter(w for t in texts for w in spelling_variants.re.findall(spelling_variants.WORD, (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 5 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def found(docs):
    rows = spelling_variants.spelling_variants(docs).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "ROWS", 7)
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 20)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(250)]
    weights = [1 / (i + 1) for i in range(250)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=60)) for _ in range(80)] + [None, "", "aaaaaaa " * 30, "AAAAAA-aaaaaa;" * 3]
    docs = documents(spark, texts).repartition(4)
    result = found(docs)
    assert result == expected([r.text for r in docs.select("text").collect()])
    assert any(r[1] for r in result) and any(r[4] > 2 for r in result)


def test_forms_are_followed_to_the_last(spark):
    # Each word is five times as frequent as the one before it.
    texts = ["letter " * 5, "lettre " * 5, "lettern " * 25, "letterna " * 125, "letternas " * 625, "Écoles écoles " * 9]
    rows = {r[0]: r for r in found(documents(spark, [None] * 3 + texts))}
    assert rows["letter"][1:3] == ("lettern", "letternas") and rows["letternas"][1:3] == ("", "letternas")
    assert rows["lettre"][4] == 0  # two edits away
    assert rows["Écoles"][4] == 1 and rows["écoles"][3] == 9  # only A-Z are lower-cased
    assert found(no_documents(spark)) == []
