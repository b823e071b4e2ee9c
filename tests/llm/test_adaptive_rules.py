from collections import Counter

import numpy as np
import pytest

from carespark.llm import adaptive_rules
from tests.llm.cases import documents, no_documents, odd_texts, words


def plain_counts(text):
    """The documented counts, word by word."""
    text = text or ""
    found, word = [], ""
    for c in text + " ":
        if c in " \t\n\v\f\r":
            found += [word] if word else []
            word = ""
        else:
            word += c
    runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_counts_match_a_plain_count(spark):
    texts = odd_texts() + [" ".join(words(2, 20) * 5), "a b c a b c d\na b\na b\n# <x>"]
    docs = documents(spark, texts)
    rows = adaptive_rules.apply_rules(docs).collect()
    assert len(rows) == len(texts) + 4
    for r in rows:
        text = "a text without an id" if r.doc_id is None else texts[r.doc_id]
        assert tuple(r[1:6]) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_thresholds_follow_the_source(spark):
    plain = [" ".join(words(i, 80)) for i in range(120)]
    code = [" ".join(w + " |" for w in words(i, 80)) for i in range(120)]
    odd = " ".join(w + "###" for w in words(999, 80))
    rows = [(i, t, "en", "prose", 0, "", "") for i, t in enumerate(plain + [odd])]
    rows += [(1000 + i, t, "en", "tables", 0, "", "") for i, t in enumerate(code)]
    docs = spark.createDataFrame(rows, documents(spark, []).schema)
    dropped = {r.doc_id for r in adaptive_rules.apply_rules(docs).collect() if not r.kept}
    assert dropped == {120}
    assert adaptive_rules.keep_good(docs).count() == 240
    assert adaptive_rules.keep_good(docs).columns == docs.columns


def test_limits_equal_those_of_exact_quantiles(spark):
    rng = np.random.default_rng(2)
    groups = {("en", "a"): 203, ("en", None): 41, ("de", "a"): 117}
    rows = [(lang, source, *map(float, rng.gamma(2, 1 + k % 3, 4))) for k, ((lang, source), n) in enumerate(groups.items()) for _ in range(n)]
    schema = "lang string, source string, " + ", ".join(f"{m} double" for m in adaptive_rules.MEASURES)
    found = {(r.group_lang, r.group_source): r for r in adaptive_rules.thresholds(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == groups.keys()
    for k, (name, m) in enumerate(adaptive_rules.MEASURES.items(), 2):
        for end, q, sign in (("high", m.quantile, 1), ("low", 1 - m.quantile, -1)):

            def limit(chosen):
                outer, middle = (np.quantile([r[k] for r in chosen], x, method="inverted_cdf") for x in (q, 0.5))
                return outer + adaptive_rules.REACH * (outer - middle) + sign * m.margin

            for lang, source in groups:
                expected = limit(rows)
                for chosen in ([r for r in rows if r[0] == lang], [r for r in rows if r[:2] == (lang, source)]):
                    weight = len(chosen) / (len(chosen) + adaptive_rules.PRIOR_DOCUMENTS)
                    expected = weight * limit(chosen) + (1 - weight) * expected
                assert found[lang, source][f"{name}_{end}"] == pytest.approx(expected)


def test_rows_that_share_an_id_are_judged_on_their_own(spark):
    good, bad = " ".join(words(1, 80)), "too short"
    rows = [(i, t, "en", None, 0, "", "") for i in (5, None) for t in (good, bad)]
    kept = adaptive_rules.keep_good(spark.createDataFrame(rows, documents(spark, []).schema)).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(5, good), (None, good)]


def test_no_documents(spark):
    assert adaptive_rules.apply_rules(no_documents(spark)).collect() == []
