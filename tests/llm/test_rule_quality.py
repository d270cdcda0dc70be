"""The rule ensemble: measures by a plain version, rules by hand, accuracy on texts held out."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from spokes.llm import rule_quality
from spokes.llm.rule_quality import MEASURES, Rule, fit_rules, text_measures, tree_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line]
    runs = Counter(zip(words, words[1:], words[2:]))
    share = lambda part, whole: part / max(whole, 1)
    among = lambda kind: sum(c in kind for c in text)
    letters = [c for c in text if c.isascii() and c.isalpha()]
    return (
        len(words), share(sum(map(len, words)), len(words)), share(sum(c.isupper() for c in letters), len(letters)),
        share(sum(c.isascii() and c.isdigit() for c in text), len(text)), share(among("#*$%&|<>@^~_=+\\{}[]"), len(text)), share(among("!?"), len(text)),
        share(among(".,;:"), len(text)), share(sum(ord(c) > 127 for c in text), len(text)), share(len(set(words)), len(words)),
        share(max(Counter(words).values(), default=0), len(words)), share(sum(n for n in runs.values() if n > 1), len(words)),
        share(len(set(lines)), len(lines)), share(len(words), len(lines)),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: half of them prose-like, half shouted, full of signs, or one word over and over."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "ne", "tor", "is", "um", "é"]) for _ in range(rng.randint(1, 4)))
    rows = [(None, None, None), ("", None, None), ("漢字 漢字\n漢字 漢字\n\n漢字 漢字", None, None), ("wörd " * 50_000, None, 0)]
    for n in range(600):
        words = [word() for _ in range(rng.randint(15, 80))]
        junk = [" ".join(words).upper() + "!!", " ".join(w + "###" for w in words), " ".join(words[:1] * 40)][n % 3]
        rows.append((junk, n, 0) if n % 2 else (" ".join(words) + ".\n" + word(), n, 1))
    return spark.createDataFrame(rows, "text string, n_words int, label int")  # n_words: a name of the operator's own


def test_measures_equal_plain_version(labelled):
    for row in labelled.select("text", text_measures("text").alias("m")).collect():
        assert tuple(row.m) == pytest.approx(plain_measures(row.text)), row.text


def test_learned_rules_hold_on_other_texts(labelled):
    measured = labelled.select("text", "label", text_measures("text").alias("m")).select("text", "label", "m.*").cache()
    unseen = "crc32(coalesce(text, '')) % 3 = 0"
    model = fit_rules(measured.filter(f"not ({unseen})"))
    assert 0 < len(model.weights) < 60
    scored = measured.filter(unseen).select("label", model.score().alias("score"))
    assert scored.filter("score is null or score < 0 or score > 1").isEmpty()
    known = scored.filter("label is not null")
    assert known.filter("(score >= 0.5) = (label = 1)").count() > 0.97 * known.count()


def test_few_or_no_labels(spark, labelled):
    measured = labelled.select("label", text_measures("text").alias("m")).select("label", "m.*")
    score = lambda rows: measured.limit(1).select(fit_rules(rows).score()).first()[0]
    assert score(measured.limit(0)) == 0.5
    assert score(measured.filter("label = 1").limit(3)) == pytest.approx(4 / 5)
    assert 0 <= score(measured.filter("label is not null").limit(20)) <= 1


def test_paths_become_rules():
    description = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=13
  If (feature 0 <= 5.0)
   If (feature 0 <= 2.5)
    Predict: 0.0
   Else (feature 0 > 2.5)
    Predict: 1.0
  Else (feature 0 > 5.0)
   Predict: 0.0
"""
    name = MEASURES[0]
    assert tree_rules(description) == {
        Rule(((name, -math.inf, 5.0),)), Rule(((name, -math.inf, 2.5),)), Rule(((name, 2.5, 5.0),)), Rule(((name, 5.0, math.inf),)),
    }
    assert str(Rule(((name, 2.5, 5.0),))) == f"2.5 < {name} <= 5"
    assert rule_quality.RuleModel(0.0).score() is not None
