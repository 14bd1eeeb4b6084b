"""Language models against a plain Kneser-Ney version, in scripts of many characters, and rejection.

The texts are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starfeed.llm import language


def invented(letters: str, seed: int, n: int = 40) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(30, 60))) for _ in range(n)]


#: The letters of "zh" have the lower fifteen bits of Latin ones; "ko" shares none; "xx" lies beyond
#: the first 65,536 characters.
LETTERS = {"en": "abcdefgo", "zh": "".join(chr(0x8000 + ord(c)) for c in "abcdefgo"), "ja": "ぁあぃいヵ聡",
           "ko": "가각갂갃갅닁", "xx": "𠀀𠀁𠀂𠀃𠀄"}


def histories(text):
    for word in text.lower().split():
        padded = [0, 0, " ", *word, " "]
        yield from (tuple(padded[i - 3:i + 1]) for i in range(3, len(padded)))


def plain_model(texts):
    """The chance of a character after three others, discounted and interpolated order by order."""
    counts = {4: Counter(gram for text in texts for gram in histories(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in {g[-order - 1:] for g in counts[4]})
    totals, kinds = defaultdict(int), defaultdict(int)
    for order, grams in counts.items():
        for gram, n in grams.items():
            totals[order, gram[:-1]] += n
            kinds[order, gram[:-1]] += 1

    def chance(gram):
        value = language.FLOOR
        for order in range(1, 5):
            part = gram[-order:]
            if total := totals.get((order, part[:-1])):
                value = (max(counts[order][part] - language.DISCOUNT, 0) / total
                         + language.DISCOUNT * kinds[order, part[:-1]] / total * value)
        return value

    return chance


def test_entropies_equal_plain_models(spark):
    texts = {lang: invented(letters, i) for i, (lang, letters) in enumerate(LETTERS.items())}
    rows = [(text, lang) for lang, some in texts.items() for text in some[:30]]
    languages, table = language.train(spark.createDataFrame(rows, "text string, lang string"))
    models = language.LanguageModels(languages, table.toArrow())
    held_out = [(text, lang) for lang, some in texts.items() for text in some[30:]]
    df = spark.createDataFrame(held_out, "text string, lang string").withColumn(
        "s", language.scores(F.col("text"), models, spark))
    plain = {lang: plain_model(some[:30]) for lang, some in texts.items()}
    for row in df.collect():
        grams = list(histories(row.text))
        entropy = {lang: -sum(math.log(chance(g)) for g in grams) / len(grams)
                   for lang, chance in plain.items()}
        best = min(entropy, key=entropy.get)
        assert (row.s.lang_pred, row.lang) == (best, best)
        assert row.s.entropy == pytest.approx(entropy[best], rel=1e-4)


def test_gibberish_goes_though_some_was_learned(spark):
    rng = random.Random(9)
    noise = [" ".join("".join(chr(rng.randrange(0x61, 0x1000)) for _ in range(6)) for _ in range(300))
             for _ in range(5)]
    rows = [(i, text, lang) for lang in ("en", "ko") for i, text in enumerate(invented(LETTERS[lang], 3, 90))]
    rows += [(1000, noise[0], "en")] * 3 + [(2000 + i, text, None) for i, text in enumerate(noise[1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.with_known_language(docs).collect()}
    assert kept - {1000} == set(range(90))


def test_grams_are_counted_a_few_words_at_a_time(monkeypatch):
    asked, whole = [], language.grams_of
    monkeypatch.setattr(language, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(language, "grams_of", lambda words: asked.append(len(words)) or whole(words))
    text = "one two three four two five six seven two"
    batch = pa.RecordBatch.from_pydict({"text": [text, text], "lang": ["en", "en"]})
    found = Counter()
    for part in language._count(iter([batch])):
        for row in part.to_pylist():
            found[row["lang"], row["gram"]] += row["n"]
    assert max(asked) == 3
    assert found == Counter(("en", gram) for gram in whole(text.split() * 2)[0].tolist())
