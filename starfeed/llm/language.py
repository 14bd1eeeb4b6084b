"""Language identification by Kneser-Ney character models.

Every language gets an interpolated Kneser-Ney model over the letters of words, up to ``ORDER``
characters long, from the counts of all its training documents. The models are a table of all
grams with their probabilities. It is broadcast as sorted arrays, or joined with the grams of the
documents where it is too large for that. A document gets the language under which its
cross-entropy per character is lowest, and is rejected where even that is far above what
documents of the language show.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

ORDER = 4
DISCOUNT = 0.75
CHAR_BITS = 16
#: Above so many entries of all models (about 120 MB) scoring joins them instead of broadcasting.
BROADCAST_ENTRIES = 10_000_000
#: Probability of a character before anything is known.
FLOOR = 1e-4
#: Words a task remembers before it starts anew, and texts it splits at once.
WORDS_HELD = 200_000
#: Words whose grams are counted at once; their arrays take some hundred bytes a letter.
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 200
#: A document is rejected if it strays this many times further from its language's usual entropy than
#: half of the language's different texts do.
REJECT_FACTOR = 80.0
UNDETERMINED = "und"


def grams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and word end: the code of the last ``ORDER`` characters, and its word.

    Only letters count; the history of a character goes back to the start of its word.
    """
    points = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), "<u4")
    kinds, which = np.unique(points, return_inverse=True)
    space = (points == 32)
    letter = np.array([chr(k).isalpha() for k in kinds])[which]
    word = np.cumsum(space) - space
    keep = letter | space
    # Letters beyond the first 65,536 characters share the codes that no character has.
    chars = np.where(points < 2**CHAR_BITS, points, 0xD800 + points % 2048)[keep].astype(np.int64)
    space, word = space[keep], word[keep]
    first = np.concatenate(([True], space[:-1]))
    place = np.arange(len(chars))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    grams = chars.copy()
    for back in range(1, ORDER):
        before = np.full(len(chars), 32, np.int64)
        before[back:] = chars[:-back]
        before[place == back - 1] = 32  # the start of a word looks like the end of one
        before[place < back - 1] = 0
        grams |= before << (CHAR_BITS * back)
    real = ~(space & first)  # stretches without letters leave nothing
    return grams[real], word[real]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            held = iter(words.items())
            while some := dict(islice(held, WORDS_AT_ONCE)):
                grams, word = grams_of(list(some))
                kinds, which = np.unique(grams, return_inverse=True)
                total = np.bincount(which, np.fromiter(some.values(), float)[word], len(kinds))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(kinds), pa.string()), pa.array(kinds, pa.int64()),
                     pa.array(total.astype(np.int64))], ["lang", "gram", "n"])
        counts.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            counts[lang].update(text.as_py().lower().split())
            if sum(map(len, counts.values())) > WORDS_HELD:
                yield from flush()
    yield from flush()


def _grams_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            kinds, n = np.unique(grams_of((text.as_py() or "").lower().split())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kinds), row, np.int64)), pa.array(kinds, pa.int64()),
                 pa.array(n, pa.int64())], ["row", "gram", "n"])


def part(lang: int | Column, order: int | Column, kind: int) -> int | Column:
    return (lang * (ORDER + 1) + order) * 2 + kind


class LanguageModels:
    """``arrays`` has, for each language, order and kind (see ``part``), sorted grams and their
    values; kind 0 has discounted probabilities of grams, kind 1 the weight that a context leaves to
    the next shorter one."""

    def __init__(self, languages: list[str], table: pa.Table):
        self.languages = languages
        self.arrays = {}
        part, gram, value = (table[name].to_numpy() for name in ("part", "gram", "value"))
        order = np.lexsort((gram, part))
        parts, starts = np.unique(part[order], return_index=True)
        for key, rows in zip(parts.tolist(), np.split(order, starts[1:]), strict=bool(len(parts))):
            self.arrays[key] = gram[rows], value[rows]

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithms for each gram's last character, a column for each language."""
        found = np.empty((len(grams), len(self.languages)), np.float32)
        for lang in range(len(self.languages)):
            chance = np.full(len(grams), FLOOR)
            for order in range(1, ORDER + 1):
                gram = grams & last(order)
                context = (gram.view(np.uint64) >> np.uint64(CHAR_BITS)).view(np.int64)
                left = self._look_up(part(lang, order, 1), context, 1.0)
                chance = self._look_up(part(lang, order, 0), gram, 0.0) + left * chance
            found[:, lang] = np.log(chance)
        return found

    def _look_up(self, key: int, codes: np.ndarray, missing: float) -> np.ndarray:
        if key not in self.arrays:
            return np.full(len(codes), missing)
        grams, values = self.arrays[key]
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        return np.where(grams[at] == codes, values[at], missing)


def last(order: int) -> int:
    """The bits of a gram's last characters; a gram of ``ORDER`` fills all 64."""
    return -1 if order * CHAR_BITS == 64 else (1 << CHAR_BITS * order) - 1


def suffix(gram: str, order: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit(last(order)))


def train(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages, and a table of their models with ``part``, ``gram`` and ``value``.

    Learns from the ``text`` and ``lang`` of all rows; those with a null in either say nothing.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counted = stored(rows.mapInArrow(_count, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    languages = sorted(r[0] for r in counted.select("lang").distinct().collect())

    # A shorter gram counts as often as different characters come before it.
    longer = counted.select("lang", F.explode(F.array(*(
        F.struct(F.lit(order).alias("order"), suffix("gram", order).alias("gram"),
                 suffix("gram", order + 1).alias("longer")) for order in range(1, ORDER)))).alias("g"))
    shorter = longer.select("lang", "g.*").distinct().groupBy("lang", "order", "gram").agg(
        F.count("*").alias("n"))
    grams = shorter.union(counted.select("lang", F.lit(ORDER).alias("order"), "gram", "n"))
    grams = grams.withColumn("context", F.shiftrightunsigned("gram", CHAR_BITS))
    contexts = grams.groupBy("lang", "order", "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"))
    number = (F.array_position(F.lit(languages or [""]), F.col("lang")) - 1).cast("int")
    chances = grams.join(contexts, ["lang", "order", "context"]).select(
        part(number, F.col("order"), 0).alias("part"), "gram",
        ((F.col("n") - DISCOUNT) / F.col("total")).cast("float").alias("value"))
    left = contexts.select(
        part(number, F.col("order"), 1).alias("part"), F.col("context").alias("gram"),
        (DISCOUNT * F.col("kinds") / F.col("total")).cast("float").alias("value"))
    return languages, stored(chances.union(left), "language-models")


def word_sums(words: list[str], models: LanguageModels) -> np.ndarray:
    """For each word: its log probability in every language, and its number of characters."""
    grams, word = grams_of(words)
    kinds, which = np.unique(grams, return_inverse=True)
    each = models.log_probability(kinds)[which]
    columns = [np.bincount(word, column, len(words)) for column in each.T]
    return np.stack([*columns, np.bincount(word, minlength=len(words))], axis=1).astype(np.float32)


SCORES = "lang_pred string, score double, entropy double, n_chars long"


def scores(text: Column, models: LanguageModels, spark) -> Column:
    """A struct for each text: the best language, its share against the others (0 to 1), the
    cross-entropy per character under it, and the characters counted."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf(SCORES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        known: dict[str, int] = {}
        sums = np.zeros((0, len(models.languages) + 1), np.float32)
        for texts in batches:
            totals = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                split = [(text or "").lower().split() for text in texts[at:at + TEXTS_AT_ONCE]]
                if len(known) > WORDS_HELD:
                    known, sums = {}, sums[:0]
                new = list({word for words in split for word in words if word not in known})
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    sums = np.concatenate([sums, word_sums(new, models)])
                totals += [sums[[known[word] for word in words]].sum(axis=0, dtype=np.float64)
                           for words in split]
            yield _decide(np.array(totals).reshape(len(texts), -1), models.languages)

    return of(text)


def joined_scores(rows: DataFrame, languages: list[str], table: DataFrame) -> DataFrame:
    """``rows`` with what ``scores`` gives for their ``text`` as ``s``, by joins with the model table.

    ``row`` tells the rows apart. Chances are worked out once for each different gram, from the
    shortest up: at most 2**CHAR_BITS grams share the next shorter one or a context.
    """
    grams = stored(rows.select("row", "text").mapInArrow(_grams_of_each, "row long, gram long, n long"),
                   "document-grams")
    kinds = stored(grams.select("gram").distinct(), "different-grams")

    def entries(order: int, kind: int, key: str, name: str) -> DataFrame:
        parts = [part(lang, order, kind) for lang in range(len(languages))]
        return table.where(F.col("part").isin(parts)).groupBy(F.col("gram").alias(key)).agg(
            F.map_from_entries(F.collect_list(F.struct(
                F.expr(f"int(part div {2 * (ORDER + 1)})"), "value"))).alias(name))

    chances = table.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("shorter"), F.array_repeat(F.lit(FLOOR), len(languages)).alias("chance"))
    for order in range(1, ORDER + 1):
        asked = kinds.select(suffix("gram", order).alias("gram")).distinct().select(
            "gram", suffix("gram", order - 1).alias("shorter"),
            F.shiftrightunsigned("gram", CHAR_BITS).alias("context"))
        known = asked.join(chances, "shorter").join(entries(order, 0, "gram", "own"), "gram", "left").join(
            entries(order, 1, "context", "left"), "context", "left")
        chance = F.transform("chance", lambda shorter, lang: (
            F.coalesce(F.try_element_at("own", lang), F.lit(0.0))
            + F.coalesce(F.try_element_at("left", lang), F.lit(1.0)) * shorter))
        chances = stored(known.select(F.col("gram").alias("shorter"), chance.alias("chance")), "chances")
    sums = grams.join(chances.withColumnRenamed("shorter", "gram"), "gram").groupBy("row").agg(
        F.array(*(F.sum(F.col("n") * F.log(F.col("chance")[lang])) for lang in range(len(languages))),
                F.sum("n").cast("double")).alias("sums"))

    @F.pandas_udf(SCORES)
    def decided(sums: pd.Series) -> pd.DataFrame:
        return _decide(np.array(sums.tolist()).reshape(len(sums), -1), languages)

    nothing = F.array_repeat(F.lit(0.0), len(languages) + 1)
    return rows.join(sums, "row", "left").withColumn("s", decided(F.coalesce("sums", nothing))).drop("sums")


def _decide(total: np.ndarray, languages: list[str]) -> pd.DataFrame:
    n_chars = total[:, -1].astype(np.int64)
    if not languages or not len(total):
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(total), "score": 0.0,
                             "entropy": 0.0, "n_chars": n_chars})
    entropy = -total[:, :-1] / np.maximum(n_chars, 1)[:, None]
    best = entropy.argmin(axis=1)
    least = entropy.min(axis=1)
    # Neighbouring characters tell much the same: about every tenth counts as a new observation.
    share = 1 / np.exp(-(entropy - least[:, None]) * n_chars[:, None] / 10).sum(axis=1)
    known = n_chars > 0
    return pd.DataFrame({"lang_pred": np.where(known, np.array(languages, object)[best], UNDETERMINED),
                         "score": np.where(known, share, 0.0), "entropy": least, "n_chars": n_chars})


def identify(docs: DataFrame, learn: Column, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) with ``lang_pred``, ``score`` and ``rejected``.

    Models and the limit of rejection come from the rows where ``learn`` holds; ``lang`` is used
    for nothing else. A text that is null or has no letters is ``und`` and rejected, as is
    every text when no row can be learned from. Columns of those names are replaced.
    """
    spark, keep = docs.sparkSession, keep or docs.columns
    names = {name: f"c{i}" for i, name in enumerate(keep)}
    languages, table = train(docs.where(learn))
    text = F.col("text").cast("string")
    columns = [*(F.col(name).alias(new) for name, new in names.items()),
               F.coalesce(learn & F.col("lang").isNotNull(), F.lit(False)).alias("learned"),
               F.xxhash64(text).alias("of_text")]
    if table.count() <= BROADCAST_ENTRIES:
        models = LanguageModels(languages, table.toArrow())
        rows = docs.select(*columns, scores(text, models, spark).alias("s"))
    else:
        rows = stored(docs.select(*columns, text.alias("text"), F.monotonically_increasing_id().alias("row")),
                      "documents")
        rows = joined_scores(rows, languages, table).drop("text", "row")
    rows = stored(rows, "language")
    rows = rows.select(*names.values(), "learned", "of_text", "s.*")
    # Copies of a text count once, and medians don't move with a few odd texts among the learned ones.
    known = rows.where("learned and n_chars > 0").groupBy("of_text").agg(
        *(F.first(c).alias(c) for c in ("lang_pred", "entropy", "n_chars")))
    usual = known.groupBy("lang_pred").agg(F.percentile_approx("entropy", 0.5).alias("usual"))
    # A short text strays further from the usual entropy than a long one.
    excess = (F.col("entropy") - F.col("usual")) * F.sqrt(F.expr("n_chars / (n_chars + 1000)"))
    spread = known.join(F.broadcast(usual), "lang_pred").groupBy("lang_pred").agg(
        F.first("usual").alias("usual"), F.percentile_approx(F.abs(excess), 0.5, 10000).alias("spread"))
    # One row for each language.
    judged = rows.join(F.broadcast(spread), "lang_pred", "left")
    rejected = F.coalesce(excess > REJECT_FACTOR * F.col("spread"), F.lit(True)) | (F.col("n_chars") == 0)
    judged = judged.withColumn("rejected", rejected)
    new = ("lang_pred", "score", "rejected")
    return judged.select(*(F.col(c).alias(name) for name, c in names.items() if name not in new),
                         *new)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, as they came; all labelled ones are learned from."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    text, lang = (F.col(names[docs.columns.index(name)]) for name in ("text", "lang"))
    plain = plain.withColumns({"text": text, "lang": lang})
    return identify(plain, lang.isNotNull(), names).where(~F.col("rejected")).select(
        *names).toDF(*docs.columns)
