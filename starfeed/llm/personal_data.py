"""Personal data in texts: known shapes, and identifiers that stand where known ones stand.

E-mail addresses, IP addresses, card and phone numbers have patterns of their own. They are the
seeds of a bootstrap: the two words before a seed are a cue, a cue is trusted by the share of
known identifiers against plain words after it, and a value is accepted by the cues it follows. Accepted
values in turn vouch for further cues. Cues that are trusted in the end find identifiers
of shapes nobody described. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

# Each pattern takes a run of its characters whole (possessively), from where the run or what the last
# match left of it begins. That finds what plain greedy matching finds, in linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone")
OTHER = "id"
#: A stretch of six or more characters that holds a digit: what an unknown identifier looks like.
CANDIDATE = r"(?<![^\s])(?=[^\s0-9]*+[0-9])[^\s]{6,}+"

#: Characters before a value that are searched for its cue, and how many more if that cuts the cue.
NEAR = (80, 2_000)
#: Different accepted values that must follow a cue, and their share against plain words after it.
#: Values of unknown identifiers count for neither side.
LEAST_VALUES = 5
TRUSTED = 0.8
#: Above so many cues (about 50 MB) counting their occurrences shuffles instead of broadcasting.
BROADCAST_CUES = 500_000
#: One in so many documents is counted ahead of all, to rule out cues that are too common.
AHEAD = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end), in code points."""
    gaps, values = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    span = "struct<start:int,rank:int,kind:string,end:int,value:string>"
    rank = (*KINDS, OTHER).index(kind)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                         end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(found)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast(f"array<{span}>")
    folded = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    valid = F.filter(folded, lambda s: _valid(kind, s["value"]))
    return F.when(F.size(gaps) > 1, valid).otherwise(none)


def known_shapes(text: Column) -> Column:
    """All matches of the known kinds, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    need = {"email": "@", "ip": ".", "phone": "+"}
    found = [matches(F.when(text.contains(need[kind]), text).otherwise("") if kind in need else text,
                     pattern, kind) for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE),
                                                             strict=True)]
    return F.array_sort(F.concat(*found))


def _cue(text: Column, start: Column, near: tuple[int, ...] = NEAR) -> Column:
    """The last two words before a place, whole and in lower case; empty where there are fewer."""
    width = F.least(start, F.lit(near[0])) if near else start
    # The space in front stands for the start of the text, where a word may begin as well.
    before = F.concat(F.when(width == start, " ").otherwise(""), F.substring(text, start - width + 1, width))
    cue = F.lower(F.regexp_replace(F.regexp_extract(before, r"\s(\S++\s++\S++)\s++\z", 1), r"\s+", " "))
    if not near:
        return cue
    sure = (width == start) | ~F.substring(text, start, 1).rlike(r"\s")
    return F.get(F.transform(F.array(cue), lambda found: F.when((found != "") | sure, found).otherwise(
        _cue(text, start, near[1:]))), F.lit(0))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``known`` and ``found``, arrays of spans.

    ``known`` has the matches of the known kinds and ``found`` what the bootstrap adds (kind ``id``).
    A null text holds nothing; repeated rows are reported alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"),
                              text.alias("text"), known_shapes(text).alias("known")).select(
        "row", "doc", "known", _ahead().alias("ahead"),
        # What stands before each mention tells the cue; only mentions leave the scan.
        F.transform(F.concat("known", F.filter(
            matches(F.when(text.rlike("[0-9]"), text).otherwise(""), CANDIDATE, OTHER),
            lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))),
            lambda s: F.struct(s.alias("span"), _cue(F.col("text"), s["start"]).alias("cue"))).alias("mentions")),
        "personal-data")
    # Of several kinds that match at one place, the first stands for the place in all counts.
    places = F.transform("mentions", lambda m, i: F.struct(m["span"].alias("span"), m["cue"].alias("cue"), F.when(
        (i > 0) & (F.get("mentions", i - 1)["span"]["start"] == m["span"]["start"]), 0).otherwise(1).alias("n")))
    mentions = rows.select("row", "ahead", F.explode(places).alias("m")).select(
        "row", "ahead", "m.span", "m.cue", "m.n", F.col("m.span.value").alias("value"),
        (F.col("m.span.kind") != OTHER).alias("seed")).where("cue <> ''")
    cues = mentions.groupBy("cue").agg(F.count_distinct("value").alias("values"),
                                       F.sum("n").alias("mentions"),
                                       F.sum(F.when(F.col("ahead"), F.col("n")).otherwise(0)).alias("ahead")
                                       ).where(F.col("values") >= LEAST_VALUES).drop("values")
    cues = _not_too_common(docs, stored(cues, "cues"))
    plain = _occurrences(docs, cues).join(cues, "cue").select(
        "cue", (F.col("occurrences") - F.col("mentions")).alias("plain"))
    edges = stored(mentions.drop("ahead").join(plain, "cue"), "mentions")
    seeds = stored(mentions.where("seed").select("value").distinct(), "seeds")
    accepted, before, n_trusted = seeds, -1, 0
    while n_trusted > before:  # trusted cues stay trusted, so this ends when no new one is found
        trusted = edges.join(accepted, "value").groupBy("cue", "plain").agg(
            F.sum("n").alias("n"), F.count_distinct("value").alias("values")).where(
            (F.col("n") >= TRUSTED * (F.col("n") + F.col("plain"))) & (F.col("values") >= LEAST_VALUES))
        trusted = stored(trusted.select("cue"), "trusted-cues")
        before, n_trusted = n_trusted, trusted.count()
        accepted = edges.join(trusted, "cue", "left_semi").select("value").union(seeds).distinct()
    found = edges.where("not seed").join(trusted, "cue", "left_semi").groupBy("row").agg(
        F.array_sort(F.collect_set("span")).alias("found"))
    return rows.join(found, "row", "left").select(
        "doc.*", "known", F.coalesce("found", F.slice("known", 1, 0)).alias("found"))


def _ahead() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(AHEAD)) == 0


def _not_too_common(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """The cues without those that no count of all documents could make trusted.

    If plain words follow a cue in a part of the documents too often for all identifiers that follow
    it anywhere, its share is too small already. Chance pairs of common words end here, so that the
    count over all documents meets few rows; the cues trusted in the end are the same.
    """
    part = docs.where(_ahead())
    too_common = _occurrences(part, cues).join(cues, "cue").where(
        TRUSTED * (F.col("mentions") + F.col("occurrences") - F.col("ahead")) > F.col("mentions"))
    return stored(cues.join(too_common, "cue", "left_anti"), "cues")


def _occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often each cue stands in the corpus, whatever follows it."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")
    pairs = docs.select(words.alias("w")).select(F.explode(F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get("w", i + 1)))).alias("pair"))
    small = cues.count() <= BROADCAST_CUES
    keyed = cues.select("cue", F.xxhash64(F.split_part("cue", F.lit(" "), F.lit(1)),
                                          F.split_part("cue", F.lit(" "), F.lit(2))).alias("pair"))
    return pairs.join(F.broadcast(keyed) if small else keyed, "pair").groupBy("cue").agg(
        F.count("*").alias("occurrences"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents as they came, with each piece of personal data replaced by its kind in
    angle brackets. Where spans overlap, the one that starts first stands for all."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    found = find_personal_data(plain, names)
    column = names[docs.columns.index("text")]
    text = F.col(column)

    def cut(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        return F.struct(
            F.greatest(s["end"], done["at"]).alias("at"),
            F.when(new, F.concat(done["parts"], F.array(F.concat(
                F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"],
                F.lit(">"))))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    spans = F.array_sort(F.concat("known", "found"))
    clean = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn(column, F.when(F.size(spans) > 0, clean).otherwise(text)).select(
        *names).toDF(*docs.columns)
