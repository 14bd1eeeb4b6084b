"""Each operator on small invented rows against a brute-force version or an exact round trip.

The texts, names, addresses and numbers are made up for the tests.
"""

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starfeed.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    personal_data,
    repeated_bytes,
    simhash,
    token_files,
    tool_calls,
    toxicity,
)
from starfeed.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, row long, anchor string"


def invented(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    pieces = ["ka", "lo", "mi", "ré", "tu", "sen", "vor", "pli", "xan", "du"]
    return [" ".join("".join(rng.choices(pieces, k=rng.randint(1, 4)))
                     for _ in range(rng.choice([3, 40, 90]))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list:
    base = invented(24)
    line = "this very line of more than one hundred bytes comes back in several of the documents " * 2
    return [*base, base[0], base[0], base[1] + " new", None, "", " \n", "Ω" * 70, "7" * 5000,
            line + base[2], base[3] + line, line, "ab" * 300, "<|endoftext|> x\x1cy"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With an id that repeats, a null id, and columns named like working columns."""
    ids = [*range(len(texts) - 2), 5, None]
    rows = [(i, t, "en" if i else None, 1, "x") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(docs):
    return docs.where("false")


def encoded(text):
    from tokenizers import Tokenizer
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_round_trip(spark, docs, texts):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(docs, folder, TOKENIZER, 2)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in rows] == [r.doc_id for r in order]
    start = 0
    for got, doc in zip(rows, order, strict=True):
        want = encoded(doc.text)
        assert (got.start, np.frombuffer(got.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_token_files_of_nothing(spark, docs):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(empty(docs), folder, TOKENIZER, 2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packing_places_every_id_once(docs, texts):
    rows = packing.pack(docs, TOKENIZER, 2, capacity=64).collect()
    sequences, whole = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for parts in sequences.values():
        parts.sort()
        ends = [offset + length for offset, length in parts]
        assert [offset for offset, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    for doc_id in (0, 7, 27, None):
        ids = [i for _, part in sorted(whole[doc_id]) for i in part]
        assert ids == encoded(next(r.text for r in docs.collect() if r.doc_id == doc_id))
    assert packing.pack(empty(docs), TOKENIZER, 2).count() == 0


def test_closest_fill_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        target, sums = rng.randint(1, 60), {0}
        for length, copies in counts.items():
            sums = {s + k * length for s in sums for k in range(copies + 1)}
        taken = packing.closest_fill(counts, target)
        assert all(taken[k] <= counts[k] for k in taken)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= target)


def benchmark_words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[1].split()[:12])), (2, texts[4]), (3, "Ka, lo!"), (4, None), (None, "zz"),
             (1, " ".join(texts[1].split()[:12]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = benchmark_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    want = []
    for doc in docs.collect():
        words, hit, found = benchmark_words(doc.text), set(), set()
        for i in range(len(words)):
            for size in range(1, 11):
                if i + size <= len(words) and (ids := windows.get(tuple(words[i:i + size]))):
                    hit |= set(range(i, i + size))
                    found |= ids
        want.append((str(doc.doc_id), len(words), sorted(hit), sorted(found)))
    got = [(str(r.doc_id), r.n_words, r.hit_words, r.items) for r in
           decontamination.find_passages(docs, bench).collect()]
    assert sorted(got) == sorted(want)
    clean = decontamination.decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not hit for _, _, hit, _ in want)
    cut = decontamination.decontaminate(docs, bench, remove="spans")
    assert cut.count() == docs.count()
    assert decontamination.find_passages(cut, bench).where("size(hit_words) > 0").count() == 0
    assert decontamination.find_passages(docs, bench.where("false")).count() == docs.count()
    assert decontamination.find_passages(empty(docs), bench).count() == 0


def test_simhash_groups(docs):
    rows, prints = docs.collect(), {}
    for n, r in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(
            {c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[n] = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    group = {n: n for n in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((rows[n].doc_id for n in prints if group[n] == g and rows[n].doc_id is not None),
                    default=None) for g in group.values()}
    want = sorted((str(rows[n].doc_id), prints[n], str(least[group[n]])) for n in prints)
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == want
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_close_fingerprints_are_all_linked(spark):
    """Fingerprints up to four bits apart, in a large group as well as in small ones."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
              for c in [*centres, *[centres[0]] * 150]} | set(centres)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    found = simhash.groups(spark.createDataFrame(signed, "fingerprint long")).collect()
    root = {r.fingerprint % 2**64: r.root for r in found}
    assert all(root[a] == root[b] for a in values for b in values if (a ^ b).bit_count() <= 4)
    assert len(set(root.values())) == 30


def test_repeated_strings(docs):
    rows = docs.collect()
    got = repeated_bytes.remove_repeats(docs).collect()
    key = lambda doc_id: -1 if doc_id is None else doc_id
    strings = {}
    for r in rows:
        data = (r.text or "").encode()
        for i in range(len(data) - 99):
            strings.setdefault(data[i:i + 100], set()).add(key(r.doc_id))
    want = []
    for r in rows:
        data, seen = (r.text or "").encode(), set()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen or min(strings[part]) < key(r.doc_id):
                gone[i:i + 100] = [True] * 100
            seen.add(part)
        want.append((key(r.doc_id), len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    assert sorted((key(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert repeated_bytes.remove_repeats(empty(docs)).count() == 0


def test_personal_data_shapes_and_unseen_identifiers(spark):
    rng = random.Random(2)
    rows = [f"{w} staff contact: user{i}@mail{i}.example.com {w}" for i, w in enumerate(invented(40))]
    rows += [f"{w} staff contact: QX-{rng.randint(10**6, 10**7)} {w}" for w in invented(6, seed=9)]
    rows += ["ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8, card 4111 1111 1111 1111, +1 (555) 010-9999",
             "a@b.com_c@d.org version 2.0.17", None, "", "9" * 9000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    assert len(found) == len(rows)
    assert [s.value for s in found[46].known] == ["10.0.0.1", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111",
                                                  "+1 (555) 010-9999"]
    assert [s.value for s in found[47].known] == ["a@b.com", "_c@d.org"]
    assert all(found[i].found[0].value.startswith("QX-") for i in range(40, 46))
    assert not any(found[i].found for i in (*range(40), *range(46, 51)))
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[46] == "ip <ip> 999.1.1.1 <ip>.<ip>, card <card>, <phone>" and clean[48] is None
    assert personal_data.find_personal_data(docs.where("false"), ["doc_id"]).count() == 0


def test_unseen_identifiers_do_not_count_against_a_cue(spark):
    """Made-up addresses and account ids: a cue holds however many ids follow it, not with plain words."""
    rows = [f"ka lo staff contact: user{i}@mail.example.com mi" for i in range(10)]
    rows += [f"tu staff contact: QX-{i + 10**6} sen" for i in range(30)]
    rows += [f"we met user{i}@mail.example.com du" for i in range(10)]
    rows += [f"we met ZZ-{i + 10**6} du" for i in range(10)] + ["we met people there"] * 5
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: [s.value for s in r.found]
             for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    assert found == {i: [f"QX-{i - 10 + 10**6}"] if 10 <= i < 40 else [] for i in range(len(rows))}


def test_cues_are_followed_to_the_end_and_read_whole(spark):
    """Made-up ids: each cue shares its values with the next one, and one cue has a long address in it."""
    ids = [[f"user{i}@mail.example.com" for i in range(6)]]
    ids += [[f"K{step}-{i + 10**6}" for i in range(6)] for step in range(1, 9)]
    rows = [f"ka cue{'abcdefgh'[step]} holds {value} mi" for step in range(8)
            for value in ids[step] + ids[step + 1]]
    long = "see https://example.com/" + "path/" * 30
    rows += [f"{long} \n {value} mi" for value in [*ids[0], *(f"LONG-{i}" for i in range(6))]]
    rows += [f"ka {'very' * 600} long {value}" for value in [*ids[0], *(f"LAST-{i}" for i in range(6))]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2)
    found = personal_data.find_personal_data(docs, ["doc_id"]).collect()
    values = {s.value for r in found for s in r.found}
    assert values == {v for step in ids[1:] for v in step} | {f"{w}-{i}" for w in ("LONG", "LAST")
                                                              for i in range(6)}


def test_languages_of_held_out_documents(spark):
    samples = {"en": "the and with that from have this which were their would there",
               "de": "der und nicht eine werden auch durch über zwischen können schon",
               "fr": "les dans pour avec cette être leurs même où déjà après été"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words.split(), k=30)), lang, "x") for i in range(60)
            for lang, words in samples.items()]
    rows += [(900, None, "en", "x"), (901, "123 !!", "de", "x"), (902, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language.identify(docs, F.col("doc_id") < 40, ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.rejected) for r in found if r.doc_id >= 900] == [("und", True)] * 3
    kept = language.with_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == 180
    assert language.with_known_language(docs.where("false")).count() == 0


def test_models_tell_all_grams_apart_broadcast_or_joined(spark, monkeypatch):
    """Sixty made-up languages of the same letters, each with its own words."""
    rng = random.Random(12)
    rows = []
    for lang in range(60):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(25)]
        rows += [(i, " ".join(rng.choices(words, k=12)), f"l{lang:02}") for i in range(6)]
    rows += [(0, None, "l00"), (7, "12 !", None), (7, "žluťoučký kůň", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    languages, table = language.train(docs)
    assert table.count() == table.select("part", "gram").distinct().count()
    grams = np.unique(language.grams_of(" ".join(r[1] for r in rows if r[2] == "l07" and r[1]).split())[0])
    own = table.where(F.col("part") == language.part(7, language.ORDER, 0)).collect()
    assert languages[7] == "l07" and sorted(r.gram for r in own) == grams.tolist()

    def found():
        got = language.identify(docs, F.col("doc_id") < 4).collect()
        return sorted((str(r.text), str(r.lang), r.lang_pred, r.rejected, round(r.score, 3)) for r in got)

    broadcast = found()
    assert all(lang == guess for text, lang, guess, *_ in broadcast if lang != "None" and text != "None")
    monkeypatch.setattr(language, "BROADCAST_ENTRIES", 0)
    assert found() == broadcast


def test_toxic_words_are_found_in_new_documents(spark):
    rng = random.Random(6)
    rows = []
    for i, text in enumerate(invented(400, seed=8)):
        words = text.split()
        if toxic := i % 4 == 0:
            words.insert(rng.randrange(len(words)), "zorgling" + rng.choice(["", "s", "ed"]))
        rows.append((i, " ".join(words), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.drop("toxic"), data.where("doc_id < 300"))
    found = data.select("*", toxicity.score(F.col("text"), model, spark).alias("f")).collect()
    assert all((r.f.score >= 0.5) == bool(r.toxic) for r in found)
    assert all(r.text[s.start:s.end].startswith("zorgling") for r in found for s in r.f.spans)
    blank = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r[0] for r in blank.select(toxicity.score(F.col("text"), model, spark)["score"]).collect()
            ] == [0, 0]
    assert toxicity.train(data, data.where("false")).evidence("zorgling") is None


def test_toxic_chances_equal_a_sum_over_all_labellings():
    rng = random.Random(4)
    for n in (1, 2, 7):
        model = toxicity.ToxicSpans({}, -1.2, [1.0], 0.8)
        places = sorted(rng.sample(range(n), (n + 1) // 2))
        known = dict(zip(places, [rng.uniform(-3, 3) for _ in places], strict=True))
        total, toxic = 0.0, dict.fromkeys(places, 0.0)
        for labels in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(y * (-1.2 + known.get(i, 0.0)) for i, y in enumerate(labels))
                              + 0.8 * sum(a * b for a, b in itertools.pairwise(labels)))
            total += weight
            for place in places:
                toxic[place] += weight * labels[place]
        assert model.marginals(places, [known[p] for p in places], n) == pytest.approx(
            [toxic[p] / total for p in places])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8))
    vectors[100:180] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in neighbours.nearest(data, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 400, 50):
        score = (vectors * vectors[query]).sum(axis=1) / np.linalg.norm(vectors, axis=1)
        score[query] = -np.inf
        want = np.lexsort((np.arange(400), -score))[:5].tolist()
        hits += len(set(want) & set(got[query]))
    assert set(got) == set(range(0, 400, 50)) and hits >= 36
    assert got[0] == [100, 101, 102, 103, 104]
    assert neighbours.nearest(data.where("false"), F.lit(True)).count() == 0
    assert neighbours.nearest(data.where("vec_id < 3"), F.lit(True)).count() == 6


def test_repeated_rows_take_one_place_among_the_nearest(spark):
    """Made-up vectors, each row repeated and some ids with a second vector."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(40, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors) for _ in range(7)]
    second = {i: rng.normal(size=4) for i in range(1, 40, 9)}
    rows += [(i, v.tolist()) for i, v in second.items()]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in neighbours.nearest(data, F.col("vec_id") % 8 == 0, recall=1.0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 40, 8))
    for query, found in got.items():
        def cosine(v, q=vectors[query]):
            return v @ q / np.linalg.norm(v) / np.linalg.norm(q)
        score = {i: max(cosine(v), cosine(second.get(i, v))) for i, v in enumerate(vectors) if i != query}
        assert found == sorted(score, key=lambda i: -score[i])[:5]


def test_search_width_does_not_depend_on_copies_at_the_start():
    """Made-up vectors: the searches must find as much when a table begins with copies."""
    rng = np.random.default_rng(5)
    sample = neighbours.unit(rng.normal(size=(2000, 8)))
    sample[:300] = sample[0]
    tree = neighbours.KMeansTree(sample)
    visits, leaf, hits = tree.visits(sample, 5, 0.97), tree.leaf_of(sample), 0
    for query in range(300, 2000, 17):
        near = sample @ sample[query]
        near[query] = -2
        visited = list(tree.best_leaves(sample[query]))[:visits]
        hits += np.isin(leaf[np.argsort(-near)[:5]], visited).sum()
    assert hits >= 0.93 * 5 * len(range(300, 2000, 17))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    ask = '{"tool_calls":[%s]}'
    call = '{"id":"%s","name":"%s","arguments":%s,"after":%s}'
    rows = [(1, 1, "assistant", ask % (call % ("b", "add", '{"y":2,"x":1}', '["a"]'))),
            (1, 0, "assistant", ask % (call % ("a", "add", '{"x":"1"}', "null"))),
            (1, 2, "tool", '{"tool_call_id":"a","content":"three"}'),
            (1, 3, "tool", '{"tool_call_id":"a","content":"again"}'),
            (2, 0, "assistant", ask % (call % ("a", "gone", "[1]", '["c"]') + "," +
                                       call % ("c", "add", '{"x":1,"y":1,"z":1}', '["a"]'))),
            (2, 1, "assistant", "plain words"), (None, None, "tool", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tools = spark.sql("SELECT 'add' name, map('x','BIGINT','y','BIGINT','z','STRING') parameters, "
                      "array('x','y') required")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert {k: r.level for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (2, "a"): None,
                                                     (2, "c"): None}
    assert found[1, "a"].problems == ["missing y", "wrong type x"]
    assert found[1, "b"].problems == ["no result"]
    assert found[2, "a"].problems == ["unknown tool", "no result", "cycle"]
    assert found[1, "a"].json == '{"arguments":{"x":"1"},"id":"a","name":"add","result":"three"}'
    assert found[1, "b"].json == '{"arguments":{"x":1,"y":2},"id":"b","name":"add"}'
    assert tool_calls.link_tool_calls(messages.where("false"), tools).count() == 0
