"""Line dropping, vector codes and token alignment against plain versions of what they compute.

The texts are made up for the tests.
"""

import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starfeed.llm import alignment, repeated_lines, vector_codes
from starfeed.llm.encoding import ByteEncoder, TextEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    lines = ["Terms apply", " terms APPLY\t", "É", "é", "", "  ", "a\rb", "one", "two words", "x" * 3000,
             "Οδός 12 <|endoftext|>", "tab\there", "<s> ▁", "don't stop  now", " nbsp"]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    return [*made, made[0], made[0], None, "", "\n\n", "S֌ İႍ", "word " * 20_000,
            "\n" * 20_000 + "x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With repeated and null ids, and columns named like those the operators make."""
    ids = [*range(len(texts) - 3), 4, 4, None]
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, text string, row int, frequent string, high int"
                                 ).repartition(5)


def plainly_dropped(texts, counted, least):
    def keys(text):
        return [lower(line.strip(SPACE)) for line in (text or "").split("\n")]

    counts = Counter(key for text in counted for key in set(keys(text)))
    result = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text), strict=True)
                if not key or counts[key] < least]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def dropped(docs, index):
    return sorted((r.n_lines, r.n_dropped, r.kept) for r in
                  repeated_lines.drop_repeated_lines(docs, index).collect())


@pytest.mark.parametrize("broadcast", [True, False])
def test_lines_of_many_documents_go(docs, texts, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(repeated_lines, "BROADCAST_BYTES", -1)
    index = repeated_lines.updated(None, docs, least_documents=12)
    found = dropped(docs, index)
    assert found == plainly_dropped(texts, texts, 12)
    assert 0 < sum(r[1] for r in found)
    none = docs.where("false")
    assert dropped(none, repeated_lines.updated(None, none)) == []


def test_removed_documents_leave_no_trace(docs, texts):
    """Documents come and go in steps; the answers equal those of an index of what remains."""
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(ids) == len(texts)
    some, rest = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 <> 0")
    index = repeated_lines.updated(None, some, least_documents=9)
    index = repeated_lines.updated(index, added=rest)
    both = dropped(docs.where("doc_id is not null"), index)
    index = repeated_lines.updated(index, removed=some)
    alone = repeated_lines.updated(None, rest, least_documents=9)
    assert dropped(rest, index) == dropped(rest, alone)
    assert sum(r[1] for r in dropped(rest, index)) < sum(r[1] for r in both)
    assert sorted(index.counts.collect()) == sorted(alone.counts.collect())
    wanted = [r.text for r in rest.collect()]
    assert dropped(rest, index) == plainly_dropped(wanted, wanted, 9)


def test_filters_hold_what_was_added_and_not_removed():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, (6000, 2))
    keys[:, 0] &= 2**56 - 1  # all of the first shard
    slots = repeated_lines.built(*keys[:2000].T)
    gained = np.ones(3000, bool)
    gained[2000:] = False
    changes = np.concatenate([keys[2000:4000], keys[:1000]])
    slots = repeated_lines.changed(slots, *changes.T, gained)
    held = repeated_lines.Filters({0: slots.tobytes()}).hold(*keys.T)
    assert not held[:1000].any() and held[1000:4000].all() and not held[4000:].any()
    assert repeated_lines.changed(slots, *keys.T, np.ones(6000, bool)) is None


def plain_codes(vectors, entries, rounds):
    """Lloyd's rounds with every part compared with every entry in Python integers."""
    width = len(vectors[0]) // 4
    parts = [[v[i * width:(i + 1) * width] for v in vectors] for i in range(4)]
    books = [part[:entries] for part in parts]

    def nearest(row, book):
        return min((sum((a - b) ** 2 for a, b in zip(row, entry, strict=True)), i)
                   for i, entry in enumerate(book))

    for _ in range(rounds):
        for i in range(4):
            found = [nearest(row, books[i])[1] for row in parts[i]]
            books[i] = [[sum(column) // found.count(e) for column in zip(
                *(row for row, f in zip(parts[i], found, strict=True) if f == e), strict=True)]
                if e in found else books[i][e] for e in range(len(books[i]))]
    best = [[nearest(part[n], book) for part, book in zip(parts, books, strict=True)]
            for n in range(len(vectors))]
    return [([i for _, i in row], [d for d, _ in row]) for row in best], books


def test_vector_codes_equal_plain_rounds(spark):
    rng = random.Random(3)
    vectors = [[rng.randint(-3, 3) / 2 for _ in range(8)] for _ in range(150)]
    vectors[40:60] = [vectors[2]] * 20
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 1), (903, [], 1),
           (904, [float("inf")] * 8, 1), (905, [1.0] * 7, 1), (906, [1e300] * 8, 1)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, sums int").repartition(4)
    coded, books = vector_codes.compress(df, F.col("vec_id"), F.col("v"), F.col("sums"), scale=2,
                                         entries=20)
    want, want_books = plain_codes([[int(x * 2) for x in v] for v in vectors], 20, 4)
    assert [book.tolist() for book in books] == want_books
    assert [(r.codes, r.distances) for r in coded.orderBy("id").collect()] == want
    coded, books = vector_codes.compress(df.where("false"), F.col("vec_id"), F.col("v"), F.col("sums"))
    assert coded.count() == 0 and sum(book.size for book in books) == 0


def test_moved_entries_alone_find_what_a_full_search_finds():
    rng = np.random.default_rng(5)
    rows, book = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (30, 3))
    codes, distances = vector_codes.nearest_entries(rows, book)
    moved = rng.random(30) < 0.3
    book[moved] += rng.integers(-2, 3, (moved.sum(), 3))
    for kind in (book, book.astype(np.int64)):
        got = vector_codes.assign(rows, kind, moved, codes, distances)
        assert all(np.array_equal(a, b) for a, b in zip(got, vector_codes.nearest_entries(rows, book),
                                                        strict=True))
    large = np.array([[2**26 - 1, -2**26 + 1]])
    assert vector_codes.nearest_entries(large, -large)[1] == [2 * (2**27 - 2) ** 2]


def plain_alignment(text, tokenizer, model):
    """Ids in groups that end at common byte offsets, found by sets of offsets."""
    if not text:
        return [], [], []
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    b, sizes = model.encode(text), []
    whole = b""
    for i in b:
        piece = model.id_to_piece(i)
        piece = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        whole += piece
        sizes.append(len(piece))
    if whole != (" " + text).encode():
        return [], [], []
    ends = [np.cumsum([len(t) for t in a.tokens]).tolist(), np.cumsum(sizes).tolist()]
    meet = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in meet]
    for side, ids in enumerate((a.ids, b)):
        for i, end in zip(ids, ends[side], strict=True):
            groups[bisect_left(meet, end)][side].append(i)
    return a.ids, b, groups


def test_alignment_equals_common_offsets(docs, texts):
    aligned = alignment.align(docs, BYTES, PIECES)
    scored = alignment.score_links(aligned.select(*aligned.columns)).collect()
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want, counts = [], Counter()
    plain = [plain_alignment(text, tokenizer, model) for text in texts]
    for _, _, groups in plain:
        counts.update((a[-1], b[-1]) for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for a, b, groups in plain:
        links = [(x[-1], y[-1]) for x, y in groups]
        want.append((len(a), len(b), len(groups), len(links),
                     sum(counts[link] == best[link[1]] for link in links), sum(map(counts.get, links)),
                     ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)))
    assert sorted((r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
                  for r in scored) == sorted(want)
    assert any(not w[0] for w in want) and any(w[2] not in (w[0], w[1]) for w in want)


def test_links_beyond_a_broadcast_are_joined(docs, monkeypatch):
    aligned = alignment.align(docs, BYTES, PIECES)
    usual = sorted(alignment.score_links(aligned).drop("groups").fillna(-1).collect())
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", 0)
    assert sorted(alignment.score_links(aligned).drop("groups").fillna(-1).collect()) == usual
    assert alignment.score_links(alignment.align(docs.where("false"), BYTES, PIECES)).count() == 0


def test_ids_equal_the_library_on_any_characters():
    rng = random.Random(11)
    any_character = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    common = list("ab 'sStT\t\n\r1.É́​") + [chr(c) for c in range(0x80, 0x600)]
    words, whole = TextEncoder(WORDS), Tokenizer.from_file(WORDS)
    level, bytes_whole = ByteEncoder(BYTES), Tokenizer.from_file(BYTES)
    bytes_whole.encode_special_tokens = True
    texts = ["".join(rng.choice(any_character if rng.random() < 0.3 else common)
                     for _ in range(rng.randint(1, 12))) for _ in range(8000)]
    texts += ["S֌ plain text", "՘!", "İႍ", "ΑΣ ς", "<|endoftext|>", "\x01a", "🙂 ok",
              "\n" * 30_000 + "x", "a" * 50_000]
    for text in texts:
        ids = np.frombuffer(words.encode(text), words.dtype).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, ascii(text)
        assert level.encode(text).tolist() == bytes_whole.encode(text, add_special_tokens=False).ids
