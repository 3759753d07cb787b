"""Operators over texts against plain versions of what they compute, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from lodestar.llm import languages, packing
from lodestar.llm import near_duplicates as near
from lodestar.llm.chat import conversation_digests, escaped, formatted_conversations, turns_of, unescaped
from lodestar.llm.components import connected_components
from lodestar.llm.exact_copies import exact_copy_groups, without_exact_copies
from lodestar.llm.languages import language_of, language_profiles
from lodestar.llm.mixing import BLOCK_WORDS, Mix, mixed_documents, permuted, source_targets
from lodestar.llm.neighbours import nearest_neighbours
from lodestar.llm.personal_data import entities, personal_spans, sanitised
from lodestar.llm.prefix_trie import numbered_turns, prefix_trie
from lodestar.llm.quality import FEATURES, fitted, learn_quality, quality_score
from lodestar.llm.ranked_search import best_documents, shared_sets
from lodestar.llm.simhash import similar_fingerprints
from lodestar.llm.token_counts import PIECES_FILE, UnigramCounter, counted_documents, ranked_pieces

DOCS = "doc_id bigint, text string, source string, hash string, kept boolean, row int, size int"
#: Made up: null, empty, blank, tied, repeated and long texts.
ODD = [None, "", " \n\t", "one", "One", "one two", "one two", "one\x00two  three\r\n", "é ß 漢字 <|endoftext|> ok", "w " * 30_000, "x" * 50_000]


def docs(spark, texts, sources=("a", "b", None)):
    """Documents numbered from 1, with columns whose names the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], "h", False, 1, 1) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCS)


def family(seed, n=40, words=120):
    """Made-up texts in families: each is an earlier text with some words changed."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    texts = [[word() for _ in range(words)] for _ in range(4)]
    while len(texts) < n:
        new = list(rnd.choice(texts))
        for _ in range(rnd.choice((0, 2, 6, 9, 13))):
            new[rnd.randrange(words)] = word()
        texts.append(new)
    return [" ".join(t) for t in texts]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    texts = ODD + family(size)
    sets = {i: shingles(t, size) for i, t in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near.near_duplicate_groups(docs(spark, texts), size, 80).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    left = near.without_near_duplicates(docs(spark, texts), size, 80)
    assert left.columns == DOCS.replace(",", "").split()[::2] and left.count() == len(set(group.values()))


def test_odd_sketches_tell_high_similarities_apart():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    other = base.copy()
    other[:20] = rng.integers(0, 1 << 63, 20)
    a, b, c = near.odd_sketches(np.stack([near.min_hashes(x) for x in (base, other, base[:300])]))
    bits = near.most_differing_bits(0.8)
    assert np.bitwise_count(a ^ b).sum() < bits < np.bitwise_count(a ^ c).sum()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]}


def plainly_ranked(texts, items, k):
    """Every item against every document, one at a time."""
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    filled = {i: Counter(t) for i, t in terms.items() if t}
    n_docs, length = len(filled), sum(map(len, terms.values()))
    holding = Counter(term for counts in filled.values() for term in counts)
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
    out = set()
    for item, text in items.items():
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for i, counts in filled.items():
            m = 50 + 50 * len(terms[i]) * n_docs // length
            score = sum(weight(t) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in asked & set(counts))
            scores += [(-score, i)] * (score > 0)
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_terms", [50, 1 << 16])
def test_ranked_search_matches_plain_scoring(spark, block_terms):
    texts = dict(enumerate([*ODD, *family(11, 60, 80), *family(11, 60, 80)[:9], "Élan-élan ÉLAN x_1 x1;X1", "a.b.c " * 9], 1))
    words = " ".join(family(11)).split()
    items = {i: " ".join(words[7 * i : 7 * i + 30]) for i in range(30)} | {90: None, 91: " .,", 92: "absent", 93: "élan One X1", 94: texts[20]}
    frame = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id int, text string, doc_id int")
    found = best_documents(docs(spark, texts.values()), frame, 7, block_terms)
    assert {tuple(r) for r in found.collect()} == plainly_ranked(texts, items, 7)


def test_shared_sets_add_up_to_their_queries():
    rnd = random.Random(2)
    queries = [sorted(rnd.sample(range(40), rnd.randrange(1, 20))) for _ in range(50)] + [[1, 2, 3, 4]] * 3
    rounds, left = shared_sets(queries, 40)
    parts = {x: [x] for x in range(40)}
    for pair in itertools.chain(*rounds):
        parts[len(parts)] = parts[pair[0]] + parts[pair[1]]
    assert [sorted(x for node in query for x in parts[node]) for query in left] == queries
    assert sum(map(len, left)) + sum(map(len, rounds)) < 0.75 * sum(map(len, queries))
    assert left[-1] == left[-2] and len(left[-1]) == 1


def majority(text, size):
    """The fingerprint of a text, bit by bit."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [b" ".join(words)][: len(words)]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


@pytest.mark.parametrize("crowded", [2, 4096])
def test_fingerprints_match_all_pairs(spark, crowded):
    texts = ODD + family(9, 80, 300)
    prints = {i: majority(t, 3) for i, t in enumerate(texts, 1)}
    group = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert 20 < len(set(group.values())) < len(texts) - 10
    found = similar_fingerprints(docs(spark, texts), 3, crowded).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_fingerprints_of_rows_with_repeated_or_missing_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "other words in a row"), (5, "A B C D"), (9, "other words in a row")]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, None), (None, None), (7, 5), (7, 7), (5, 5), (9, 7)], key=str)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_survive_hash_collisions(spark, keep):
    texts = ODD + ["copy"] * 9 + ["cope", "c", None]
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[t or ""].append(i)
    pick = min if keep == "smallest" else max
    wanted = {(i, pick(g), len(g), i == pick(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for hash_of in (F.md5, lambda c: (F.length(c) % 3).cast("string")):
        assert {tuple(r) for r in exact_copy_groups(docs(spark, texts), keep, hash_of).collect()} == wanted
    assert without_exact_copies(docs(spark, texts), keep).count() == len(groups)


def test_packing_is_lossless_and_gapless(spark):
    texts = ODD + family(3)
    rows = packing.packed_documents(docs(spark, texts)).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts, 1):
        pieces = sorted(own[i], key=lambda r: r.piece)
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
        assert all(r.length == 1024 for r in pieces[1:]) and [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces[:-1]]))
    for held in sequences.values():
        assert [a for a, _ in sorted(held)] == list(np.cumsum([0] + [n for _, n in sorted(held)[:-1]])) and sum(n for _, n in held) <= 1024
    assert len(sequences) <= len(packing.best_fit([], [r.length for r in rows], 1024))


def test_tokens_of_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b c", "a b\r\n" * 50_000, "x" + " " * 99_999 + "y"):
        assert packing.token_ids(text, folder).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 100, 300).tolist()
    a, b = packing.best_fit([], lengths, 100), packing.best_fit([], lengths[:150], 100)
    child = packing.injected(a, b, np.bincount(lengths, minlength=101), 100, 0.5, rng)
    assert Counter(x for bin_ in child for x in bin_) == Counter(lengths) and max(map(sum, child)) <= 100


def test_mix_meets_targets_and_repeats(spark):
    texts = ODD[:8] + [f"w{i} " * (200 + i) for i in range(60)]
    mix = Mix(docs(spark, texts))
    rows = sorted(mix.taken().collect())
    assert rows == sorted(Mix(docs(spark, texts)).taken().collect())
    words = {i: len((t or "").encode().split()) for i, t in enumerate(texts, 1)}
    assert {r.doc_id: r["size"] for r in rows} == words and all(r.taken <= 2 * r["size"] for r in rows)
    by_target = defaultdict(int)
    for r in rows:
        by_target[r.target] += r.taken
    assert all(abs(n - target) <= 1.5 * BLOCK_WORDS for target, n in by_target.items())
    taken = Counter()
    for r in mixed_documents(docs(spark, texts)).collect():
        assert r.text in texts[r.doc_id - 1]
        taken[r.doc_id] += len(r.text.encode().split())
    assert all(taken[r.doc_id] == r.taken for r in rows)


def test_targets_share_what_capped_sources_leave():
    assert source_targets([100, 100, 1000], [3, 1, 2], 1.5, 2) == [200.0, pytest.approx(200.0), pytest.approx(1400.0)]
    assert source_targets([0, 10], [3, 1], 1.5, 2) == [0.0, 15.0]
    assert all(sorted(permuted(np.arange(n), n, n).tolist()) == list(range(n)) for n in (1, 2, 3, 17, 1000))


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own marks.
    marks = ["</turn>", "\\</turn>", "\n</turn>\n<turn assistant>\n", "\\n \\\\", "", None, "ok"]
    turns = [(c, t, ("assistant", "user", None, "a>\nb")[(c + t) % 4], marks[(c * t + t) % 7]) for c in range(1, 9) for t in range(5)] + [(3, 2, "user", "again")] * 2 + [(None, None, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    key = lambda r: tuple((x is not None, x) for x in r[1:])
    for r in conversation_digests(formatted_conversations(frame)).collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=key)
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r[1:5] == (len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for text in marks[:5]:
        assert unescaped(escaped(pa.array([text]))[0].as_py().encode()).decode() == text
    assert turns_of(b"") == []


def test_prefix_trie_of_odd_conversations(spark):
    # Made-up turns: a long conversation, a copy of its start, repeated rows, nulls, and text that moves between role and text.
    long = [(1, t, "user", f"w{t % 5}") for t in range(70)]
    rows = [*long, *((2, *r[1:]) for r in long[:33]), (2, 32, "user", "w2"), (3, None, None, None), (3, 0, "user", "w0"), (4, 5, "", ""), (4, 6, "use", "rw0"), (None, 1, "user", "x")]
    turns = numbered_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {(r.conv_id, r.n) for r in turns.groupBy("conv_id").agg(F.max("place").alias("n")).collect()} == {(1, 70), (2, 34), (3, 2), (4, 2)}
    trie = {(r.conv_id, r.depth): r[2:] for r in prefix_trie(turns, spark.createDataFrame([(0,), (3,)], "conv_id int")).collect()}
    ends = lambda text="": hashlib.sha256(text.encode()).hexdigest()
    assert trie.pop((0, 0)) == (None, 5, 2, 4, 33 * 2, ends("0"))
    assert trie.pop((3, 1)) == (0, 2, 2, 2, 0, ends()) and trie.pop((3, 2)) == (3, 1, 0, 1, 0, ends("3")) and trie.pop((4, 2)) == (3, 1, 0, 1, 0, ends("4"))
    assert trie.pop((2, 34)) == (1, 1, 0, 1, 0, ends("2"))
    for depth in range(1, 71):
        shared = depth <= 33
        wanted = (1 if depth > 1 else 0, 1 + shared, 1 + (depth == 33) - (depth == 70), 1 + shared, 2 * max(34 - depth, 0), ends("1" if depth == 70 else ""))
        assert trie.pop((1, depth)) == wanted
    assert not trie


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(20)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [float("inf")] * 8), (450, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    held = [(i, np.array(v, np.float32).astype(float)) for i, v in rows[:320]]
    cosine = lambda a, b: (a * b).sum() / (np.sqrt((b * b).sum()) * np.sqrt((a * a).sum()))
    for query, v in held[::50]:
        best = sorted((-cosine(w, v), i) for i, w in held if i != query)[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [x[1] for x in got] == [i for _, i in best] and np.allclose([x[2] for x in got], [-s for s, _ in best], atol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 301, 50))


def test_neighbours_among_copies_and_repeated_ids(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(3, [1.0, 2.0]), (3, [2.0, 1.0]), (70, [2.0, 1.1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id in (1, 59, 70)"), 3).collect()
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (1, 59, 70)}
    assert got == {1: [0, 2, 3], 59: [0, 1, 2], 70: [3, 0, 1]}


def test_token_counts_match_a_unigram_tokenizer(spark):
    pieces = ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    low = min(score for _, score in pieces)
    bytes_ = [(f"<0x{i:02X}>", low) for i in range(256)]
    reference = Tokenizer(models.Unigram([*pieces, *bytes_, ("<unk>", low)], unk_id=len(pieces) + 256, byte_fallback=True))
    reference.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    texts = [*ODD[:-2], *family(6, 10), "  two  spaces ", "ünï ☃☃ 𝄞", "aa▁b"]
    counts = {r.doc_id: r.n_tokens for r in counted_documents(docs(spark, texts)).collect()}
    assert counts == {i: len(reference.encode(t).ids) if t else 0 for i, t in enumerate(texts, 1)}
    tied = UnigramCounter([("a", -1.0), ("aa", -2.0), ("▁", 0.0)])
    assert tied("aaaa") == 3  # of equal scores the longer pieces win


def test_personal_data_by_pattern_and_by_context(spark):
    # Made-up personal data.
    texts = [None, "", "mail a.b@c.d.example, @x.y z@w", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111, 4111111111111112", "+1 (555) 010-9999 +12", "a@b.c_d@e.f", "0" * 5_000 + ".1.1.1 " + "1" * 40_000]
    texts += [f"agent kestrel{i % 2} wrote from k@nest.example the {w}" for i, w in enumerate(["day", "week", "year", "hour", "month", "night"])] + ["the agent wrote from home"] * 30
    found = {r.doc_id: r for r in personal_spans(docs(spark, texts)).collect()}
    assert [found[i].base for i in range(1, 9)] == ["", "", "email:5:20", "ip:0:7,ip:8:15", "card:0:19", "phone:0:17", "email:0:5,email:5:11", "ip:0:5006"]
    assert "general:6:13" in found[9].spans and found[9].spans.startswith("email:") and found[20].spans == ""
    clean = docs(spark, texts).join(personal_spans(docs(spark, texts)), "doc_id").select("doc_id", sanitised("text", "spans", "terms").alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert clean[9] == "agent agent0 wrote from [email] the from" and clean[20] == texts[19] and clean[1] is None


def test_personal_data_of_a_single_document(spark):
    # Made-up personal data.
    texts = ["the writer zanderby wrote from z@nest.example today"] + ["the writer wrote from home today"] * 40
    found = {r.doc_id: r.spans for r in personal_spans(docs(spark, texts)).collect()}
    assert found.pop(1) == "email:31:45,general:11:19" and set(found.values()) == {""}


def test_terms_that_reveal_an_entity_from_afar(spark):
    # Made-up personal data.
    filler = "the writer wrote from home today " * 100
    texts = [f"Zanderby {filler} z@nest.example, {filler} zanderby", f"zanderby {filler} z@nest.example +1 (555) 010-9999"] + [filler] * 40
    spans = personal_spans(docs(spark, texts)).select("doc_id", "spans", "terms")
    clean = {r.doc_id: r.t.lower() for r in docs(spark, texts).join(spans, "doc_id").select("doc_id", sanitised("text", "spans", "terms").alias("t")).collect()}
    assert clean[1] == f"the {filler} [email], {filler} the" and clean[2] == f"the {filler} [email] [phone]" and clean[3] == filler


def test_entities_match_their_plain_patterns():
    # Made-up strings that look like personal data.
    digits = lambda m: "".join(c for c in m if c.isdigit())
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    rnd = random.Random(8)
    kinds = set()
    for alphabet in ("a1@.+ -", "0123456789.", "0123456789 -", "+0123456789 ().-x", "aZ9._%@@..é"):
        for _ in range(4_000):
            text = "".join(rnd.choices(alphabet, k=rnd.randrange(60)))
            want = [(kind, *m.span()) for kind, pattern, fits in plain for m in re.finditer(pattern, text) if fits(m[0])]
            assert entities(text) == want, text
            kinds |= {x[0] for x in want}
    assert kinds == {"email", "ip", "card", "phone"}


def test_revealing_terms_match_brute_force(spark):
    # Made-up personal data.
    rnd = random.Random(9)
    words = [f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh"]
    people = [(f"u{c}@nest.example", f"name{c}") for c in "abcdef"]
    texts = []
    for i in range(120):
        own = [words[int(len(words) * rnd.random() ** 3)] for _ in range(12)]
        for mail, name in rnd.sample(people, rnd.choice((0, 0, 1, 2))):
            own[rnd.randrange(12) : 0] = ["doctor", name]
            own.insert(rnd.randrange(len(own)), mail)
        texts.append(" ".join(own))
    free = [[w for w in t.split() if "@" not in w] for t in texts]
    holds = [set(re.findall("[a-z]+", t)) for t in texts]
    mails = [{w for w in t.split() if "@" in w} for t in texts]
    share = lambda term, mail: math.log2(
        max(sum(term in h and mail in m for h, m in zip(holds, mails)), 1e-9) * len(texts) / (sum(term in h for h in holds) * sum(mail in m for m in mails))
    ) / math.log2(len(texts) / sum(mail in m for m in mails))
    want = {}
    beside = lambda own, term: {x for i, w in enumerate(own) if w == term for x in own[max(i - 3, 0) : i + 4]}
    common = lambda term: sum(term in h for h in holds)
    for i, own in enumerate(free):
        told = {w for w in holds[i] if any(share(w, m) >= 0.8 for m in mails[i])}
        for term in told:
            fit = [x for x in beside(own, term) - told if common(x) > common(term)]
            fit = [x for x in fit if sum(m != set() and x in beside(o, term) for o, m in zip(free, mails)) >= 0.8 * common(term)]
            want[i + 1, term] = min(fit, key=lambda x: (common(x), x), default=None)
    got = {(r.doc_id, x.term): x.broader for r in personal_spans(docs(spark, texts)).collect() for x in r.terms or ()}
    assert got == want and None in want.values() and "doctor" in want.values()


def test_rare_languages_are_learnt_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_DOCS", 20)
    texts = spark.range(5_000).selectExpr("id as doc_id", "if(id = 77, 'zzz yyy', 'aaa bbb') as text", "if(id = 77, 'rare', 'common') as lang")
    profiles = language_profiles(texts)
    assert set(profiles) == {"common", "rare"} and len(profiles["rare"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_languages_and_quality(spark, folder):
    load = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
    texts = load("documents")
    aside = F.col("doc_id") % 4 == 0
    found = texts.where(aside & F.col("text").rlike("[a-z]")).select("lang", language_of("text", language_profiles(texts.where(~aside))).alias("f"))
    assert found.where("lang is not null").agg(F.avg((F.col("f.lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    labelled = texts.join(load("labels"), "doc_id").where("quality is not null").withColumn("good", F.col("quality") == 1)
    scored = labelled.where(aside).select("good", quality_score("text", learn_quality(labelled.where(~aside))).alias("score"))
    right = scored.agg(F.avg(((F.col("score") >= 0.7) == F.col("good")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_fit_equals_a_plain_solution_of_the_dual():
    rng = np.random.default_rng(3)
    bits, good, ratios = rng.random((40, 12)) < 0.5, rng.random(40) < 0.5, rng.normal(size=FEATURES)
    model = fitted(np.packbits(bits, axis=1), good, np.zeros(40, bool), ratios, np.arange(12), rounds=2000)
    rows = bits * ratios[:12]
    rows = rows / np.sqrt((rows**2).sum(axis=1, keepdims=True) + 1e-12) * np.where(good, 1, -1)[:, None]
    duals, step = np.zeros(40), 1 / np.linalg.eigvalsh(rows @ rows.T)[-1]
    for _ in range(50_000):
        duals = np.clip(duals + step * (1 - rows @ (duals @ rows)), 0, 1)
    assert np.allclose(model.weights[:12], duals @ rows, atol=1e-3)


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    model = learn_quality(none.selectExpr("doc_id", "text", "kept as good"))
    for frame in (
        near.near_duplicate_groups(none), exact_copy_groups(none), packing.packed_documents(none), Mix(none).taken(), mixed_documents(none),
        counted_documents(none), personal_spans(none), similar_fingerprints(none), best_documents(none, none.selectExpr("doc_id as item_id", "text")), none.select(quality_score("text", model)),
        none.select(language_of("text", language_profiles(none.selectExpr("doc_id", "text", "source as lang")))),
        conversation_digests(formatted_conversations(turns)), prefix_trie(numbered_turns(turns)), nearest_neighbours(vectors, vectors),
    ):
        assert frame.count() == 0
