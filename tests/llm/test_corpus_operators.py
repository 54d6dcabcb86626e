"""Corpus operators against plain Python on small texts, all made up for these tests."""
import collections
import hashlib
import itertools
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthframe.llm import (fingerprints, line_dedup, mixing, near_duplicates, packing, personal_data,
                             quality_classifier, quality_rules, repeated_passages, warc)
from growthframe.llm.word_hashes import shingle_sets

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, shard int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 7))) for _ in range(words))


def frame(spark, texts, ids=None):
    """Documents with columns whose names clash with the operators' own."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None, "s", 0, "x", "y", 1) for i, t in zip(ids, texts)], SCHEMA)


LONG = prose(5, 30_000)
ODD = [None, "", " \n\t ", "one", "One two", prose(1), prose(1), prose(1) + " more words", prose(2), LONG, "ß é \U0001F600 ñ",
       "same\nsame\nsame", prose(3) + "\n" + prose(4), prose(6) + "\n" + prose(4)]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def repeats(spark):
    """Repeated rows, one id with two texts, and rows without id."""
    return frame(spark, [prose(1), prose(1), prose(2), prose(1), None], [7, 7, 7, None, None])


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(k, 80).split() for k in range(6)]
    texts = [None, "", "a b", "A  b", "a b c"]
    for k, words in enumerate(base):
        for edits in range(7):
            changed = list(words)
            for at in random.Random(k * 10 + edits).sample(range(80), edits):
                changed[at] = "x" * (edits + 1)
            texts.append(" ".join(changed))
    sets = [shingles(t) for t in texts]
    top = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            one, other = sorted((top[a], top[b]))
            top = [one if x == other else x for x in top]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == top
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].kept for k in range(len(texts))] == [t == k for k, t in enumerate(top)]


def test_near_duplicates_compare_whole_hashes(spark):
    """Two shingles whose hashes agree in the upper 32 bits alone."""
    texts = ["hill road wall hard fast", "lake door big table warm"]
    one, two = (int(s[0]) for s in shingle_sets(pa.array(texts)))
    assert one >> 32 == two >> 32 and one != two
    assert all(r.kept for r in near_duplicates.near_duplicates(frame(spark, texts)).collect())


def test_near_duplicates_of_repeated_and_missing_ids(repeats, empty):
    rows = near_duplicates.near_duplicates(repeats).collect()
    assert len(rows) == 5
    assert {(r.component_id, r.kept) for r in rows} == {(7, True), (None, True)}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.keep_one_of_each(repeats)
    assert kept.columns == repeats.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 7]


def test_packing_places_every_token_once(docs, repeats, empty):
    from tokenizers import Tokenizer

    ids = [e.ids + [1] for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            part = np.array(ids[doc][r.start:r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids[doc]), zlib.crc32(part))
            at += r.length
        assert at == len(ids[doc])
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == own[0].sequence_length <= 2048 and at & (at - 1) == 0
    assert len(pieces) == len(ODD)
    assert packing.pack_documents(repeats, TOKENIZER).agg(F.sum("length")).first()[0] > 0
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_words_coded_apart_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    pick = random.Random(5)  # texts made up for the test
    parts = [*"abzAZßÉéÀÿøµªяЖ中İ'.,!#*-_@[]^`{|}~<>0129 \n\t  ", "<|endoftext|>", "'s", "n't", "'LL"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(3000)]
    want = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordIds(TOKENIZER).encode(pa.array(texts))] == [e.ids for e in want]


def test_packing_encodes_little_text_at_a_time(monkeypatch):
    encode, sizes = packing.WordIds.encode, []
    monkeypatch.setattr(packing.WordIds, "encode", lambda self, texts: sizes.append(texts.nbytes) or encode(self, texts))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = ["so many words " * 3000] * 120  # 5 MB, more than one load
    rows = [row for found in packing._pack(TOKENIZER)([pa.record_batch({"doc_id": range(120), "text": texts})])
            for row in found.to_pylist()]
    assert max(sizes) < 1.1 * 2 ** 20
    tokens = collections.Counter()
    for row in rows:
        tokens[row["doc_id"]] += row["length"]
    assert tokens == dict.fromkeys(range(120), 9001)


def test_packing_balances_cost():
    lengths = np.array([2047, 1500, 1000, 900] + [60] * 60)
    pieces = packing.assign(lengths)
    assert sum(p[2] for p in pieces) == lengths.sum()
    load, cost = collections.Counter(), collections.Counter()
    for _, _, length, sequence in pieces:
        load[sequence] += length
        cost[sequence] += packing.piece_cost(length)
    assert all(n & (n - 1) == 0 and n <= 2048 for n in load.values())
    # many documents of all lengths: full sequences cost nearly the same, unlike those filled one after the other
    lengths = np.random.default_rng(1).integers(10, 1000, 2000)
    cost, in_turn, load = collections.Counter(), collections.Counter(), collections.Counter()
    for _, _, length, sequence in packing.assign(lengths):
        load[sequence] += length
        cost[sequence] += packing.piece_cost(length)
    for start, length in zip(np.cumsum(np.sort(lengths)) - np.sort(lengths), np.sort(lengths)):
        in_turn[start // 2048] += packing.piece_cost(length)
    full = [cost[s] for s in load if load[s] == 2048]
    assert np.std(full) < 0.5 * np.std(list(in_turn.values())[:-1])


def test_fingerprints_and_edited_texts(docs, repeats, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 1000)  # several ranges, so that neighbours lie apart
    got = {r.doc_id: r for r in fingerprints.neighbour_fingerprints(docs).collect()}
    texts = [t or "" for t in ODD]
    for k, text in enumerate(texts):
        half, following = len(text) // 2, texts[(k + 1) % len(texts)]
        edited = text[:len(text) - half] + following[:half]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k].n_chars == len(text)
        assert 0 <= got[k].near_edited <= 1 and 0 <= got[k].near_next <= 1
    assert got[5].fingerprint == got[6].fingerprint != got[8].fingerprint
    assert got[5].near_next == 1.0
    assert got[9].near_edited > got[9].near_next
    assert fingerprints.neighbour_fingerprints(repeats).count() == 5
    assert fingerprints.neighbour_fingerprints(empty).count() == 0


def test_shared_lines_go_except_in_the_last_document(spark, docs, repeats, empty):
    menu = "Home | About us | Contact | Help"
    texts = [menu + "\nfirst", "  " + menu.upper() + "\t\nsecond\n" + menu, "third\n" + menu, "short\nline", "short\nline", "short",
             menu + "\n" + menu]
    out = line_dedup.drop_shared_lines(frame(spark, texts))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    assert got == {0: ("first", 2, 1), 1: ("second", 3, 2), 2: ("third", 2, 1), 3: ("short\nline", 2, 0),
                   4: ("short\nline", 2, 0), 5: ("short", 1, 0), 6: (menu + "\n" + menu, 2, 0)}
    assert line_dedup.drop_shared_lines(docs).count() == len(ODD)
    assert {r.n_dropped for r in line_dedup.drop_shared_lines(repeats).collect()} == {0}
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_rule_measurements(docs, repeats, empty):
    phrase = "one two three four five six "
    texts = ODD + [phrase * 2 + "end", phrase * 5, "a b a b a b a b a b", "#1 & <b>\n\n \nX\nX"]
    got = {r.doc_id: r for r in quality_rules.rule_ledger(frame(docs.sparkSession, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {j + i for j, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text or "")))
        assert bool(r.failures & 1) == (len(words) < 10)
    assert quality_rules.rule_ledger(repeats).count() == 5
    assert quality_rules.rule_ledger(empty).count() == 0


def test_policies_and_ablations_read_the_ledger(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4), (5, 8)], "doc_id long, failures long")
    kept = {v: [r.doc_id for r in quality_rules.apply_policy(ledger, v).where("kept").collect()]
            for v in quality_rules.POLICIES}
    assert kept == {"base": [1, 4, 5], "2025-1": [1, 5], "2025-2": [1]}
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(ledger, "2025-1").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (1, 0), "symbols": (1, 1), "capitals": (0, 0)}


def test_personal_data_positions(spark, repeats, empty):
    texts = ["\U0001F600 a@b.c_d@e.f x@y@z.com", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "pay 4111 1111 1111 1111 now",
             "+1 (234) 555-0123, +12 3", None, "x" * 50_000 + "@", "9" * 5_000, "1 " * 5_000,
             'api token = "0123456789abcdef0123456789abcdef01234567"']
    found = {r.doc_id: r.x for r in personal_data.find_personal_data(frame(spark, texts)).select(
        "doc_id", personal_data.listed(*personal_data.PATTERNS).alias("x")).collect()}
    assert found == {0: "email:2:7,email:7:13,email:16:23", 1: "ip:0:7,ip:8:15,ip:26:36", 2: "card:4:23",
                     3: "phone:0:17", 4: "", 5: "", 6: "", 7: "", 8: "credential:13:53"}
    assert personal_data.find_personal_data(repeats).count() == 5
    assert personal_data.find_personal_data(empty).count() == 0


def test_short_passwords_after_an_announcing_word(spark):
    # all passwords and keys are made up for this test
    texts = ["password: hunter2x", "my pwd=hunter2x now", "password=hunter2x", 'the "secret": "a1b2c3d4e5"', "The password is hunter2x.",
             "seat hunter2x", "password: hunter2", "password12345",
             'api token = "0123456789abcdef0123456789abcdef01234567"']
    found = {r.doc_id: [s.value for s in r.credential] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert found == {0: ["hunter2x"], 1: ["hunter2x"], 2: ["hunter2x"], 3: ["a1b2c3d4e5"], 4: ["hunter2x"], 5: [], 6: [], 7: [],
                     8: ["0123456789abcdef0123456789abcdef01234567"]}


def test_votes_tell_reliable_labelers():
    good = {"format": 1, "known": 1, "context": 1, "n": 50}
    bad = {"format": 0, "known": 0, "context": 0, "n": 50}
    doubtful = {"format": 1, "known": 0, "context": 0, "n": 3}
    belief = personal_data.expectation_maximisation([good, bad, doubtful])
    assert belief[0] > 0.95 > 0.5 > belief[2] and belief[1] < 0.05


def test_repeated_passages(spark, docs, repeats, empty):
    passage = prose(9, 90)
    texts = [prose(11) + " " + passage + " " + prose(12), prose(13), passage + " " + prose(14), "é " + prose(15, 90) + passage]
    rows = repeated_passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.kept) for r in rows} == {(0, 0, True), (2, 0, False), (3, 0, False)}
    assert all(texts[r.doc_id][r.start:r.end] in passage for r in rows)
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(frame(spark, texts)).collect()}
    assert left[0] == texts[0] and left[1] == texts[1]
    assert len(left[2]) < len(texts[2]) - 130 and left[2].endswith(prose(14)) and left[3].startswith("é " + prose(15, 90)[:-60])
    assert {r.doc_id for r in repeated_passages.repeated_passages(docs).collect()} == {5, 6, 7, 12, 13}
    assert repeated_passages.repeated_passages(repeats).count() > 0
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_every_shared_chunk_stays_in_a_document(spark):
    """A line within a passage that also occurs before and after the passage's holders."""
    line = prose(20, 20)
    passage = prose(21, 60) + " " + line + " " + prose(22, 60)
    texts = [prose(30) + " " + line + " " + prose(31), prose(32) + " " + passage + " " + prose(33),
             prose(34) + " " + passage + " " + prose(35), prose(36) + " " + line + " " + prose(37)]
    rows = repeated_passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.kept) for r in rows} == {(1, 1, True), (2, 1, False)} and len(rows) == 2
    left = [r.text for r in repeated_passages.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()]
    assert left[:2] == texts[:2] and left[3] == texts[3] and line not in left[2]

    # passages that overlap in every way: no digest is lost
    parts = [prose(k, 40) for k in range(40, 48)]
    pick = random.Random(1)
    texts = [" ".join(parts[k] for k in range(a, pick.randint(a, 7) + 1)) for a in (pick.randrange(8) for _ in range(40))]
    cut = collections.defaultdict(list)
    for r in repeated_passages.repeated_passages(frame(spark, texts)).where("not kept").collect():
        cut[r.doc_id].append((r.start, r.end))
    owner, digest, start, end, _ = repeated_passages.chunk(pa.array(texts))
    stays = {d for o, d, a, b in zip(owner, digest, start, end) if not any(x <= a and b <= y for x, y in cut[o])}
    assert cut and stays == set(digest)


def test_archives_round_trip(spark):
    html = ["<p>" + prose(k, 40) for k in range(3)]
    pages = [(4, "http://b.org/x", html[0]), (2, "https://www.a.org/\r\nX: y", html[0]), (3, None, None), (5, "http://[", ""),
             (6, "http://a.org:8080/z?q=1", html[1] + "\r\n\r\nWARC/1.1\r\n"), (None, "http://a.org/", html[0]), (7, "u", "ü" * 49)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    rows = warc.archive_pages(df).collect()
    assert [(r.url_key, r.captured) for r in rows] == sorted((r.url_key, r.captured) for r in rows)
    got = {r.page_id: r for r in rows}
    for page, _, text in pages:
        data = (text or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if page == 4 else ("response", None))
    assert warc.archive_pages(df.where("false")).count() == 0


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges_sorted_runs(k):
    pick = random.Random(k)
    runs = [sorted((pick.choice("ab"), str(pick.randrange(5)), pick.randrange(9)) for _ in range(pick.randrange(9))) for _ in range(k)]
    assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 10), ("a", "en", "y", 1000), ("a", "de", "z", 1000), ("b", "en", "w", 1000)],
                                   "domain string, lang string, source string, tokens long")
    weights = {"domain": {"a": 3.0}, "lang": {}, "source": {}}
    given = {r.source: r.given for r in mixing.leaf_budgets(leaves, 400, weights, 1).collect()}
    assert given == pytest.approx({"x": 10, "y": 140, "z": 150, "w": 100})
    given = {r.source: r.given for r in mixing.leaf_budgets(leaves, 2900, weights, 1).collect()}
    assert given == pytest.approx({"x": 10, "y": 1000, "z": 1000, "w": 890})


def test_mixture_reads_whole_epochs_then_a_prefix(spark, docs, repeats, empty):
    rows = [(k, "w " * 10, "en", f"s{k % 2}") for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = mixing.mix_sources(df, {"source": {"s0": 3.0}}, budget_share=0.9, most_epochs=2).toPandas()
    taken = out.groupby("source").mix_tokens.sum()
    assert taken["s0"] == pytest.approx(2700, abs=10) and taken["s1"] == pytest.approx(900, abs=10)
    first = out[(out.source == "s0") & (out.mix_epoch == 0)]
    assert len(first) == 200 and not out.duplicated(["doc_id", "mix_epoch"]).any()
    part = out[(out.source == "s0") & (out.mix_epoch == 1)].doc_id
    assert len(part) == 70 and part.nunique() == 70
    assert set(docs.columns) < set(mixing.mix_sources(docs).columns)
    assert mixing.mix_sources(repeats).count() >= 3
    assert mixing.mix_sources(empty).count() == 0


def test_classifier_on_held_out_texts(spark, docs, repeats, empty):
    def text(k):
        good = prose(k, 40).capitalize() + "."
        return good if k % 3 else re.sub(" ", "!! ", good.upper())

    rows = spark.createDataFrame([(k, text(k), int(k % 3 > 0)) for k in range(600)], "doc_id long, text string, quality int")
    weights = quality_classifier.learned_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    unseen = spark.createDataFrame([(k, text(k), int(k % 3 > 0)) for k in range(1000, 1200)], rows.schema)
    scored = quality_classifier.score_quality(unseen, weights).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    odd = quality_classifier.score_quality(docs, weights)
    assert set(odd.columns) == set(docs.columns)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    assert quality_classifier.score_quality(repeats, weights).count() == 5
    assert quality_classifier.score_quality(empty, weights).count() == 0
    untaught = quality_classifier.learned_quality(empty, rows.select("doc_id", "quality"))
    assert {r.score for r in quality_classifier.score_quality(docs, untaught).collect()} == {0.5}


def test_classifier_is_fitted_to_bounded_text(spark, monkeypatch):
    rows = spark.createDataFrame([(k, "ab cd. " * 100, k % 2) for k in range(400)], "doc_id long, text string, quality int")
    fitted = []
    monkeypatch.setattr(quality_classifier, "dual_coordinate_descent", lambda rows, labels, ratios: fitted.append(len(rows)))
    quality_classifier.fit_quality(rows)
    quality_classifier.fit_quality(rows, most_bytes=70_000)
    assert fitted[0] == 400 and 50 < fitted[1] < 150
