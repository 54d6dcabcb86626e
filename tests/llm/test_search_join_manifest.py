"""Lexical search, similarity join and Merkle manifest against plain Python; all texts are made up."""
import collections
import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from growthframe.llm import lexical_search, line_dedup, mixing, near_duplicates, repeated_passages, set_products, shingle_join
from growthframe.llm.manifest import fold, manifest, proof_text, verify
from tests.llm.test_corpus_operators import ODD, frame, prose

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, best):
    """The definition of a document's score, one document and term at a time."""
    bags = {k: collections.Counter(terms(t)) for k, t in docs.items() if terms(t)}
    words = sum(sum(bag.values()) for bag in bags.values())
    held = collections.Counter(t for bag in bags.values() for t in bag)
    out = []
    for item, text in items.items():
        scores = []
        for k, bag in bags.items():
            m = 75 + 25 * sum(bag.values()) * len(bags) // words
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, k))
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    some = ["red fish", "Red, fish!", "fish", "blue bird é1", "red red red bird"] * 9
    return dict(enumerate([*ODD, *some, *[prose(k, 30) + " fish" for k in range(20)]]))


def test_search_equals_its_definition(spark, corpus):
    items = {1: "red fish fish", 2: "É1 bird", 3: "nowhere", 4: None, 5: prose(3, 12), 6: ""}
    asked = spark.createDataFrame([*items.items(), (1, "red fish fish")], "item_id long, text string")
    got = lexical_search.search(frame(spark, list(corpus.values())).repartition(5), asked, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == ranking(corpus, {k: t for k, t in items.items() if t}, 7)


def test_search_in_blocks_of_items(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    items = {k: prose(k, 15) + " fish" for k in range(5)}
    got = lexical_search.search(frame(spark, list(corpus.values())), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == ranking(corpus, items, 20)


def test_search_without_documents_or_ids(spark):
    asked = spark.createDataFrame([(1, "fish")], "item_id long, text string")
    docs = frame(spark, ["fish", "fish", "fish", "bird"], [None, 3, 3, 4])
    assert lexical_search.search(docs.where("false"), asked).count() == 0
    assert lexical_search.search(docs, asked.where("false")).count() == 0
    assert [(r.rank, r.doc_id) for r in lexical_search.search(docs, asked).orderBy("rank").collect()] == [(1, None), (2, 3), (3, 3)]


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def components(texts, width, percent):
    sets = [shingle_set(t, width) for t in texts]
    top = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top[a] != top[b]:
            one, other = sorted((top[a], top[b]))
            top = [one if x == other else x for x in top]
    return top, [len(s) for s in sets]


def edited(words, edits, seed):
    changed = list(words)
    for at in random.Random(seed).sample(range(len(words)), edits):
        changed[at] = f"x{seed}y{at}"
    return " ".join(changed)


@pytest.fixture(scope="module")
def near_copies():
    """Copies on both sides of the thresholds, of texts from 6 to 400 words."""
    texts = list(ODD) + ["a b c d e f g h i", "a b c d e f g h i j", "a b c d e f g h i j k l"]
    for k, size in enumerate([12, 25, 60, 120, 400]):
        base = prose(100 + k, size).split()
        texts += [edited(base, min(size // 2, n), 1000 * k + n) for n in range(9)]
        texts += [" ".join(base + base[:n]) for n in range(0, size // 3, max(1, size // 20))]
    return texts


@pytest.mark.parametrize("rows", [1024, 7])
def test_similarity_join_equals_all_pairs(spark, near_copies, monkeypatch, rows):
    monkeypatch.setattr(set_products, "ROWS", rows)  # with few rows to a tile, cells are cut into many
    want, sizes = components(near_copies, 4, 85)
    got = {r.doc_id: r for r in shingle_join.join_similar(frame(spark, near_copies)).collect()}
    assert [got[k].component_id for k in range(len(near_copies))] == want
    assert [got[k].n_shingles for k in range(len(near_copies))] == sizes


def test_near_duplicates_just_under_the_threshold(spark, monkeypatch):
    """Hundreds of texts about 0.71 alike: no link is lost or made up, and full sets go out once per pair of tiles."""
    monkeypatch.setattr(set_products, "ROWS", 128)
    base = prose(77, 200).split()
    texts = [edited(base, 4, k) for k in range(300)]
    sent = []
    monkeypatch.setattr(near_duplicates, "links_in_cells", lambda members, sets, percent: (
        sent.append(members.count()), set_products.links_in_cells(members, sets, percent))[1])
    want, _ = components(texts, 5, 75)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == want
    assert sent[0] <= len(texts)


def test_similarity_join_of_odd_rows(spark):
    docs = frame(spark, [prose(1), prose(1), prose(2), prose(2), None], [7, 8, 7, None, None])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in shingle_join.join_similar(docs).collect())
    assert got == [(0, 0), (0, 0), (7, 7), (7, 7), (8, 7)]
    assert shingle_join.join_similar(docs.where("false")).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = nodes[place - place % 3:place - place % 3 + 3]
            steps[leaf].append(run[:place % 3] + run[place % 3 + 1:])
            places[leaf] = place // 3
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 4], [250, 3, 1, 9, 740]])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(k * 7 % 5003, None if k % 11 == 0 else f"line\nof {k}", None, None if s == 0 else f"s{s}", k)
            for s, n in enumerate(sizes) for k in range(s * 1000, s * 1000 + n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(7)
    leaves = {r[0]: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1]))) for r in rows}
    groups = collections.defaultdict(list)
    for doc, *_, source, _ in sorted(rows, key=lambda r: r[0]):
        groups[source or ""].append(doc)
    tops = {s: tree([leaves[d] for d in groups[s]]) for s in sorted(groups)}
    root, upper = tree([top for top, _ in tops.values()])
    want = {d: (leaves[d], top, root, "".join(h for step in own + up for h in step))
            for (s, (top, steps)), up in zip(tops.items(), upper) for d, own in zip(groups[s], steps)}
    made = manifest(docs)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.text) for r in made.withColumn("text", proof_text(F.col("proof"))).collect()}
    assert got == want
    assert made.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_verify_finds_changed_and_missing_documents(spark):
    docs = frame(spark, ["a\nb", "c", None, "", "e"], [1, 2, 3, 4, None])
    copy = docs.where("doc_id is null or doc_id != 2").withColumn("text", F.translate("text", "\n", ""))
    got = {r.doc_id: (r.verified, r.folded_root is None) for r in verify(copy, manifest(docs)).collect()}
    assert got == {1: (False, False), 2: (False, True), 3: (True, False), 4: (True, False), None: (True, False)}
    assert manifest(docs.where("false")).count() == 0


def test_working_names_do_not_clash(spark):
    docs = frame(spark, [prose(k, 90) for k in (1, 1, 2)])
    for name in ("epochs", "last_part", "_doc", "_copy", "_dropped", "_cut", "_kept", "own_0"):
        docs = docs.withColumn(name, F.lit("mine"))
    for out in (mixing.mix_sources(docs), line_dedup.drop_shared_lines(docs), repeated_passages.without_repeats(docs)):
        row = out.select(docs.columns).first()
        assert row.epochs == row._doc == row._cut == row.own_0 == "mine"


def test_archives_of_long_pages_and_repeated_ids(spark, tmp_path, monkeypatch):
    from growthframe.llm import warc

    monkeypatch.setattr(warc, "BYTES_PER_FILE", 300_000)
    texts = [prose(k, 20_000) for k in range(6)] + [prose(1, 20_000), "short", "short", None]
    pages = spark.createDataFrame([(max(k, 1), f"http://a.example/{k}", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    rows = warc.archive_pages(pages.coalesce(1), str(tmp_path / "archives")).collect()
    assert len({r.file for r in rows}) >= 3
    assert sorted((r.page_id, r.payload_digest, r.payload_bytes, r.record_type) for r in rows) == sorted(
        (max(k, 1), sha(t or ""), len(t or ""), "revisit" if k == 6 else "response") for k, t in enumerate(texts))


def test_personal_data_in_a_table_of_numbers(spark):
    """Many matches in one text, placed in runs; the numbers are made up."""
    from growthframe.llm import personal_data

    text = " ".join(f"10.{k % 999}.0.{k % 7}" for k in range(5000))
    want = [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(n) < 256 for n in m[0].split("."))]
    found = personal_data.find_personal_data(frame(spark, [text])).first()
    assert [(s.start, s.end) for s in found.ip] == want and len(want) > 4 * personal_data.RUN


def test_counts_and_digests_of_corpus_jobs(spark, tmp_path):
    """The jobs derive counts and digests from what the operators find; the number is made up."""
    from growthframe.llm import line_dedup, personal_data, quality_rules

    line = "a line that three documents share"
    texts = [f"{line}\nown {k}" for k in range(3)] + ["call +1 234 567 8901", None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    lines = {r.doc_id: r for r in line_dedup.corpus_line_dedup(spark, str(tmp_path)).collect()}
    assert [(lines[k].n_lines, lines[k].n_dropped, lines[k].kept_sha256) for k in range(5)] == [
        (2, 1, sha("own 0")), (2, 1, sha("own 1")), (2, 0, sha(texts[2])), (1, 0, sha(texts[3])), (1, 0, sha(""))]
    found = {r.doc_id: r for r in personal_data.corpus_personal_data(spark, str(tmp_path)).collect()}
    assert (found[3].n_phone, found[3].n_spans, found[3].spans, found[3].base_sha256) == (1, 1, "phone:5:20", sha("phone:5:20"))
    assert (found[4].n_spans, found[4].base_sha256) == (0, sha(""))
    failed = {r.doc_id: r.base_failed for r in quality_rules.corpus_quality_rules(spark, str(tmp_path)).collect()}
    assert failed == {0: True, 1: True, 2: True, 3: True, 4: True}


def test_held_out_labels_are_never_learned_from(spark, tmp_path):
    from growthframe.llm import quality_classifier

    ids = list(range(240))
    held = {r.doc_id for r in spark.createDataFrame([(k,) for k in ids], "doc_id long").where(quality_classifier.held_out()).collect()}
    # all texts are made up
    docs = frame(spark, [("good words here " if k % 2 else "BUY 100% NOW!!! ") * 5 + prose(k, 5) for k in ids], ids)
    scores = []
    for flip in (0, 1):  # turning the held-out labels around changes nothing
        root = str(tmp_path / str(flip))
        docs.write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(k, (k % 2) ^ (flip and k in held), 0) for k in ids], "doc_id long, quality int, toxic int").write.parquet(
            f"{root}/labels.parquet")
        rows = {r.doc_id: r for r in quality_classifier.corpus_quality(spark, root).collect()}
        assert {k for k, r in rows.items() if r.held_out} == held
        scores.append([rows[k].score for k in ids])
    assert scores[0] == pytest.approx(scores[1])
    assert all((score >= 0.5) == bool(k % 2) for k, score in zip(ids, scores[0]))
