"""The corpus operations against plain computations on small, odd inputs.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewire.llm import (components, hosts, language_model, packing, pieces, queries, repetition, simhash, substrings,
                          topk, toxicity, warc)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a a", "é\u00a0b ç\n", "word " * 3000, "x " * 70, "One two three.\nOne two three.\n",
             "<|endoftext|> a  b", "a ", " a", "\u2581 a\u2581 b", "don't  stop\t#*$"]


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts(spark):
    rng = np.random.default_rng(11)
    rows = list(enumerate(ODD_TEXTS))
    while len(rows) < 160:
        made = []
        while len(made) < rng.integers(1, 150):
            old = words(rows[int(rng.integers(len(rows)))][1])
            at = int(rng.integers(0, len(old) + 1))
            made += [w.decode() for w in old[at:at + int(rng.integers(0, 70))]] if rng.random() < 0.4 else [f"w{int(rng.integers(0, 40))}"]
        rows.append((len(rows), " ".join(made)))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns carry names that the operations compute themselves.
    return spark.createDataFrame([(k * 37 % 160, t, "x", 1) for k, t in texts], "doc_id long, text string, score string, n_words int")


@pytest.fixture(scope="module")
def by_id(texts):
    return {k * 37 % 160: t for k, t in texts}


def test_repeated_passages_match_a_window_dictionary(docs, by_id):
    for window in (5, 50):
        first = {}
        for key in sorted(by_id):
            for i in range(len(w := words(by_id[key])) - window + 1):
                first.setdefault(tuple(w[i:i + window]), key)
        got = {r.doc_id: r for r in substrings.without_repeats(docs, window=window).collect()}
        for key, text in by_id.items():
            w, gone = words(text), set()
            for i in range(len(w) - window + 1):
                if first[tuple(w[i:i + window])] < key:
                    gone.update(range(i, i + window))
            assert (got[key].n_words, got[key].n_removed) == (len(w), len(gone))
            assert got[key].text.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)


def test_untouched_texts_stay_as_they_came(docs, by_id):
    got = substrings.without_repeats(docs, tidy=False).where("n_removed = 0").collect()
    assert got and all(r.text == (by_id[r.doc_id] or "") for r in got)


def test_repetition_matches_a_search_of_all_positions(spark):
    some = [t for t in ODD_TEXTS if len(t or "") < 200] + ["p q r s " * 5 + "t", "a b c d e f g h i\na b c d e f g h i"]
    df = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
    for row in repetition.with_quality(df, carry=["doc_id"], min_repeat=3).collect():
        w = words(some[row.doc_id])
        longest = [max([0, *(next((k for k in range(len(w)) if max(i, j) + k == len(w) or w[i + k] != w[j + k]), 0)
                             for j in range(len(w)) if j != i)]) for i in range(len(w))]
        cover = lambda spans: len({i + k for i, n in enumerate(spans) for k in range(n)})
        assert row.n_words == len(w) and row.longest_repeat == max(longest, default=0)
        assert row.n_repeat_words == cover([8 * (n >= 8) for n in longest])
        assert row.n_covered_words == cover([n * (n >= 3) for n in longest])
        lines = [x for x in (some[row.doc_id] or "").split("\n") if words(x)]
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert not row.kept or not row.base_failed


def test_fingerprints_and_groups_match_all_pairs(docs, by_id):
    from xxhash import xxh64_intdigest
    prints = {}
    for key, text in by_id.items():
        w = words((text or "").lower()) if (text or "").isascii() else (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        votes = [sum(xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
        prints[key] = sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles))
    group = {k: k for k in prints}
    for _ in range(len(prints)):
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == group:
            break
        group = new
    for row in simhash.near_duplicates(docs).collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id] and row.component == group[row.doc_id]


def test_cut_trees_link_the_same_groups(spark):
    rng = np.random.default_rng(3)
    prints = list({int(a) ^ (1 << int(b)) for a in rng.integers(0, 1 << 62, 40) for b in rng.integers(0, 62, 9)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    found = [sorted(map(tuple, components.components(simhash.fingerprint_links(nodes, 4, rows)).collect())) for rows in (20_000, 4)]
    assert found[0] == found[1] and len(found[0]) >= len(prints) - 40


def test_nearest_vectors_match_a_full_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]
    rows += [(1000, None), (1020, [0.1, None]), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6), (1080, [1.0]), (1100, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in topk.top_scores(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q, v in rows[:300:20]:
        score = lambda u: sum(math.floor(64 * a) * math.floor(64 * b) for a, b in zip(u, v))
        assert got[q] == sorted(((i, score(u)) for i, u in rows[:300] if i != q), key=lambda x: (-x[1], x[0]))[:20]
    assert set(got) == set(range(0, 300, 20))  # vectors that match no other length find nothing


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(9)
    made = [(i, " ".join(f"w{x}" for x in rng.integers(0, 60, 30)) + (" You nasty, NASTY thing!" if i % 4 == 0 else "")) for i in range(600)]
    df = spark.createDataFrame(made + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(df, toxicity.fit(df, labels), carry=["doc_id"]).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert scored[600] == scored[601] < 0.5
    nothing = toxicity.fit(df, labels.limit(0))
    assert {r.toxicity for r in toxicity.with_toxicity(df, nothing).collect()} == {0.5}


def test_pieces_equal_those_of_the_library(docs, by_id):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    for row in pieces.with_decoded(pieces.with_piece_ids(docs, file, carry=["doc_id"]), file).collect():
        assert row.ids == model.encode(by_id[row.doc_id] or "") and row.decoded == model.decode(row.ids)


def test_texts_may_end_in_a_space(spark):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    for texts in (["a "], ["one two", "a "], [" "], ["b  "]):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        assert {r.doc_id: r.ids for r in pieces.with_piece_ids(df, file).collect()} == {i: model.encode(t) for i, t in enumerate(texts)}


def test_packed_pieces_hold_all_ids_without_gaps(docs, by_id):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.pack_documents(docs).orderBy("doc_id", "piece").collect()
    for key, text in by_id.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        for r in (r for r in rows if r.doc_id == key):
            assert r.start == at and bytes(r.ids) == np.array(ids[at:at + r.length], dtype="<u4").tobytes()
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_packed_documents_report_checksums_of_their_ids(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    ids = {(r.doc_id, r.piece): bytes(r.ids) for r in queries.pack_documents(spark.read.parquet(f"{base}/documents.parquet")).collect()}
    got = {(r.doc_id, r.piece): r.ids_crc32 for r in queries.packed_documents(spark, base).collect()}
    assert got == {k: zlib.crc32(v) for k, v in ids.items()}


def test_plans_fill_sequences_exactly_where_lengths_allow():
    plan = packing.plan_sequences({7: 5, 3: 5, 5: 2, 4: 1, 2: 3}, 10)
    used = Counter()
    for lengths, copies in plan:
        assert sum(lengths) <= 10
        used.update({x: n * copies for x, n in Counter(lengths).items()})
    assert used == {7: 5, 3: 5, 5: 2, 4: 1, 2: 3} and sum(c for _, c in plan) == 7


def test_language_model_matches_plain_counts(docs, by_id):
    model = language_model.fit(docs.where("doc_id % 5 <> 0"))
    tokens = {k: [w.lower() for w in words(t)] + ["end"] for k, t in by_id.items()}
    seen = [t for k, t in tokens.items() if k % 5]
    start = ["begin", "begin"]
    triples = Counter(x for t in seen for x in zip([*start, *t], ["begin", *t], t))
    pairs, after, single = Counter((b, c) for _, b, c in triples), Counter(), Counter(w for t in seen for w in t)
    follow = defaultdict(list)
    for (a, b, c), n in triples.items():
        follow[a, b].append(n)
    for (b, c), n in pairs.items():
        after[c] += 1
        follow[b].append(n)
    off, middle, low = (language_model.discounts([list(x.values()).count(k) for k in (1, 2, 3, 4)]) for x in (triples, pairs, after))
    spare = sum(low[min(n, 3)] for n in after.values()) / len(pairs) / (len(single) + 1)

    def blend(n, off, counts, lower):
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in counts) * lower) / sum(counts) if counts else lower

    def chance(a, b, c):
        alone = (after[c] - low[min(after[c], 3)]) / len(pairs) + spare
        return blend(triples[a, b, c], off, follow.get((a, b)), blend(pairs[b, c], middle, follow.get(b), alone))

    for context in (("begin", "begin"), ("w1", "w2"), ("never", "w3"), ("never", "seen")):
        assert sum(chance(*context, w) for w in [*single, "unknown"]) == pytest.approx(1)
    for r in language_model.with_log_probability(docs, model, carry=["doc_id"]).collect():
        t = tokens[r.doc_id]
        assert r.n_tokens == len(t) and r.n_known == sum(w in single for w in t)
        assert r.base_score == pytest.approx(sum(math.log10((single[w] + 1) / (single.total() + len(single) + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(*x)) for x in zip([*start, *t], ["begin", *t], t)))


def test_counts_of_any_size_are_found_again(scratch):
    rng = np.random.default_rng(5)
    key = np.unique(rng.integers(0, 1 << 64, 5000, dtype=np.uint64))
    count = np.where(rng.random(len(key)) < 0.7, 1, rng.integers(1, 400, len(key)))
    count[:3] = [255, 1 << 32, 1 << 40]
    for columns, usual in (([count, count % 3], [1, 1]), ([count, count * 1000], [])):
        name = language_model.write_counts(f"file://{scratch}", key, columns, usual)
        table = language_model.map_arrays(f"file://{scratch}", name)
        wanted = np.append(key[::-1], rng.integers(0, 1 << 64, 100, dtype=np.uint64))
        found = language_model.find_counts([table], wanted, wanted, 2)
        assert np.array_equal(found[:, :len(key)], np.stack(columns)[:, ::-1]) and not found[:, len(key):].any()


def test_language_model_of_no_texts_scores_all_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    scored = language_model.with_log_probability(some, language_model.fit(none)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in scored] == [(1, 0, 0.0), (3, 0, 0.0)]


def test_archives_read_back_with_revisits(spark, scratch):
    payloads = [None, "", "same", "same", "a\r\n\r\nWARC/1.1\r\n\r\nb", "é" * 50_000, "same"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    warc.write_archives(pages, scratch + "/archives")
    records = warc.read_archives(spark, scratch + "/archives")
    assert {r.id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {
        1: "", 4: payloads[4], 5: payloads[5], 6: "same"}
    from base64 import b32encode
    for r in warc.with_original_size(records).collect():
        whole = (payloads[r.id] or "").encode()
        assert r.payload_bytes == len(whole) and r.payload_digest == b32encode(hashlib.sha1(whole).digest()).decode()
        assert r.refers_to == {0: 1, 2: 6, 3: 6}.get(r.id)


def test_urls_follow_rules_then_reputation(spark):
    urls = ["http://A.example.com/en/1", "http://www.example.com/en/?q", "http://bad.example.org/x", "http://good.example.org/x",
            "http://x.net/es/", "http://x.net", "no url", None, "http://unseen.example.org/a://b"]
    seen = spark.createDataFrame([("bad.example.org", 1)] * 60 + [("good.example.org", 0)] * 60 + [("", 1), ("x.y", None)], "host string, bad int")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, queries.URL_RULES, hosts.reputation(seen), max_bad_rate=0.6).collect()}
    assert got == {0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   2: ("bad.example.org", "/x", None, "block"), 3: ("good.example.org", "/x", None, "allow"),
                   4: ("x.net", "/es/", "net/es/", "block"), 5: ("x.net", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("unseen.example.org", "/a://b", None, "allow")}


def test_hosts_without_outcomes_are_judged_by_their_domain_or_suffix(spark):
    rows = [(f"h{i}.bad.com", 1) for i in range(6)] * 10 + [(f"h{i}.good.com", 0) for i in range(6)] * 10
    rows += [(f"h{i}.n{i}.spam", 1) for i in range(9)] * 10 + [(f"h{i}.n{i}.fine", 0) for i in range(9)] * 10
    names = {"new.bad.com": "block", "bad.com": "block", "new.good.com": "allow", "h1.good.com": "allow", "h1.bad.com": "block",
             "other.com": "allow", "new.spam": "block", "new.fine": "allow", "new.else": "allow"}
    pages = spark.createDataFrame([(f"http://{n}/x",) for n in names], "url string")
    known = hosts.reputation(spark.createDataFrame(rows, "host string, bad int"))
    assert {r.host: r.verdict for r in hosts.judge_urls(pages, {"none.invalid/": "block"}, known).collect()} == names
    all_bad = hosts.reputation(spark.createDataFrame([(h, 1) for h, _ in rows], "host string, bad int"))
    assert {r.verdict for r in hosts.judge_urls(pages, {"none.invalid/": "block"}, all_bad).collect()} == {"block"}


def test_pipeline_takes_empty_tables_and_packs_what_is_kept(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    assert corpus_pipeline.run(spark, base).count() > 0
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    for query in (queries.nearest_vectors, queries.text_quality, queries.toxicity_scores, queries.piece_digests, queries.url_verdicts,
                  queries.archived_pages, queries.text_probabilities):
        assert query(spark, scratch).count() == 0


def test_without_usable_labels_no_document_counts_as_toxic(spark, scratch):
    df = spark.createDataFrame([(1, "some text"), (2, None), (3, "another text")], "doc_id long, text string")
    for i, rows in enumerate(([], [(1, None), (2, None)], [(77, 1), (78, 0)])):
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/{i}/labels.parquet")
        assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, df, f"{scratch}/{i}").collect()} == {1, 2, 3}


def test_pipeline_packs_documents_without_labels(spark, scratch):
    rng = np.random.default_rng(21)
    made = [(i, " ".join(f"word{x}" for x in rng.integers(0, 5000, 120))) for i in range(20)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(20)) and all(len(r.ids) == 4 * r.length for r in packed)


def test_one_of_repeated_rows_stays(spark):
    rng = np.random.default_rng(22)
    one, two, three = (" ".join(f"word{x}" for x in rng.integers(0, 5000, 120)) for _ in range(3))
    df = spark.createDataFrame([(5, one), (5, one), (5, two), (9, one), (7, three), (8, three + " " + one)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert sorted(map(tuple, kept.collect())) == sorted([(5, one), (5, two), (7, three), (8, three + " " + one)])
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame([(5, one), (5, one), (5, two)], "doc_id long, text string"), "")
    assert sorted(map(tuple, cut.collect())) == sorted([(5, one), (5, ""), (5, two)])


def test_documents_without_an_id_stay_unless_repeated(spark):
    rng = np.random.default_rng(23)
    one, two, three = (" ".join(f"word{x}" for x in rng.integers(0, 5000, 120)) for _ in range(3))
    df = spark.createDataFrame([(None, one), (None, two), (None, two), (3, three), (None, three)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    last = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in last} == {(None, one), (None, two), (3, three)} and len(last) == 3
    packed = corpus_pipeline.pack_sequences(spark, kept, "").collect()
    assert sorted(str(r.doc_id) for r in packed) == ["3", "None", "None"]
