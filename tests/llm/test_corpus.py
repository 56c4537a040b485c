"""Corpus operators against brute-force versions over small rows, odd ones included.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, graph, labelled, licenses, mixing, quality_model, quality_rules, simhash, substring, tokens, toxicity, warc
from tidemark.llm.words import read_table

DOCS = "doc_id long, text string, source string, size_note string, score double"


def rows(texts, sources=None):
    """Documents with columns that no operator asked for."""
    return [(i, t, (sources or {}).get(i, "a"), "x", 0.5) for i, t in enumerate(texts)]


def sample_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "A,b", "x%"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 120))) for _ in range(40)]
    shared = " ".join(rng.choice(words) for _ in range(55))
    texts += [f"{texts[0]} {shared}", f"{shared}\n{texts[1]}", texts[2], texts[2], f"{shared} {shared}"]
    texts += [None, "", " \t\n", "one", "ha " * 35, "ha " * 36 + "end", "a b " * 60, "\x1c\xa0 \x0b z", " ".join(words * 300)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(sample_texts()), DOCS).repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_repeated_passages(docs):
    split = [(t or "").encode().split() for t in sample_texts()]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = by_id(substring.remove_repeats(docs))
    assert len(got) == len(split)
    for i, words in enumerate(split):
        gone = set()
        for k in range(len(words) - 34):
            if seen[tuple(words[k : k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert got[i].kept_text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))


def test_benchmark_passages(spark, docs):
    texts = sample_texts()
    items = [(1, " ".join(texts[0].upper().split()[:30])), (2, "ONE"), (3, None), (3, ""), (None, texts[1])]
    found = by_id(decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert found[0].item_ids == ["1"] and found[0].hit_words >= 30
    assert found[48].item_ids == ["2"] and found[48].hit_words == 1
    assert 45 not in found and 46 not in found
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_benchmark_passages(docs, none).count() == len(texts)


def brute_fingerprint(text):
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    words = (text or "").encode().translate(lower).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = [brute_fingerprint(t) for t in sample_texts()]
    group = list(range(len(prints)))
    for i in group:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(simhash.near_duplicate_components(docs))
    assert [got[i].bits % (1 << 64) for i in range(len(prints))] == prints
    assert [got[i].component_id for i in range(len(prints))] == group
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert kept == set(group)


def test_drawers_grow_more_selective_with_the_table():
    assert [simhash.blocks_for(n, 4) for n in (0, 100_000, 10**7, 10**9)] == [6, 6, 7, 8]


@pytest.mark.parametrize("blocks", [None, 8])
def test_links_between_dense_groups(spark, blocks):
    rng = random.Random(5)
    prints = [rng.getrandbits(63) for _ in range(4)]
    for _ in range(400):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))))
    found = {r.bits: r.root for r in simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in prints], "bits long"), blocks=blocks).collect()}
    group = {p: p for p in prints}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {p: found.get(p, p) for p in prints} == group


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(70, 71), (71, 70), (72, 72)], "a long, b long")
    found = {r.node: r.root for r in graph.component_roots(edges).collect()}
    assert found == {i: 0 for i in range(1, 60)} | {71: 70}


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path()
    texts = ["a,b. c's 12. x…. <|endoftext|>, é́. ½, _a_. İx, ΑΣ. ªb. don't." if i == 3 else t for i, t in enumerate(sample_texts())]
    tokens.write_tokens(spark.createDataFrame(rows(texts), DOCS).repartition(3), str(tmp_path / "ids"), path)
    got = tokens.read_tokens(spark, str(tmp_path / "ids"))
    tokenizer, start, sums = Tokenizer.from_file(path), 0, by_id(tokens.with_checksums(got))
    for i, row in sorted(by_id(got.select("doc_id", "start", "n_tokens", "tokens")).items()):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (row.tokens, row.start, row.n_tokens) == (ids, start, len(ids))
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_letters_that_normalise_to_letter_and_mark():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path()
    words = ["TOKİ.", "TOKİ", "पढ\u095c", "\u095eल", "ब\u095cा,", "\ufb2aלום", "ש\ufb2a.", "Évian.", "e\u0301,", "x².", "ⅷ.", "東京.", "J\u030c.", "a\u2003B.", "\u00a0", "a<|endoftext|>.", "<|ENDOFTEXT|>", "...", "", "é.,."]
    encoder, tokenizer = tokens.WordEncoder(path), Tokenizer.from_file(path)
    for word, ids in zip(words, encoder.encode_words(pa.array(words)).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_a_word_of_several_runs_of_texts_is_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    path, asked = tokens.tokenizer_path(), []
    encoder, tokenizer = tokens.WordEncoder(path), Tokenizer.from_file(path)
    encode = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: asked.extend(words.to_pylist()) or encode(words))
    runs = [["one Été, one", None], [None, ""], ["Été, three"]]
    found = tokens.encode_texts(encoder, [tokens.split_texts(pa.array(texts, pa.string())) for texts in runs], 2)
    assert [run.to_pylist() for run in found] == [[tokenizer.encode(text or "").ids + [2] for text in texts] for texts in runs]
    assert sorted(filter(None, asked)) == ["one", "three", "Été,"]


def test_many_pieces_are_encoded_some_at_a_time(monkeypatch):
    encoder, asked = tokens.WordEncoder(tokens.tokenizer_path()), []
    words = pa.array([f"{i}-{i}" for i in range(25)])
    at_once = encoder.encode_words(words)

    class Watched:
        def encode_batch_fast(self, pieces, **settings):
            asked.append(len(pieces))
            return whole.encode_batch_fast(pieces, **settings)

    whole, encoder.pieces = encoder.pieces, Watched()
    monkeypatch.setattr(tokens, "PIECES_AT_ONCE", 10)
    assert encoder.encode_words(words).equals(at_once)
    assert max(asked) == 10 and sum(asked) >= 25


def test_the_tokenizer_of_a_task_starts_no_threads(spark, tmp_path):
    def threads(batches):
        for batch in batches:
            encoder = tokens.word_encoder(path)
            before = len(os.listdir("/proc/self/task"))
            encoder.encode_words(pa.array([f"{i}-{i}" for i in range(1000)]))
            yield pa.RecordBatch.from_arrays([pa.array([len(os.listdir("/proc/self/task")) - before])], names=["started"])

    path = tokens.tokenizer_path()
    assert [row.started for row in spark.range(1).repartition(1).mapInArrow(threads, "started long").collect()] == [0]


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    long = spark.range(6).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 400_000).alias("text"))
    long.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def rows_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    found = [row.n for row in read_table(spark, str(tmp_path), "documents").mapInArrow(rows_of, "n long").collect()]
    assert sum(found) == 6 and max(found) <= 3


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sources = {i: rng.choice(["a", "a", "a", "b", "c", "é", None]) for i in range(600)}
    texts = ["" if i == 7 else "w " * rng.randint(1, 30) for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows(texts, sources), DOCS)).collect()
    total = sum(r["size"] for r in mixed)
    by_source = {s: [r for r in mixed if r.source == s] for s in ("a", "b", "c", "é", None)}
    assert sum(found[0].target for found in by_source.values()) == pytest.approx(1.5 * total)
    open_levels = set()
    for weight, found in zip((5, 2, 1, 5, 2), by_source.values()):
        size, target = sum(r["size"] for r in found), found[0].target
        assert found[0].source_size == size and target <= 2 * size
        assert abs(sum(len(r.finish_times) * r["size"] for r in found) - target) <= 30
        if target < 2 * size - 1e-6:
            open_levels.add(round(target / weight, 3))
    assert len(open_levels) <= 1
    assert len(mixed) == 600 and all(len(r.finish_times) <= 2 for r in mixed)


def test_quality_rules(spark, docs):
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = by_id(quality_rules.judge_quality(docs, trusted))
    for i, text in enumerate(sample_texts()):
        words = [w.decode() for w in (text or "").encode().split()]
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) for j in range(5) if seen[tuple(words[k : k + 5])] > 1}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(words), len(repeated), sum(map(len, words))), i
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got[i].kept and got[i].base_failed)
    assert got[0].size_note == "x"


def test_clean_documents_outside_the_trusted_set_are_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    quality = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    langs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    found = [r for r in quality_rules.documents_by_rules(spark, folder).collect() if not r.base_failed]
    for lang in ("de", "en", "es", "fr"):
        clean = [r.kept for r in found if langs[r.doc_id] == lang and r.doc_id not in quality and r.n_symbols == 0]
        assert sum(clean) >= 0.98 * len(clean), lang
    poor = [r.kept for r in found if quality.get(r.doc_id) == 0]
    assert sum(poor) <= 0.1 * len(poor)


def license_pairs(text):
    words = [w for w in regex.split(licenses.NOT_WORDS, text.lower()) if w]
    return list(zip(words, words[1:]))


def test_licences(spark):
    """Texts made up around licence texts, against every window of every template of that licence."""
    full = {name: text for name, text in reversed(licenses.TEMPLATES)}
    prose = "the results of the survey are shown in the table and in the notes to it " * 20
    planted = {
        f"{prose}{full['MIT']} {prose}": {"MIT"},
        f"{prose}\n{full['BSD-3-Clause']}\n{full['GPL-3.0']}": {"BSD-3-Clause", "GPL-3.0"},
        full["BSD-2-Clause"].replace("code", "text"): {"BSD-2-Clause"},
        "Copyright 2021 Foo Bar and contributors. Released under  the MIT license. More follows": {"MIT"},
        "Licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0"},
        "This work is licensed under the GNU General Public License, version 2.\n" * 50: {"GPL-2.0"},
        prose: set(), "": set(), "license": set(),
    }
    docs = spark.createDataFrame([*rows([*planted, None]), *rows(list(planted)[:1])], DOCS)
    found = {(r.doc_id, r.license): r.dice for r in licenses.find_licenses(docs).collect()}
    assert set(found) == {(i, name) for i, names in enumerate(planted.values()) for name in names}
    for (i, name), dice in found.items():
        pairs, best = license_pairs(list(planted)[i]), 0
        for template in (license_pairs(text) for known, text in licenses.TEMPLATES if known == name):
            for start in range(len(pairs)):
                window = set(pairs[start : start + len(template)])
                best = max(best, 2 * len(window & set(template)) / (len(window) + len(set(template))))
        assert dice == pytest.approx(best)
    assert licenses.find_licenses(docs, []).count() == 0 and licenses.find_licenses(docs.limit(0)).count() == 0


def test_archives_and_index(spark, tmp_path):
    big = "<p>é" + "x" * 2000
    pages = [(1, "http://a.example.com/x?q=1", big), (5, "https://b.example.com/", big), (3, None, big), (4, "http://a.example.com/x?q=1", "short"), (6, "http://[bad", "short"), (7, "http://z.org", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives, index = f"file://{tmp_path}/archives", f"file://{tmp_path}/index"
    captures = warc.write_archives(df, archives)
    got = by_id(warc.read_archives(captures, archives))
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 3: 5, 4: None, 5: None, 6: None, 7: None}
    warc.write_index(captures, index, lines_per_block=2)
    assert sorted(warc.indexed_captures(spark, index).collect()) == sorted(captures.collect())
    lookup = warc.CaptureIndex(spark, index, archives)
    assert [c[0] for c in lookup.captures("http://a.example.com/x?q=1")] == [1, 4]
    assert lookup.read("https://b.example.com/")[0][1] == big.encode()
    assert lookup.captures("http://nowhere.org/") == []


def test_toxic_words_are_found_and_held_out_documents_judged(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    texts, toxic = [], []
    for i in range(500):
        text = [rng.choice(words) for _ in range(40)]
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            for _ in range(3):
                text.insert(rng.randrange(40), rng.choice(["vilest", "rotten"]))
        texts.append(" ".join(text))
    docs = spark.createDataFrame(rows([*texts, None, "", "bal " * 5000]), DOCS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    field = toxicity.learn_toxicity(docs, labels)
    found = {r.doc_id: r for r in docs.select("doc_id", labelled.held_out().alias("held"), toxicity.toxicity_of("text", field).alias("t")).collect()}
    assert any(found[i].held for i in range(500))
    assert all((found[i].t.score >= 0.3) == toxic[i] for i in range(500))
    assert found[500].t.score == found[501].t.score == 0 and found[502].t.score < 0.3
    span = found[0].t.spans[0]
    assert set(texts[0][span.start : span.end].split()) <= {"vilest", "rotten"}


def test_toxic_words_of_few_documents_are_learnt():
    # Made-up words; a second language has four toxic documents among many of the first.
    rng = random.Random(6)
    first, second = ([f"{a}{b}{c}" for a in start for b in "aeiou" for c in "lmnr"] for start in ("bdfgk", "pstvz"))
    texts, labels = [], []
    for i in range(300):
        words, bad = (second, "quxol") if i % 10 == 0 else (first, "vilest")
        toxic = i % 70 == 0 if i % 10 == 0 else i % 6 == 1
        text = rng.choices(words, k=40) + [bad] * 2 * toxic
        rng.shuffle(text)
        texts.append(" ".join(text).encode())
        labels.append(int(toxic))
    field = toxicity.train_field(texts, labels)
    unseen = [" ".join(rng.choices(second, k=40)).encode() for _ in range(20)]
    scores = [c.max() for c in field.marginals([*unseen, *[t + b" quxol" for t in unseen]])]
    assert max(scores[:20]) < toxicity.THRESHOLD <= min(scores[20:])


def test_field_marginals_equal_enumeration():
    moves, scores = np.array([[0.2, -0.4], [0.1, 0.7]]), np.array([0.3, -1.0, 0.8, 0.1])
    chains = toxicity.Chains(np.array([4, 0, 1]))
    flat = np.zeros(5)
    flat[chains.place] = [*scores, 0.5]
    ahead, back = chains.log_odds(flat, moves)
    weights = {}
    for states in np.ndindex(2, 2, 2, 2):
        weights[states] = np.exp(sum(s * x for s, x in zip(states, scores)) + sum(moves[a, b] for a, b in zip(states, states[1:])))
    want = [sum(w for s, w in weights.items() if s[i]) / sum(weights.values()) for i in range(4)]
    got = 1 / (1 + np.exp(-(ahead + back)[chains.place]))
    assert got == pytest.approx([*want, 1 / (1 + np.exp(-0.5))])


def test_factorisation_machine_scores_every_pair():
    rng = np.random.default_rng(1)
    x, w, v = rng.random((3, 5)), rng.random(5), rng.random((5, 2))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(5) for j in range(i)) for r in x]
    want = 1 / (1 + np.exp(-(0.3 + x @ w + pairs)))
    assert quality_model.FactorisationMachine(0.3, w, v).scores(x) == pytest.approx(want)


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = quality_model.documents_by_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    ids = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert substring.remove_repeats(none).count() == 0
    assert simhash.near_duplicate_components(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality_rules.judge_quality(none, ids).count() == 0
    assert toxicity.without_toxic(none, ids).count() == 0
    assert quality_model.score_quality(none, quality_model.learn_quality(none, ids)).count() == 0
