"""Text operators against plain restatements of their rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctflow.llm import (decontaminate, jobs, licenses, ngram_lm, packing, pii, quality_classifier, quality_rules, simhash,
                          url_rules, warc)
from acctflow.llm.components import connected_components
from acctflow.llm.elias_fano import EliasFano

ODD = [None, "", " \n\t ", "one", "a\x0bb\x0cc", "É É É É É", "x" * 70_000, "1 2 " * 9_000]
SYLLABLES = ["ka", "lo", "mi", "ta", "re", "ndu", "sha", "vo", "pel", "qui"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    near = [t + " " + prose(rng, 1) for t in base[:20] for _ in range(3)]
    return base + base[:10] + near + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids repeat and are null at times; a column has the name of a result column."""
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[4], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)


def simhash_of(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(n: int, linked) -> list[int]:
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_near_duplicates_equal_pairwise_comparison(docs, texts):
    prints = [simhash_of(t) for t in texts]
    root = groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got.pop(None) == (f"{prints[4]:016x}", root[4])
    assert got == {k: (f"{prints[k]:016x}", root[k]) for k in range(len(texts))}
    kept = [r.doc_id for r in simhash.keep_one(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(root)) and kept.count(None) == 1


def test_crowded_blocks_are_split_without_losing_links(spark):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    values = [center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(300)]
    values += [rng.getrandbits(64) for _ in range(200)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(table, 4, tile=16)).collect()}
    bits = lambda a, b: ((values[a] ^ values[b]) & (2**64 - 1)).bit_count()
    assert [roots.get(v, v) for v in values] == [values[r] for r in groups(len(values), lambda a, b: bits(a, b) <= 4)]


def test_leaks_with_other_values_are_found_and_chance_is_not(spark):
    item = "A farmer named Alice sells 12 boxes of 12 apples for 5 dollars each and then buys 7 sheep, how much is left?"
    rng = random.Random(2)
    other = item.replace("12", "31").replace("Alice", "Bruno").replace(" 5 dollars", " 9 euros")
    texts = {1: f"{prose(rng, 50)} {item} {prose(rng, 9)}", 2: f"{prose(rng, 5)}. {other}", 3: item.lower(), 4: item.upper(),
             5: item.replace("12 boxes", "31 boxes"),  # a copy with one of two equal values edited
             11: item.replace("12", "5").replace("7", "5"),  # other values, which coincide
             12: "Rows 1 and 2 and 3 and 4 and 5 and 6 end",
             6: "A farmer sells apples and then buys sheep.", 7: prose(rng, 500), 8: None, 9: "", 10: item.replace("farmer", "friendly herder")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (3, item), (4, "too short"), (5, None), (6, prose(rng, 30)),
                                   (8, "Rows 7 and 7 and 7 and 7 and 7 and 7 end")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(k, 3) for k in (1, 2, 3, 4, 5, 10, 11)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()} == {6, 7, 8, 9, 12}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str | None) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m))


def test_personal_data_is_learnt_from_all_texts(spark):
    # Made-up order and phone numbers; the few texts with a phone number come last in the order of their hashes.
    orders = spark.range(12_000).select(F.concat(F.lit("order 12345678 of "), "id").alias("text")).where(F.xxhash64("text") < 0)
    calls = spark.range(600).select(F.concat(F.lit("call +49 30 1234567 or "), "id").alias("text")).where(F.xxhash64("text") >= 0)
    assert "phone" in pii.fit(orders.union(calls)).models


def test_personal_data_splits_at_any_length(spark):
    # Made-up addresses of 100 lengths; every second one lacks the dot that makes it valid.
    texts = spark.range(400).select(F.concat(F.lit("mail me@"), F.repeat(F.lit("x"), (F.col("id") % 100 + 3).cast("int")),
                                             F.when(F.col("id") % 2 == 0, ".org").otherwise(""), F.lit(" or "), "id").alias("text"))
    model, _ = pii.fit(texts).models["email"]
    assert model.getMaxBins() > 100


def test_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers here are invented for the test.
    rng = random.Random(3)
    parts = ["me@mail.example.org", "a.b@c.d_e@f.gh", "@x.y", "1.2.3.4.5.6.7.8", "300.1.1.1", "000255.0.0.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+49 (30) 1234-567", "+1.2.3.4", "é😀", "12345", "x@y", "-", " ", "\n", ",", "+", "word", "5555555555554444"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)] + [*ODD, "7" * 20_000, "a@b.cd " * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("personal", F.lit(1))
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    for row in pii.find_personal_data(docs).select("doc_id", "_personal").collect():
        assert [tuple(s) for s in row["_personal"].sure] == strict_spans(texts[row.doc_id]), texts[row.doc_id]
        assert set(row["_personal"].sure) <= set(row["_personal"].spans)
        at, left = 0, ""
        for start, kind, end in row["_personal"].spans:
            if start >= at:
                left += texts[row.doc_id][at:start] + f"[{pii.KINDS[kind]}]"
            at = max(at, end)
        assert clean[row.doc_id] == (left + texts[row.doc_id][at:] if at else texts[row.doc_id])
    assert clean[400] is None and clean[403] == "one" and clean[len(texts) - 1] == "[email] " * 600


def test_elias_fano_reads_and_searches():
    rng = np.random.default_rng(1)
    for size, top in ((0, 5), (1, 1), (1, 10**9), (1000, 3), (5000, 10**6), (20_000, 10**12)):
        values = np.sort(rng.integers(0, top, size))
        packed = EliasFano.build(values)
        wanted = np.append(rng.integers(0, top + 1, 500), [0, top + 5])
        assert (packed[np.arange(size)] == values).all()
        assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_word_pairs_are_taken_in_parts_that_keep_a_context_whole(monkeypatch):
    monkeypatch.setattr(ngram_lm, "PART", 100)
    before = np.append(np.random.default_rng(1).integers(0, 50, 3000), [7] * 500).astype(np.uint64)
    order = np.argsort(before)
    parts = list(ngram_lm._parts(before, order))
    assert (np.concatenate(parts) == order).all() and len(parts) > 10
    contexts = [set(before[p].tolist()) for p in parts]
    assert sum(map(len, contexts)) == len(set.union(*contexts)) == 50


@pytest.mark.parametrize("listed", [1 << 19, 40])
def test_language_model_equals_plain_counts(docs, texts, listed, monkeypatch):
    monkeypatch.setattr(ngram_lm, "SHARD", 500)
    train = F.col("doc_id") % 3 != 0
    got = ngram_lm.score_texts(docs, train, listed=listed).where("doc_id is not null").collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    rows = [tokens(t) for k, t in enumerate(texts) if k % 3]
    count, pairs = {}, {}
    for row in rows:
        for a, b in zip(["", *row], row):
            count[b] = count.get(b, 0) + 1
            pairs.setdefault(a, {})[b] = pairs.get(a, {}).get(b, 0) + 1
    n, v = sum(count.values()), len(count)
    for r in got:
        row = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(w in count for w in row), n)
        assert r.base_score == pytest.approx(sum(np.log10((count.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in row))
        chance = [(max(pairs.get(a, {}).get(b, 0) - 0.75, 0) + 0.75 * len(pairs[a]) * (count.get(b, 0) + 0.5) / (n + 0.5 * (v + 1))) / count[a]
                  if a in count else (count.get(b, 0) + 0.5) / (n + 0.5 * (v + 1)) for a, b in zip(["", *row], row)]
        assert r.score == pytest.approx(np.log10(chance).sum(), abs=len(row) * 0.5 / ngram_lm.STEPS + 1e-6)


def test_archive_gives_back_every_record(spark, work_dir):
    bodies = ["<p>a</p>", "<p>a</p>", "", None, "<p>é</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\nX: 1" if k else None, b) for k, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{work_dir}/a")
    rows = {r.id: r for r in warc.read_archive(spark, f"{work_dir}/a").withColumn("record", warc.record_bytes()).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        0: ("revisit", 5), 1: ("revisit", 5), 5: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None)}
    assert spark.read.parquet(f"{work_dir}/a/payloads").count() == 3
    for k, body in enumerate(bodies):
        data = (body or "").encode()
        assert bytes(rows[k].payload) == data and rows[k].url == (f"http://h/{k}%0D%0AX: 1" if k else None)
        head, _, rest = bytes(rows[k].record).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[size:] == b"\r\n\r\n" and rest[:size].endswith(data if rows[k].record_type == "response" else b"")
    import base64, hashlib
    assert rows[4].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    warc.write_archive(pages, f"{work_dir}/b", min_revisit=1)
    assert warc.read_archive(spark, f"{work_dir}/b").where("record_type = 'response'").count() == 4


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    count: dict = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    again = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_measures_and_votes(spark, texts):
    rng = random.Random(4)
    repeated = [prose(rng, 30) + "\n" + "a b c d e f g h\n" * 3 + prose(rng, 40), "p q r\n" * 20]
    for text in [*texts, *repeated]:
        assert quality_rules.measure(text)[:5] == plain_measures(text)
    good = [prose(rng, 60) for _ in range(80)]
    bad = [" | ".join(prose(rng, 1) for _ in range(60)) for _ in range(6)] + [prose(rng, 50).upper().replace(" ", "!! ") for _ in range(6)]
    rows = [(k, t, 0) for k, t in enumerate([*good, *bad, "few words", None])]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, quality int")).collect()
    assert [r.doc_id for r in judged if r["_quality"].kept] == list(range(80))
    assert [r.doc_id for r in judged if r["_quality"].base_failed] == [92, 93]


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(6)
    rows = [(k, prose(rng, 40) if k % 2 else prose(rng, 40).replace(" ", "## "), k % 2) for k in range(200)]
    docs = spark.createDataFrame(rows + [(200, None, None), (201, "", 1)], "doc_id long, text string, quality int")
    scored = quality_classifier.score(docs, quality_classifier.train(docs, docs.where("doc_id < 150 or quality is null"))).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == bool(r.quality) for r in scored if 150 <= r.doc_id < 200)


def test_classifier_reads_texts_without_blanks_to_their_end(spark):
    rng = random.Random(8)
    line = lambda letters: "".join(rng.choices(letters, k=300))
    # Made-up lines that begin alike and differ only after some forty characters.
    rows = [(k, "天地玄黄" * 10 + line("日月盈昃辰宿" if k % 2 else "寒来暑往秋收"), k % 2) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.score(docs, quality_classifier.train(docs, docs.where("doc_id < 80"))).where("doc_id >= 80").collect()
    assert all((r.score > 0.5) == bool(r.quality) for r in scored)


def test_packing_is_an_exact_round_trip(docs, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, vocabulary, length=512, group=20).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    sequences: dict = {}
    whole: dict = {}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, {})[r.start] = r.ids
    for k, text in enumerate(texts):
        assert sum((whole[k][s] for s in sorted(whole[k])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_token_ids_travel_in_few_bytes(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for end_id, width in ((2, 2), (70_000, 4)):
        cut = packing.pieces(docs.where("doc_id < 20"), vocabulary, 1 << 20, end_id, True).collect()
        assert cut and {len(x.ids) / x.length for x in cut} == {width}
        packed = packing.pack(docs.where("doc_id < 20"), vocabulary, 1 << 20, end_id).collect()
        assert all(x.ids[-1] == end_id and zlib.crc32(np.array(x.ids, "<u4").tobytes()) == x.ids_crc32 for x in packed)


def test_packed_documents_are_digests_of_packed_ids(spark, docs, work_dir, monkeypatch):
    docs.where("doc_id < 20").write.parquet(f"{work_dir}/packed/documents.parquet")
    pack, made = packing.pack, []
    monkeypatch.setattr(packing, "pack", lambda *a, **k: made.append(pack(*a, **k).withColumn("ids", F.reverse("ids")).cache()) or made[0])
    got = {(r.doc_id, r.start, r.length, r.ids_crc32) for r in jobs.packed_documents(spark, f"{work_dir}/packed").collect()}
    assert got == {(r.doc_id, r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in made[0].collect()}


def test_word_by_word_ids_equal_those_of_whole_texts():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, tokenizer = packing.WordIds(vocabulary), Tokenizer.from_file(vocabulary)
    for text in ["It's 12,5% of Müller's ÀÉß—naïve… don't!!", "ΣΑΣ İx e\u0301 \u0301a a\u00a0b a\x1cb <|endoftext|> x<|endoftext|>y", "«Où?» 你好 😀😀 a_b|c #!?"]:
        got = b"".join(words[w] for w in text.encode().split())
        assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rare_words_are_not_remembered(monkeypatch):
    monkeypatch.setattr(packing, "_CACHE", 50)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, tokenizer = packing.WordIds(vocabulary), Tokenizer.from_file(vocabulary)
    rare = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    for text in [" ".join(rare), "The end, THE END. " * 3 + " ".join(rare).title() + " the end,", "H\u0331 T\u0308a Éa, <|EndOfText|> <|endoftext|>"]:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(words) + len(words.before) <= 100
        if text.startswith("bal"):
            assert len(words) < 5


def test_licence_statements():
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the\n"
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit\n"
           "persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice "
           "and this permission notice shall be included in all copies or\nsubstantial portions of the Software.")
    text = f"No stop here\nReleased under the MIT License.\nMore. Licensed under CC BY-NC 4.0.\n{mit} We love licences."
    assert [x[0] for x in licenses.licences(text)] == ["MIT", "CC-BY-NC-4.0", "MIT"]
    first = licenses.licences(text)[0]
    assert text[first[1]:first[2]] == "Released under the MIT License"
    assert licenses.licences("This program is licensed under the GNU General Public License, version 3.")[0][0] == "GPL-3.0"
    assert licenses.licences("SPDX-License-Identifier: Apache-2.0")[0][0] == "Apache-2.0"
    assert [x[0] for x in licenses.licences(mit.replace("\n", " "))] == ["MIT"]
    apache = ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with "
              "the License.\n# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required")
    assert [(x[0], len(x[3])) for x in licenses.licences(apache)] == [("Apache-2.0", 3)]
    gpl = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation{1} either version {2} of the License, or\n(at your option) any later version.")
    for marks, name in (((";", ";", 2), "GPL-2.0"), ((":", ",", 3), "GPL-3.0")):
        header = gpl.format(*marks)
        full = f"GNU GENERAL PUBLIC LICENSE\n  Version {marks[2]}, {'June 1991' if marks[2] == 2 else '29 June 2007'}\n\nTerms.\n\nEND OF TERMS AND CONDITIONS\n\n{header}"
        for text in (header, header.replace("\n", " "), full):
            assert [x[0] for x in licenses.licences(text)] == [name]
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."
    assert [x[0] for x in licenses.licences(mpl)] == ["MPL-2.0"]
    assert licenses.licences("A licence to kill.") == licenses.licences(None) == licenses.licences("") == []


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {"http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://b.net/x": ("b.net", "/x", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "http://xnet/": ("xnet", "/", None, "allow"), "no url": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "x://a.org?u=http://b.net/": ("a.org", "", None, "allow"), "http://bets.org/win/9": ("bets.org", "/win/9", None, "block")}
    rows = [(k, u, "x") for k, u in enumerate(urls)] + [(100 + k, f"http://{'bets' if k % 2 else 'news'}.org/{'win' if k % 4 else 'all'}/{k}", "x") for k in range(200)]
    labels = spark.createDataFrame([(100 + k, bool(k % 2)) for k in range(200)], "id long, unwanted boolean")
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules, labels)
    got = {r.url: tuple(r.judged[c] for c in ("host", "path", "rule", "verdict")) for r in judged.where("page_id < 100").collect()}
    assert got == urls
    assert url_rules.judge_urls(judged.select("page_id", "url"), rules, labels.limit(0)).count() == len(rows)


def test_empty_tables_give_empty_results(spark, docs, work_dir):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [simhash.near_duplicates(none), simhash.keep_one(none), decontaminate.find_leaks(none, bench), decontaminate.drop_leaks(none, bench),
               pii.redact(none), ngram_lm.score_texts(none, F.lit(True)), quality_rules.keep_good(none), packing.pack(none), licenses.find_licences(none),
               quality_classifier.score(none, quality_classifier.train(none, none.withColumn("quality", F.lit(1)))),
               url_rules.judge_urls(none.withColumn("url", F.col("text")), {}, bench.selectExpr("item_id", "true"), id_col="doc_id")]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontaminate.drop_leaks(docs, bench).count() == docs.count()
    warc.write_archive(none, f"{work_dir}/w", "doc_id", "text", "text")
    assert warc.read_archive(spark, f"{work_dir}/w").count() == 0
