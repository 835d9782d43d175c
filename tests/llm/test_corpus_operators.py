"""Corpus operators against plain computations on small tables invented for the tests.

Every table has null, empty and repeated texts, a null id and columns that the operators ignore.
"""

from __future__ import annotations

import hashlib
import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import decontamination, hamming_search, licenses, line_dedup, mixing, near_duplicates, token_counts, token_files, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, text_hash string, component string"
ODD = [(None, "one line"), (901, None), (902, ""), (903, " \t\n "), (904, "word"), (904, "word")]


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", None if i is None else f"s{i % 4}", "x", None) for i, t in [*rows, *ODD]], schema)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words)]


def test_repeated_lines_go_and_keep_bitmaps_tell_which(spark):
    rows = [(i, f"Footer \n{i} own\n\nFOOTER\n" + "\n".join(f"{i}-{k}" for k in range(70)) + "\n footer") for i in range(12)]
    docs = table(spark, rows)
    bitmaps = line_dedup.keep_bitmaps(docs, min_documents=10, keep_first=False)
    result = {r.doc_id: r for r in line_dedup.drop_lines(docs, bitmaps).collect()}
    for i, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if line.strip().lower() != "footer"]
        assert (result[i].text, result[i].n_lines, result[i].n_dropped) == ("\n".join(kept), len(lines), 3)
    assert (result[901].text, result[901].n_lines, result[902].n_dropped) == ("", 1, 0)
    first = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_documents=2)).collect()
    assert sum(r.text.lower().count("footer") for r in first) == 1
    empty = docs.limit(0)
    assert line_dedup.drop_lines(empty, line_dedup.keep_bitmaps(empty)).count() == 0


def test_reparameterised_benchmark_texts_are_found(spark):
    question = "A train leaves Boston with 12 cars and covers 340 km in 4 hours, then 12 more cars join before it reaches Boston"
    again = question.replace("Boston", "Madrid").replace("12", "15").replace("340", "200")
    mixed_up = question.replace("12 cars and", "15 cars and").replace("reaches Boston", "reaches Madrid")
    rows = [(1, f"Once more: {question}."), (2, f"We ask this. {again}. Thanks"), (3, " ".join(prose(1, 60))), (4, mixed_up), (5, question[:40])]
    benchmark = spark.createDataFrame([(7, question, 1), (8, None, 1), (9, "", 2)], "item_id int, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 7): True, (2, 7): False, (4, 7): False}
    assert decontamination.without_leaks(table(spark, rows), benchmark).count() == len(rows) + len(ODD) - 3


def test_one_odd_value_does_not_hide_a_benchmark_text(spark):
    # An invented question; in the second copy two numbers become one, in the third one mention is edited.
    question = "Anna has 3 apples and 5 pears and gives them all to her brother"
    story = " ".join([*prose(5, 30), "and 40", *prose(6, 30), "and 40", *prose(7, 30)])
    benchmark = spark.createDataFrame([(1, question), (2, story)], "item_id int, text string")
    rows = [(1, question), (2, question.replace("3", "4").replace("5", "4")), (3, story.replace("40", "41", 1))]
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False, (3, 2): False}


def test_long_passages_of_a_benchmark_text_are_found(spark):
    item = prose(21, 200)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    rows = [(1, " ".join([*prose(22, 40), *item[20:170], *prose(23, 40)])), (2, " ".join([*prose(24, 40), *item[20:32], *prose(25, 40)]))]
    assert [r.doc_id for r in decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()] == [1]


def test_benchmark_texts_full_of_numbers_are_found(spark):
    # Invented questions.
    benchmark = spark.createDataFrame([(1, "What is 12 + 7 * 3?"), (2, "Add 5, 6, 7, 8, 9 and 10")], "item_id int, text string")
    rows = [(1, "We ask: What is 12 + 7 * 3? Nobody knows"), (2, "Please Add 5, 6, 7, 8, 9 and 10 now"), (3, "What is 15 + 8 * 4?"), (4, "Sizes are 1, 2 and 3, or 4, 5, 6, 7 and 8"), (5, "What is 15 to 8?")]
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 1): True, (2, 2): True, (3, 1): False}


@pytest.mark.parametrize("hub_rounds, block", [(near_duplicates.HUB_ROUNDS, near_duplicates.BLOCK), (0, 2)])
def test_near_duplicate_groups_equal_a_pairwise_comparison(spark, monkeypatch, hub_rounds, block):
    monkeypatch.setattr(near_duplicates, "HUB_ROUNDS", hub_rounds)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows, draw = [], random.Random(5)
    for group in range(12):
        base = prose(100 + group, 60)
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            rows.append((group * 10 + copy, " ".join(words)))
    similarity = near_duplicates.Similarity(words=3, percent=85)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and similarity.reached(len(sets[a] & sets[b]), len(sets[a]), len(sets[b])):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    result = near_duplicates.near_duplicate_groups(table(spark, rows), similarity).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in result}
    assert {i: got[i] for i in sets} == {i: (len(sets[i]), root[i]) for i in sets}
    assert got[901] == (0, 901) and got[902] == (0, 902) and got[904] == (1, 904)
    assert len(result) == len(rows) + len(ODD)


def test_mix_reaches_targets_within_limits(spark):
    rows = [(i, " ".join(prose(i, 20 + i % 50))) for i in range(400)]
    docs = mixing.numbered(table(spark, rows))
    plan = mixing.plan_copies(docs).collect()
    assert len(plan) == len(rows) + len(ODD) and all(0 <= r.copies <= 3 for r in plan)
    taken, target = Counter(), {}
    for r in plan:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert all(abs(taken[s] - target[s]) <= max(3, 0.01 * target[s]) for s in target)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_copies(docs).collect()))


def test_shards_hold_what_the_tokenizer_gives(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t) for i, t in enumerate(["It's. I'll,\tgo  on ", "x\n\n y z", "<|endoftext|> end!", " lead", " ".join(prose(3, 500))])]
    docs = table(spark, rows)
    token_files.write_shards(docs, f"{scratch}/shards", path)
    shards = spark.read.parquet(f"{scratch}/shards")
    result = [tuple(r) for r in token_files.read_documents(shards).collect()]
    tokenizer, start, expected = tokenizers.Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted([*rows, *ODD], key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(result, key=lambda r: r[1]) == expected
    assert token_files.occurrences(shards, 0).count() == len(expected) + 1  # one text has an exclamation mark, id 0


def test_pieces_of_odd_texts_get_the_ids_of_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test: letters, marks, numbers and all kinds of white space in random order.
    parts = ["a", "B", "\u00e9", "\u00df", " ", "  ", "\n", "\t", "\r", "\x85", "\xa0", "\u2003", "\u3000", "'s", "'ll", "'", ".", ",", "12", "\u00b2", "\u2026", "\u4e2d", "\x00", "\x1c", "<|endoftext|>", "<|end"]
    draw = random.Random(9)
    texts = ["", *("".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)), ""]
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in token_files.TextEncoder(path).encode(texts)] == [one.ids for one in expected]


def test_words_are_not_encoded_again_for_each_mark_after_them():
    pytest.importorskip("tokenizers")

    class Watched:
        """A tokenizer that keeps the texts it has to split."""

        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, []

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.texts += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder._tokenizer = watched = Watched(encoder._tokenizer)
    assert len(list(encoder.encode([f"{word}{mark} {word}" for word in prose(6, 300) for mark in "!?;:"]))) == 1200
    assert sum(map(len, watched.texts)) < 100


def test_wavelet_matrix_answers_like_the_array():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype("<u2")
    matrix = token_files.WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 101)] == ids[::101].tolist()
    for value in (0, 7, 299, 5000):
        assert matrix.count(value, 1234) == (ids[:1234] == value).sum()
        assert (matrix.locate(value) == np.flatnonzero(ids == value)).all()


def test_token_counts_stitch_documents_across_blocks(spark):
    ids = np.random.default_rng(2).choice([9, 1, 2, 3, 4], 5000, p=[0.004, 0.249, 0.249, 0.249, 0.249]).astype("<u2")
    blocks = [("f", k, ids[k * 37 : (k + 1) * 37].tobytes()) for k in range(-(-len(ids) // 37))] + [("g", 0, None), ("h", 3, np.array([9, 9], "<u2").tobytes())]
    counts = token_counts.count_tokens(spark.createDataFrame(blocks, "file string, block bigint, ids binary"), separator=9).collect()
    lengths, run = [], 0
    for one in ids.tolist():
        if one == 9:
            lengths.append(run)
        run = 0 if one == 9 else run + 1
    lengths += [run] if run else []
    assert [r.n_tokens for r in sorted(counts, key=lambda r: r.document) if r.file == "f"] == lengths
    assert [r.n_tokens for r in counts if r.file == "h"] == [0, 0] and not [r for r in counts if r.file == "g"]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    codes = draw.integers(-(2**63), 2**63 - 1, 40)[draw.integers(0, 40, 600)] ^ (1 << draw.integers(0, 62, 600))
    codes[:200] = codes[0]
    rows = [(i, int(code)) for i, code in enumerate(codes)]
    items = spark.createDataFrame([*rows, (None, 5), (900, None), rows[7]], "id bigint, code bigint")
    result = hamming_search.nearest_codes(items, items.where("id % 50 = 0"), k=10).collect()
    for query in range(0, 600, 50):
        apart = np.bitwise_count((codes ^ codes[query]).view(np.uint64))
        expected = np.lexsort((np.arange(600), apart))[:10].tolist()
        assert [r.id for r in sorted(result, key=lambda r: r.rank) if r.query_id == query] == expected


def test_search_gathers_no_table_on_the_driver(spark, capsys):
    items = spark.range(300).selectExpr("id", "id * 7919 as code")
    result = hamming_search.nearest_codes(items, items.where("id % 50 = 0"), k=3)
    result.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and result.count() == 18


def test_licences_are_found_in_other_layouts(spark):
    mit = licenses.KNOWN_LICENSES[0][1]
    rows = [(1, "Copyright 2020 A. Person\n" + mit.upper().replace("\n", "  \n")), (2, "Text\nReleased under the MIT licence\nmore"), (3, "MIT License is nice")]
    result = {r.doc_id: (r.licenses, r.license_only) for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert result[1] == (["MIT"], True) and result[2] == (["MIT"], False)
    assert result[3] == ([], False) and result[901] == ([], False)


def test_licences_are_found_inside_other_text(spark):
    known = dict(reversed(licenses.KNOWN_LICENSES))
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    apache = """ * Copyright 2021 A. Person
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""
    bsd = known["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor").replace("1. ", "* ").replace("retain the above ", "retain the above\n")
    texts = {1: ("MIT", known["MIT"]), 2: ("Apache-2.0", apache), 3: ("BSD-3-Clause", bsd), 4: ("BSD-2-Clause", known["BSD-2-Clause"])}
    for place, name in enumerate(sorted(os.listdir(folder)), 5):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts[place] = (name.removesuffix(".txt"), file.read())
    rows = [(i, f"A readme of ours.\n\n{text}\n\nint main() {{}}") for i, (_, text) in texts.items()]
    rows.append((100, known["MIT"].split("\n\n")[0] + "\n\nother\n\n" + known["MIT"].split("\n\n")[2]))
    result = {r.doc_id: (r.licenses, r.license_only) for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert {i: result[i] for i in texts} == {i: ([name], False) for i, (name, _) in texts.items()}
    assert result[100] == ([], False)


def test_toxicity_generalises_to_new_documents(spark):
    # The insults are invented words.
    draw, insults = random.Random(9), ["grobnik", "fluzzard", "snarvel"]
    vocabulary = prose(77, 300)
    rows = []
    for i in range(600):
        words = [draw.choice(vocabulary) for _ in range(60)]
        if i % 5 == 0:
            words[draw.randrange(60)], words[draw.randrange(60)] = draw.choice(insults), draw.choice(insults)
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(400)] + [(None, 1, "x"), (1, None, "x")], "doc_id bigint, toxic int, text string")
    docs = table(spark, rows)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    wrong = [i for i in range(400, 600) if (scores[i] >= toxicity.TOXIC_SCORE) != (i % 5 == 0)]
    assert not wrong and scores[901] < 0.7 and scores[902] < 0.7
    untrained = toxicity.train(docs, labels.limit(0))
    assert max(r.score for r in toxicity.score(docs, untrained).collect()) < 0.7


def test_frequent_lines_equal_a_plain_count(spark, small_dir):
    texts = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for line in lines] for i, lines in texts.items()}
    documents = Counter(key for own in keys.values() for key in set(own) if key)
    expected = {}
    for i, lines in texts.items():
        kept = [line for line, key in zip(lines, keys[i]) if documents[key] < 10]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    result = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.frequent_lines_removed(spark, small_dir).collect()}
    assert result == expected and any(dropped for _, dropped, _ in expected.values())
