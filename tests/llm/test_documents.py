"""Operators on documents, compared with plain versions on small texts that are made up for the tests."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tripcraft.llm import decontaminate, licenses, merkle, mixing, quality, simhash, token_counts, words

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def sentence(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "one", "b"), (5, sentence(60, 1), "b"), (5, sentence(60, 1), "b"), (6, "word " * 300_000, "a")]


def test_word_blocks_keep_words_whole():
    text = sentence(500, 3) + "\tEnd\x0bÉté"
    for size in (1, 7, 1000):
        assert [w for b in words.word_blocks(text, words.BLANK_SEPARATED, size) for w in b] == text.replace("End", "end").encode().split()
        whole = list(itertools.chain(*words.shingle_blocks(text, words.BLANK_SEPARATED, 3, size)))
        assert len(whole) == 500 and whole[-1] == b" ".join(text.replace("End", "end").encode().split()[-3:])
    assert list(words.shingle_blocks("a b", words.BLANK_SEPARATED, 3, 1)) == [[b"a b"]]


def test_covering_masks_miss_no_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for places in itertools.combinations(range(64), 3):
        difference = sum(1 << i for i in places)
        assert any(not mask & difference for mask in masks)


def test_near_duplicate_components_equal_brute_force(documents):
    base = sentence(300, 9)
    rows = ODD + [(100 + i, " ".join(w if j != i * 7 else "changed" for j, w in enumerate(base.split())), "s") for i in range(30)]
    rows += [(200 + i, sentence(40, i), "s") for i in range(60)]
    found = simhash.near_duplicate_components(documents(rows)).collect()

    def plain(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        runs = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = Counter(xxhash.xxh64_intdigest(r, 42) for r in runs)
        return sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(runs))

    prints = sorted({plain(text) for _, text, _ in rows})
    group = {p: {p} for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    of = lambda p: min((i for i, text, _ in rows if i is not None and plain(text) in group[p]), default=None)
    expected = Counter((i, f"{plain(text):016x}", of(plain(text))) for i, text, _ in rows)
    assert Counter(map(tuple, found)) == expected


def test_large_buckets_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = spark.createDataFrame([(sum(1 << i for i in range(n)),) for n in range(40)], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(prints, 3).collect()}
    reached, before = {0}, set()
    while reached != before:
        before = set(reached)
        reached |= {x for link in links if reached & set(link) for x in link}
    assert len(reached) == 40


def test_one_document_of_each_group_stays(documents):
    rows = [(1, "a b c d e", "s"), (1, "a b c d e", "s"), (2, "A b c d e", "s"), (3, sentence(50, 4), "s")]
    kept = simhash.without_near_duplicates(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert simhash.without_near_duplicates(documents([])).count() == 0


def test_every_group_keeps_a_row_whatever_its_ids_are(documents):
    alone, paired, same_id = sentence(50, 5), sentence(50, 6), sentence(50, 7)
    rows = [(None, alone, "s"), (None, alone, "s"), (None, sentence(50, 8), "s"), (None, paired, "s"), (9, paired, "s"), (9, same_id, "s"), (0, None, "s"), (None, "", "s")]
    kept = simhash.without_near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, alone), (None, sentence(50, 8)), (9, paired), (9, same_id), (0, None)])


def test_repeated_documents_are_learned_from_once(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    rows = [(i, sentence(20, i), "s") for i in range(40)]
    once, often = (quality.fit_quality_model(documents(r), labels) for r in (rows, rows + rows[:10] * 20))
    assert (once.weights == often.weights).all() and once.bias == often.bias


def test_quality_is_learned_and_held_out_rows_are_judged(spark, documents):
    good = [(i, sentence(40, i), "s") for i in range(400)]
    bad = [(1000 + i, " ".join(w + "!!" for w in sentence(40, i).upper().split()), "s") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + bad] + [(None, 1), (1, None)], "doc_id long, quality int")
    result = quality.classify_quality(documents(good + bad + ODD), labels).collect()
    assert len(result) == len(good + bad + ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in result)
    judged = [r for r in result if r.held_out and r.doc_id is not None and (r.doc_id >= 100)]
    assert len(judged) > 50 and np.mean([r.predicted == (r.doc_id < 1000) for r in judged]) > 0.95
    nothing = labels.where("false")
    assert quality.good_documents(documents(good[:3]), nothing).count() == 3
    assert quality.classify_quality(documents([]), labels).count() == 0


def test_token_counts_equal_the_tokenizer(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    tokenizer = Tokenizer.from_file(file)
    marks = ["a", "b ", " ", "  ", "\n", "\t", "'s", "1", "é", "<|endoftext|>", "<|endof", "\xa0", "漢字", "🙂", "'", "\r\n", "!!", "the "]
    rows = ODD + [(100 + i, "".join(RANDOM.choices(marks, k=RANDOM.randint(0, 12))), "s") for i in range(1000)]
    cache = str(tmp_path / "cache")
    expected = Counter()
    for i, text, _ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[i, len((text or "").encode()), n, n > 1024] += 1
    for _ in range(2):
        assert Counter(map(tuple, token_counts.token_counts(documents(rows), file, cache).collect())) == expected
        assert spark.read.parquet(cache).count() == len({text or "" for _, text, _ in rows})


def test_leaks_are_found_whole_reordered_and_not_by_chance(spark, documents):
    items = spark.createDataFrame([(i, sentence(30, 1000 + i)) for i in range(20)] + [(3, sentence(30, 1003)), (90, None), (91, "too short")], "item_id long, text string")
    w = sentence(30, 1007).split()
    rows = ODD + [(10, f"{sentence(50, 1)} {sentence(30, 1003).upper()}. {sentence(50, 2)}", "s"),
                  (11, " ".join(w[15:]) + " between " + " ".join(w[:15]), "s"), (12, " ".join(w[:15]), "s"), (13, sentence(900, 77), "s")]
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontaminate.find_leaks(documents(rows), items).collect()}
    assert found == {(10, 3): (1.0, 1), (11, 7): (1.0, 2)}
    assert decontaminate.without_leaks(documents(rows), items).count() == len(rows) - 2
    assert decontaminate.find_leaks(documents(rows), items.where("false")).count() == 0


def test_short_items_are_reported_but_remove_nothing_unless_asked(spark, documents):
    items = spark.createDataFrame([(1, "the"), (2, sentence(20, 3)), (2, sentence(20, 3)), (3, None)], "item_id long, text string")
    docs = documents(ODD + [(10, "the cat", "s"), (11, f"so {sentence(20, 3)} end", "s"), (None, "the end", "s")])
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} >= {(10, 1), (11, 2), (None, 1)}
    kept = decontaminate.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1 and kept.where("doc_id = 11").count() == 0
    assert decontaminate.without_leaks(docs, items, least_item_words=1).where("doc_id = 10 or doc_id is null and text = 'the end'").count() == 0
    assert decontaminate.without_leaks(docs, items.where("false")).count() == docs.count()


def test_short_items_and_scripts_without_blanks_are_found(spark, documents):
    chinese = "".join(random.Random(1).choices([chr(c) for c in range(0x4E00, 0x5600)], k=60))
    thai = "".join(random.Random(2).choices([chr(c) for c in range(0xE01, 0xE2F)], k=40))
    items = spark.createDataFrame([(1, chinese[20:40]), (2, thai[10:30]), (3, "Capital of Peru?"), (4, chinese[50:53]), (5, "..."), (6, "Lima")], "item_id long, text string")
    rows = ODD + [(10, chinese[:30] + "\u3002" + chinese[30:45], "s"), (11, thai, "s"), (12, "the \u201ccapital of Peru\u201d is", "s"), (13, "capital of old Peru", "s"),
                  (14, chinese[45:], "s"), (15, chinese[:30], "s"), (16, "Limassol", "s"), (17, "lima", "s")]
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.find_leaks(documents(rows), items).collect()}
    assert found == {(10, 1, 1.0), (11, 2, 1.0), (12, 3, 1.0), (14, 4, 1.0), (17, 6, 1.0)}


def test_an_item_across_two_blocks_is_one_passage():
    item = sentence(16, 1003)
    index = decontaminate.SeedIndex([(3, item)])
    for n in range(1, 16):
        before = words.BLOCK_BYTES - len(" ".join(item.split()[:n]))
        text = ("x " * before)[: before - 1] + " " + item + " end"
        assert [len(b) for b in words.word_blocks(text, words.ALPHANUMERIC)][1:] == [17 - n]
        assert [(x["item_id"], x["coverage"], x["tiles"]) for x in index.leaks(text, 0.8)] == [(3, 1.0, 1)]


def test_tiles_equal_plain_greedy_tiling():
    for seed in range(60):
        r = random.Random(seed)
        a, b = ([r.randint(1, 3) for _ in range(r.randint(5, 30))] for _ in range(2))
        free_a, free_b, longest = set(range(len(a))), set(range(len(b))), []
        while True:
            best = max((next((n for n in range(30) if not (i + n in free_a and j + n in free_b and a[i + n] == b[j + n])), 0), -i, -j)
                       for i in range(len(a)) for j in range(len(b)))
            if best[0] < 4:
                break
            longest.append(best[0])
            free_a -= set(range(-best[1], -best[1] + best[0]))
            free_b -= set(range(-best[2], -best[2] + best[0]))
        tiles = decontaminate.greedy_tiles(np.array(a, np.uint64), np.array(b, np.uint64), 4)
        assert tiles == sorted(tiles, reverse=True) and (tiles[:1] == longest[:1])


def test_license_phrases_and_notices(documents):
    notice = licenses.NOTICES[3][2]
    rows = ODD + [(10, "Under the MIT License. The (mit) LICENSE; Apache-License", "s"), (11, f"{sentence(30, 1)} {notice} {sentence(30, 2)}", "s"), (12, "general public", "s")]
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(documents(rows)).collect()}
    assert found[10] == (9, 3, 2, 7, "apache,mit", "apache,mit", 1.0)
    assert found[11][1:6] == (0, None, None, "", "bsd") and found[11][6] == 1.0
    assert found[12] == (2, 0, None, None, "", "", 0.0) and found[1][0] == found[2][0] == 0 and found[6][0] == 300_000
    assert licenses.scan_licenses(documents([])).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("License: CC BY-NC 4.0", "cc-by-nc"), ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"), ("licensed under CC BY-SA", "cc-by-sa"), ("CC BY 4.0", "cc-by"),
    ("Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa"), ("send a cc by mail", ""), ("CC0 1.0 Universal", "cc0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
     "copyright notice and this permission notice appear in all copies.", "isc"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0", "apache"), ("SPDX-License-Identifier: LGPL-2.1-only", "lgpl"),
    ("This package is MIT licensed.", "mit"), ("Eclipse Public License 2.0", "epl"), ("This is free and unencumbered software released into the public domain.", "unlicense"),
])
def test_common_licences_are_known_by_name_and_official_wording(text, labels):
    found = licenses.LicenseScanner({}, 0).scan(f"some words {text} and more")
    assert found["labels"] == labels and found["base_labels"] == ""


def test_mixture_meets_its_targets(documents):
    rows = ODD[:6] + [(100 + i, sentence(5 + i % 40, i), "abcd"[i % 13 % 4]) for i in range(500)]
    found = mixing.mixture(documents(rows)).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left = {}, sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in target) for s in sizes if s not in target}
        over = [s for s in share if share[s] > 3 * sizes[s]]
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(target.values())
    target |= share
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[round(r.target, 6), r.source_size] += r.taken
    for source, words_wanted in target.items():
        assert abs(taken[round(words_wanted, 6), sizes[source]] - words_wanted) <= 1
    moments = [r.moments[0] for r in found if r.moments]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    order = mixing.in_training_order(documents(rows))
    assert order.count() == sum(len(r.moments) for r in found)
    assert mixing.mixture(documents([])).count() == 0


def test_trees_tell_equality_and_place_of_edits(spark):
    lines = [sentence(20, i) for i in range(50)]
    edited = [*lines[:33], "an edit", *lines[34:]]
    pairs = spark.createDataFrame([("\n".join(lines), "\n".join(edited)), (None, ""), ("a\n", "a"), ("same", "same")], "x string, y string")
    trees = merkle.with_tree(merkle.with_tree(pairs, "x", "a"), "y", "b")
    found = trees.select(merkle.changed_paragraphs("a", "b").alias("at"), merkle.likeness(merkle.fingerprint("a"), merkle.fingerprint("b")).alias("near")).collect()
    assert [r.at for r in found] == [[34], [], [2], []]
    assert 0.9 < found[0].near < 1 and found[1].near == found[3].near == 1 and found[2].near < 1


def test_an_insertion_leaves_most_of_a_fingerprint(spark):
    text = sentence(400, 8)
    pairs = spark.createDataFrame([(text, "new " + text), (text, sentence(400, 9)), (text, text + "\r")], "x string, y string")
    trees = merkle.with_tree(merkle.with_tree(pairs, "x", "a"), "y", "b")
    near = [r[0] for r in trees.select(merkle.likeness(merkle.fingerprint("a"), merkle.fingerprint("b"))).collect()]
    assert 0.9 < near[0] < 1 and near[1] < 0.1 and 0.9 < near[2] < 1


def test_an_insertion_leaves_most_of_a_fingerprint_in_any_script(spark):
    cyrillic, chinese = ({c: chr(first + 7 * i) for i, c in enumerate("abcdefgh")} for first in (0x430, 0x4E00))
    texts = [sentence(400, 8).upper(), sentence(400, 8).translate(str.maketrans(cyrillic)),
             "".join(random.Random(8).choices([chr(c) for c in range(0x4E00, 0x5600)], k=800)), sentence(400, 8).replace(" ", "").translate(str.maketrans(chinese))]
    pairs = spark.createDataFrame([(t, t[50:53] + " " + t) for t in texts], "x string, y string")
    trees = merkle.with_tree(merkle.with_tree(pairs, "x", "a"), "y", "b")
    near = [r[0] for r in trees.select(merkle.likeness(merkle.fingerprint("a"), merkle.fingerprint("b"))).collect()]
    assert all(0.9 < n < 1 for n in near), near


@pytest.mark.parametrize("share, tilt", [(0.0, 0.5), (0.3, 0.0), (0.7, -0.5), (1.0, 0.5)])
def test_due_moment_inverts_the_demand(spark, share, tilt):
    from pyspark.sql import functions as F

    t = spark.range(1).select(mixing.due_moment(F.lit(share), F.lit(tilt)).alias("t")).first().t
    assert (1 - tilt) * t + tilt * t * t == pytest.approx(share)
