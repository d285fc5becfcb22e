"""Quality rules, decontamination, language-model scores, licences and preferences."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hitrank.llm import decontamination, language_model, licences, preferences, quality
from hitrank.llm.batches import packed_slices
from hitrank.llm.licence_texts import LICENCE_TEXTS
from tests.llm.conftest import DOCS, WORDS


def _prose(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


def test_quality_rules_reject_outliers_and_keep_prose(spark, docs, no_docs):
    rng = random.Random(7)
    rows = [(i, _prose(rng, rng.randrange(25, 300)), "en", "web") for i in range(400)]
    rows += [(1000 + i, _prose(rng, 80).replace(" ", "### "), "en", "web") for i in range(40)] + [(2000, "too short", "en", "web")]
    found = {row["doc_id"]: row for row in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i]["kept"] for i in range(400))
    assert not any(found[1000 + i]["kept"] or found[1000 + i]["base_failed"] for i in range(40))
    assert found[2000]["base_failed"] and not found[2000]["kept"]
    assert quality.judge(docs).count() == docs.count()
    assert quality.judge(no_docs).count() == 0


def test_a_small_source_is_judged_by_its_own_usual_text(spark):
    rng = random.Random(11)
    rows = [(i, _prose(rng, rng.randrange(25, 300)), "en", f"web {i % 4}") for i in range(400)]
    rows += [(1000 + i, _prose(rng, rng.randrange(50, 200)).replace(" ", " | "), "en", "tables") for i in range(60)]
    found = quality.judge(spark.createDataFrame(rows, DOCS)).where("not kept and not base_failed")
    assert not found.count()


def _runs(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))] if words else []


def test_decontamination_finds_changed_items(spark, docs, no_docs):
    rng = random.Random(8)
    items = [(i, _prose(rng, 60)) for i in range(12)] + [(99, "too short to tell"), (98, None)]
    rows = [(i, _prose(rng, 200), None, None) for i in range(20)]
    for i, (_, text) in enumerate(items[:12]):
        words = text.split()
        for at in range(i % 4):
            words[7 + 20 * at] = "changed"
        rows.append((100 + i, f"{_prose(rng, 30)}. {' '.join(words).upper()}! {_prose(rng, 40)}", None, None))
        words, cut = text.split(), rng.randrange(10, 50)
        swapped, inserted = words[cut:] + words[:cut], words[:cut] + ["more"] * (i % 6) + words[cut:]
        moved = words[:5] + words[cut : cut + 8] + words[5:cut] + words[cut + 8 :]
        for kind, changed in enumerate((swapped, inserted, moved, words[i:], words * 3)):
            before, after = (_prose(rng, rng.choice([0, 20])) for _ in range(2))
            rows.append((1000 * (kind + 1) + i, f"{before} {' '.join(changed)} {after}", None, None))
    rows += [(200, "Too short, to tell!", None, None), (201, "it is too short to tell", None, None), (202, "too short", None, None)]
    want = {}
    for doc_id, text, *_ in rows:
        runs = _runs(text)
        for item_id, item in items[:13]:
            own = Counter(_runs(item))
            for at in range(max(1, len(runs) - own.total() + 1)):
                window = Counter(runs[at : at + own.total()])
                if (shared := (window & own).total()) >= 0.8 * (window.total() + own.total() - shared):
                    want.setdefault(doc_id, set()).add(item_id)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {row["doc_id"]: set(row["item_ids"]) for row in found if row["contaminated"]} == want and len(want) >= 45
    assert want[200] == {99} and all(1000 + i in want for i in range(12))
    assert decontamination.contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.contaminated(no_docs, benchmark).count() == 0
    assert not decontamination.contaminated(docs, benchmark.limit(0)).where("contaminated").count()


def test_scores_tell_held_out_target_texts_apart(spark, docs, no_docs):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS[:30] if i % 2 else WORDS[30:], k=60)), None, None) for i in range(200)]
    texts, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id bigint")
    scores = {row["doc_id"]: row["difference"] for row in language_model.score(texts, target).collect()}
    assert max(scores[i] for i in range(101, 200, 2)) < min(scores[i] for i in range(100, 200, 2))
    joined = {row["doc_id"]: row["difference"] for row in language_model.score(docs, target, broadcast_rows=0).collect()}
    assert joined == pytest.approx({row["doc_id"]: row["difference"] for row in language_model.score(docs, target).collect()})
    assert language_model.score(no_docs, target).count() == 0


def test_scores_see_the_order_of_words(spark):
    # Both kinds of text have the same words, but pairs of them in opposite order.
    rng = random.Random(10)
    pairs = [rng.sample(WORDS, 2) for _ in range(20)]
    rows = [(i, " ".join(" ".join(pair[:: 1 if i % 2 else -1]) for pair in rng.choices(pairs, k=40)), None, None) for i in range(200)]
    texts, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id bigint")
    for rows_sent in (0, 1_000_000):
        scores = {row["doc_id"]: row["difference"] for row in language_model.score(texts, target, rows_sent).collect()}
        assert max(scores[i] for i in range(101, 200, 2)) + 0.3 < min(scores[i] for i in range(100, 200, 2))


@pytest.mark.parametrize("rows_sent", [0, 1_000_000])
def test_scores_equal_a_plain_count(spark, rows_sent):
    """Both losses, worked out word by word with the scored text left out of the model it belongs to."""
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 30))), None, None) for i in range(60)] + [(60, "never seen", None, None), (61, "", None, None)]
    texts, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id bigint")
    chosen = {row["doc_id"]: (row["in_target"], row["in_background"]) for row in language_model.choose(texts, target).collect()}
    assert sum(own for own, _ in chosen.values()) == 20 and 8 <= sum(own for _, own in chosen.values()) <= 32
    counts = [Counter(), Counter()]
    for i, text, *_ in rows:
        words = text.split()
        for model, own in zip(counts, chosen[i], strict=True):
            model.update([*words, *zip(words, words[1:])] if own else [])
    known = {gram for gram in counts[0] | counts[1] if counts[0][gram] + counts[1][gram] >= 2}
    vocabulary = [gram for gram in known if isinstance(gram, str)]
    found = {row["doc_id"]: row for row in language_model.score(texts, target, rows_sent).collect()}
    for i, text, *_ in rows:
        words = text.split()
        for name, model, own in zip(("target_loss", "background_loss"), counts, chosen[i], strict=True):
            left = Counter({gram: model[gram] for gram in known})
            if own:
                left.subtract(gram for gram in [*words, *zip(words, words[1:])] if gram in known)
            total, loss = sum(left[word] for word in vocabulary), 0.0
            for before, word in zip([None, *words], words):
                share = (left[word] + 0.5) / (total + 0.5 * (len(vocabulary) + 1))
                loss -= math.log((left[before, word] + 2 * share) / (left[before] + 2))
            assert found[i][name] == pytest.approx(loss / max(len(words), 1))


def test_a_large_model_moves_little_for_each_gram(spark, monkeypatch):
    """Slices ask for each different gram once, in fewer bytes than its hash has, and the scores stay the same."""
    monkeypatch.setattr(language_model, "SLICE_BYTES", 60_000)
    monkeypatch.setattr(language_model, "SLICES_PER_PART", 2)
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(300)), None, None) for i in range(200)]
    # Rows that repeat, and slices that are the same.
    rows += [(None, "w1 w2 w1", None, None), (None, None, None, None), *rows[:2]]
    texts, target = spark.createDataFrame(rows, DOCS).coalesce(1), spark.createDataFrame([(i,) for i in range(0, 200, 3)], "doc_id bigint")
    packed = packed_slices(language_model.choose(texts, target), 60_000).checkpoint()
    asked = language_model.ask_parts(packed, 3).collect()
    assert len(asked) == 3 * packed.count() > 9
    assert sum(len(row[name]) for row in asked for name in ("grams", "target", "background")) < 8 * sum(row["n"] for row in asked)
    for docs in (texts, texts.union(texts)):
        sent, by_parts = (sorted(map(str, language_model.score(docs, target, most).select("doc_id", "n_words", F.round("difference", 9)).collect())) for most in (1 << 30, 0))
        assert sent == by_parts and len(sent) == docs.count()


def test_scores_without_targets_are_equal(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint")
    assert {row["difference"] for row in language_model.score(docs, none).collect()} == {0.0}


def test_scores_favour_good_documents_not_seen_before(spark):
    """With half of the good documents as target, the other half still scores better than bad ones."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    known = {row["doc_id"]: row["quality"] == 1 and row["toxic"] == 0 for row in labels.collect()}
    target = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0")
    scores = {row["doc_id"]: row["difference"] for row in language_model.score(texts, target).collect()}
    good = [scores[i] for i, own in known.items() if own and i % 2]
    bad = [scores[i] for i, own in known.items() if not own]
    assert sum((a < b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad) > 0.7


def test_licences_match_whatever_their_typing(spark, docs, no_docs):
    known = spark.createDataFrame(list(LICENCE_TEXTS.items()), "licence_id string, text string")
    mit = LICENCE_TEXTS["MIT"]
    rows = [(1, "Copyright (c) 2020 Example\n\n" + mit.upper(), "", ""), (2, mit.replace(" ", "\n"), "", ""), (3, mit + " And more.", "", ""), (4, None, "", "")]
    one_line, bsd = " ".join(mit.split()), LICENCE_TEXTS["BSD-3-Clause"]
    heads = ["MIT License\n\nCopyright (c) 2020 Example\n\n", "The MIT License (MIT)\r\n© 2020-2024, Example. All rights reserved.\r\n", "MIT License Copyright 2020 Example and others "]
    rows += [(5 + i, head + one_line, "", "") for i, head in enumerate(heads)]
    rows += [(8, one_line.replace("COPYRIGHT HOLDERS", "COPYRIGHT OWNERS").replace("sublicense", "sub-license"), "", "")]
    rows += [(9, bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), "", ""), (10, bsd.replace("specific ", ""), "", ""), (11, "MIT License", "", "")]
    rows += [(12 + i, text, "", "") for i, text in enumerate(LICENCE_TEXTS.values())]
    found = {row["doc_id"]: row["licence_ids"] for row in licences.find_licences(spark.createDataFrame(rows, DOCS), known).collect()}
    same = {i: ["MIT"] for i in (1, 2, 5, 6, 7, 8)} | {9: ["BSD-3-Clause"]}
    assert found == same | {i: [] for i in (3, 4, 10, 11)} | {12 + i: [name] for i, name in enumerate(LICENCE_TEXTS)}
    assert licences.find_licences(docs, known).count() == docs.count()
    assert licences.find_licences(no_docs, known).count() == 0


def test_preferences_share_the_prompt_and_mark_answers(spark):
    # The conversations are made up for the test.
    rows = [(1, side, 0, "user", "Hi") for side in ("chosen", "rejected")]
    rows += [(1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "No."), (1, "chosen", 2, "user", None)]
    rows += [(2, "chosen", 0, "user", "Alone"), (None, "chosen", 0, "user", "Lost"), (3, "other", 0, "user", "Lost")]
    turns = spark.createDataFrame(rows, "pair_id bigint, side string, turn int, role string, text string")
    one, two = preferences.format_preferences(turns).orderBy("pair_id").collect()
    assert one["prompt"] == "<|user|>\nHi<|end|>\n"
    assert one["chosen"] == "<|assistant|>\nHello!<|end|>\n<|user|>\n<|end|>\n"
    assert [one["chosen"][a:b] for a, b in one["chosen_spans"]] == ["Hello!<|end|>\n"]
    assert [one["rejected"][a:b] for a, b in one["rejected_spans"]] == ["No.<|end|>\n"]
    assert (two["prompt"], two["chosen"], two["rejected"]) == ("", "<|user|>\nAlone<|end|>\n", "")
    assert preferences.format_preferences(turns.limit(0)).count() == 0
