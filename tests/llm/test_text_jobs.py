import math
import os
import random
import textwrap
from collections import Counter

import pytest

from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.license_texts import HEADERS, license_templates
from ledgerlens.llm.line_dedup import drop_recurring_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.quality_rules import apply_quality_rules
from ledgerlens.llm.token_counts import count_tokens
from tests.llm.samples import frame, passages, prose

ODD = ["a  b\n\n c ", " lead", "▁x ▁▁ y", "<s> and </s><unk>", "é漢字 🙂\t\r\n", "x" * 3000, "\n", " "]


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = passages() + ODD
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    for most in (0, 50):
        got = {r[0]: tuple(r[1:]) for r in count_tokens(frame(spark, texts), model, 100, most).collect()}
        want = [(len((t or "").encode()), len(sp.encode(t or ""))) for t in texts]
        assert got == {i: (b, n, n > 100) for i, (b, n) in enumerate(want)}


def test_quality_counts_equal_brute_force(spark):
    texts = passages() + [t * 9 for t in ODD] + ["same line here\n" * 40 + "#*$%&|<>"]
    for row in apply_quality_rules(frame(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        hit = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                   len(lines) - len(set(lines)), len(hit), failed)
        assert not (row["kept"] and failed)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(3000)]
    docs = frame(spark, [prose(rng, rng.randrange(1, 40)) if i % 50 else None for i in range(3000)], sources=sources)
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6 and max(r["copies"] for r in own) <= 2
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(target, rel=0.1)
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, rows))
    assert mix_sources(docs.limit(0)).count() == 0


def test_recurring_lines_go_but_for_the_first_document(spark):
    rng = random.Random(2)
    texts = [f"{prose(rng, 12)}\nPage {i} of the great archive, printed 2024-{i}\n{prose(rng, 9)}" for i in range(30)]
    copies = [prose(rng, 20) + "\n" + prose(rng, 20)] * 15
    rows = drop_recurring_lines(frame(spark, texts + copies + [None, ""])).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in rows] == [0] + [1] * 29 + [0] * 17
    assert rows[5]["text"] == "\n".join(texts[5].split("\n")[::2]) and rows[0]["text"] == texts[0]
    assert rows[-2]["text"] is None and rows[-1]["text"] == ""


def test_blocks_of_recurring_lines_go_whole(spark):
    rng = random.Random(7)
    block = "\n".join(["All rights to this archive are kept", "Home", "", "Read our notes on cookies", "Write to the keepers of it"])
    texts = [f"{prose(rng, 12)}\n{block}\n{prose(rng, 9)}" for _ in range(30)]
    rows = drop_recurring_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in rows] == [0] + [3] * 29


def test_common_values_of_fields_make_no_templates(spark):
    rng = random.Random(8)
    names, towns = [[f"{kind}{chr(97 + i)}" for i in range(20)] for kind in ("name", "town")]
    lines = [f"This page was written by {names[i % 20]} in {towns[i // 20]} for the archive" for i in range(400)]
    rows = drop_recurring_lines(frame(spark, [f"{prose(rng, 12)}\n{x}\n{prose(rng, 9)}" for x in lines])).collect()
    assert sum(r["dropped_lines"] for r in rows) == 399


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [prose(rng, rng.randrange(15, 50), 5000) for _ in range(8)] + [None, "", "two words"]
    texts = [prose(rng, 200, 5000) for _ in range(40)]
    for i in range(8):
        words = items[i].upper().split()
        for at in range(3, len(words), 7):
            words[at] = "changed"
        texts[i] = f"{texts[i]} {' '.join(words)} {texts[i + 1]}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(frame(spark, texts + [None, ""]), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(8)]
    assert find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_edited_items_are_found_in_any_number_of_documents(spark):
    rng = random.Random(6)
    items = [prose(rng, 20, 5000), prose(rng, 25, 5000)]
    copies = []
    for item in items:
        words = item.split()
        copies.append(" ".join("changed" if at % 7 == 3 else w for at, w in enumerate(words)))
        # Added words part all runs of three.
        copies.append(" ".join(w + " added" * (at % 2) for at, w in enumerate(words)))
    texts = [f"{prose(rng, 30, 5000)} {copies[i % 4]} {prose(rng, 30, 5000)}" for i in range(240)] + [items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(spark, texts), benchmark).collect()}
    assert found == {(i, i % 4 // 2) for i in range(240)} | {(240, 0)}


def test_licences_are_named_and_inherited(spark):
    # Made-up files of one repository.
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/b.py", "x = 1"), ("r/v/COPYING", "some words\n"
             "This work is licensed under the GNU General Public License, version 3."), ("r/v/w/c.py", None),
             ("r/v/d.py", "# Licensed under the Apache License, Version 2.0.\ny = 2"), ("q/e.py", ""), (None, "z")]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r["path"]: (r["license"], r["basis"], r["license_dir"]) for r in rows}
    assert got == {"r/LICENSE": ("MIT", "own", None), "r/a/b.py": ("MIT", "inherited", "r"),
                   "r/v/COPYING": ("GPL-3.0", "own", None), "r/v/w/c.py": ("GPL-3.0", "inherited", "r/v"),
                   "r/v/d.py": ("Apache-2.0", "own", None), "q/e.py": (None, None, None), None: (None, None, None)}


def test_licence_texts_headers_and_identifiers_are_recognised(spark):
    # Made-up files around real licence texts.
    texts = {name: max(own, key=len) for name, own in license_templates().items()}
    full = {name: text for name, text in texts.items() if len(text) > 700 and name != "AGPL-3.0"}
    files = {f"full/{name}/LICENSE": (name, "Copyright 2019 A. Nobody\n\n" + text) for name, text in full.items()}
    affero = full["GPL-3.0"].replace("29 June", "19 November")
    affero = affero.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    files["full/AGPL-3.0/COPYING"] = ("AGPL-3.0", affero)
    for name, own in HEADERS.items():
        lines = ["Copyright 2019 A. Nobody", "", *textwrap.wrap(own[-1], 70)]
        files[f"hash/{name}.py"] = (name, "import os\n" + "".join(f"# {x}\n" for x in lines) + "x = 1\n" * 30)
        files[f"star/{name}.c"] = (name, "/*\n" + "\n".join(lines) + "\n*/\nint x;\n" + "int y;\n" * 30)
    for name in texts:
        files[f"spdx/{name}.py"] = (name, f"# SPDX-License-Identifier: {name}\nx = 1")
    files |= {"a/t.txt": ("MPL-2.0", "Mozilla Public License Version 2.0"), "a/m.c": ("MIT", f"/*\n{full['MIT'][12:]}*/\nint x;"),
              "a/old.c": ("GPL-2.0", "/* it under the terms of the GNU General Public License as published by\n"
                          " * the Free Software Foundation; either version 2 of the License, or\n * any later version. */"),
              "a/none.py": (None, "# Copyright 2019 A. Nobody. All rights reserved.\nprint('no permission')"),
              "a/other.py": (None, "# SPDX-License-Identifier: Madeup-1.7\nx = 1")}
    rows = scan_licenses(spark.createDataFrame([(k, v[1]) for k, v in files.items()], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in rows} == {k: v[0] for k, v in files.items()}
