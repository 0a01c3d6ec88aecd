import itertools
import random
import re

from ledgerlens.llm import filter_audit
from ledgerlens.llm.filter_audit import TextTrie, audit_filters, prefix_edges, range_of, text_filters
from tests.llm.samples import frame, prose


def failures(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {name for name, fails in found.items() if fails}


def texts() -> list:
    rng = random.Random(8)
    made = [prose(rng, rng.randrange(1, 250), rng.choice([30, 5000])) for _ in range(60)]
    made += [t.upper() for t in made[:9]] + [t + " #1" for t in made[5:20]] + ["x" * 300 + str(i) for i in range(8)]
    return made + made[:25] + [made[0]] * 40 + [None, "", " \n", "É　Z", "word " * 300_000]


def test_text_filters_equal_their_definition():
    for text in [t or "" for t in texts()]:
        assert {n for i, n in enumerate("ABCD") if text_filters(text.encode()) >> i & 1} == failures(text)


def test_every_order_equals_removing_documents_one_filter_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 4096)
    made = texts()
    langs = [random.Random(i).choice(["en", "de", None, ""]) for i in range(len(made))]
    docs = frame(spark, made, langs).repartition(6)
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, len(made), 3)]
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    first = {}
    for i, text in enumerate(made):
        first.setdefault(text or "", i)
    fails = [failures(t or "") | ({"E"} if first[t or ""] < i else set()) for i, t in enumerate(made)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, total = {}, {}
    for part in {lang or "" for lang in langs}:
        ids = {i for i, lang in enumerate(langs) if (lang or "") == part}
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                total[part, name] = total.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in fails[i] for i in ids) - len(gone),
                    sum(fails[i] == {name} for i in ids), len(gone & good), len(gone & toxic))
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want
    assert all(r["shapley"] == total[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


def test_rows_without_or_with_one_id_do_not_repeat_each_other(spark):
    docs = frame(spark, ["same"] * 5, ids=[None, None, 4, 4, 9])
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")
    last = [r for r in audit_filters(docs, labels).collect() if r["filter_order"] == "EABCD"]
    assert {(r["step"], r["removed"], r["good_lost"]) for r in last} == {(1, 1, 0), (2, 4, 2), (3, 0, 0), (4, 0, 0), (5, 0, 0)}


def test_no_documents_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(frame(spark, []), labels).count() == 0


def test_trie_keeps_the_smallest_id_of_every_text():
    rng = random.Random(1)
    rows = [("".join(rng.choice("ab") for _ in range(rng.randrange(7))).encode(), i) for i in range(900)]
    rng.shuffle(rows)
    trie, repeats = TextTrie(), []
    for text, i in rows:
        repeats += trie.add(text, i, ("", 0))
    first = {text: min(i for t, i in rows if t == text) for text, _ in rows}
    assert {text: i for text, i, _, _ in trie.firsts()} == first
    assert {i for i, _, _ in repeats} == {i for _, i in rows} - set(first.values())


def test_ranges_spread_texts_with_one_long_beginning():
    made = [b"h" * 300 + str(i).encode() for i in range(1000)]
    edges = prefix_edges([(t[:filter_audit.PREFIX_BYTES], i) for i, t in enumerate(made)], 8)
    held = [range_of(t, edges, 1) for t in made]
    assert max(held.count(r) for r in range(8)) < 250
