"""Operators on documents against plain Python, on rows made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from covisit.llm import tokens
from covisit.llm.groups import may_contain
from covisit.llm.language import fit_language_model, predict_language
from covisit.llm.mixing import mix_documents, mixing_plan, sized_documents
from covisit.llm.packing import pack_documents
from covisit.llm.privacy import KINDS, find_personal_data, redact_documents
from covisit.llm.repeated_text import remove_repeated_text, suffix_order
from covisit.llm.shingle_join import group_similar_documents
from covisit.llm.tables import in_small_batches
from covisit.llm.token_counts import SegmentTree, changed_leaves, count_edited, leaves, token_index
from covisit.llm.tokens import tokenizer_path, word_tokenizer

# The column "size" has the name of one that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def made_texts():
    """Random words; copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(30)
    texts = [text(rng.choice((3, 20, 80, 300))) for _ in range(60)]
    texts += [t.upper() for t in texts[:5]] + texts[:5]
    for t in texts[20:40]:
        parts = t.split()
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    texts += [f"{text(40)} {passage} {text(5)}" for _ in range(15)]
    return texts + [None, "", " \n\t", "one", "one", "two words", "é" * 70, "é" * 70, "x" * 5000, "Ünï cödé 漢字 \x01 it's, 12.5!"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else "xx", [None, "a", "b", "ü"][i % 4], "s") for i, t in enumerate(made_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(documents, rows, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = group_similar_documents(documents, shingle_words=size, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_few_rows_pass_beside_the_wanted_ones(spark):
    numbers = spark.range(-5000, 15000)
    keys = numbers.where("id % 7 = 0").withColumnRenamed("id", "key")
    passed = {r.id for r in numbers.where(may_contain(keys, "key", "id")).collect()}
    wanted = {n for n in range(-5000, 15000) if n % 7 == 0}
    assert wanted <= passed and len(passed - wanted) < 20000 / 12
    assert numbers.where(may_contain(keys.limit(0), "key", "id")).count() == 0


@pytest.mark.parametrize("most_runs", [20_000, 2])
def test_repeated_strings_go(documents, rows, most_runs):
    seen, want = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest(), kept)
    got = {r.id: (r.n_bytes, r.n_removed, r.kept_sha256, bytes(r.kept))
           for r in remove_repeated_text(documents, most_runs=most_runs).collect()}
    assert got == want


def test_suffixes_are_sorted_by_their_first_bytes():
    data = b"ab\0\0ab\0\xffab\0\0b\0\0\0"
    starts = np.arange(len(data) - 2)
    order, equal = suffix_order(np.frombuffer(data, np.uint8), starts, 3)
    strings = [data[i:i + 3] for i in order.tolist()]
    assert order.tolist() == sorted(starts.tolist(), key=lambda i: data[i:i + 3])
    assert equal.tolist() == [False, *(a == b for a, b in zip(strings[:-1], strings[1:]))]


def test_packing_holds_each_id_once(documents, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_documents(documents, tokenizer_path(), length=64, open_sequences=4).collect():
        pieces[r.doc_id][r.start] = r.token_ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_edited_counts_equal_new_ones(spark, documents, rows):
    rng = random.Random(1)
    edits = [(i, a := rng.randint(0, len(t or "") + 2), a + rng.randint(0, 600), rng.choice(["", None, "ab", " new, text "]))
             for i, t, *_ in rows for _ in range(3)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    made = spark.createDataFrame(edits, "id long, start int, end int, text string")
    got = count_edited(documents, token_index(documents, tokenizer_path()), made, tokenizer_path()).collect()
    count = {r.id: (r.tokens_before, r.tokens_after) for r in got}
    for i, text, *_ in rows:
        text, out, done = text or "", "", 0
        for _, start, end, new in sorted((e for e in edits if e[0] == i), key=lambda e: (e[1], e[2], e[3] or "")):
            start = min(max(start, done), len(text))
            out += text[done:start] + (new or "")
            done = max(start, min(end, len(text)))
        after = out + text[done:]
        assert count[i] == tuple(len(tokenizer.encode(t, add_special_tokens=False).ids) for t in (text, after))


def test_edits_that_meet_between_leaves_both_count():
    text = " ".join(f"word{i}" for i in range(400))
    pieces = leaves(text)
    edge = len(pieces[0])
    edits = [{"start": edge - 8, "end": edge, "text": " early"}, {"start": edge, "end": edge + 3, "text": " later words"},
             {"start": edge + 20, "end": edge + 21, "text": "!"}]
    changed = changed_leaves(text, SegmentTree.of(list(map(len, pieces))), edits)
    assert "".join(changed.get(i, piece) for i, piece in enumerate(pieces)) == (
        text[:edge - 8] + " early later words" + text[edge + 3:edge + 20] + "!" + text[edge + 21:])


def test_mix_meets_its_targets(documents, rows):
    sized = sized_documents(documents).persist()
    plan = {r.of_source: r for r in mixing_plan(sized).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size for r in plan.values())
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    taken = {r.source: r.n for r in sized_documents(mixed).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    largest = max(len((r[1] or "").split()) for r in rows)
    assert all(abs(taken[s] - r.target) <= largest / 2 + 1 for s, r in plan.items())


def test_personal_data_and_terms(spark):
    # Invented addresses and numbers.
    texts = ["Write to a.b@x.example.org, or c@d@e.example now", "at 10.0.0.255 not 1.2.3.256", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "é +1 (555) 010-9999.", None, "", "0" * 3000, "a" * 30_000]
    texts += [f"number {w} zebulon keeps boss@corp.example near {w}" for w in ("one", "two", "three", "four")]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans] for r in find_personal_data(made).collect()}
    assert found[0] == ["email:9:26", "email:33:44"]
    assert found[1] == ["ip:3:13"] and found[2] == ["card:0:19"] and found[3] == ["phone:2:19"]
    assert [found[i] for i in (4, 5, 6, 7)] == [[]] * 4
    assert any(span.startswith("term:") for span in found[8])
    clean = {r.doc_id: r.text for r in redact_documents(made).collect()}
    assert clean[0] == "Write to <email>, or c@<email> now" and clean[4] is None and "zebulon" not in clean[8]


def test_disclosing_terms_go_wherever_they_stand(spark):
    # Invented names and addresses.
    far = "plain words without meaning " * 5
    texts = [f"ZEBULON's page. {far} {w} zebulon has boss@corp.example {w}" for w in ("one", "two", "three", "four")]
    texts += ["Ask Zebulon, not zebulons. é Zebulon"] + [f"other text {i}" for i in range(200)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_documents(made).collect()}
    assert clean[4] == "Ask <term>, not zebulons. é <term>" and clean[5] == "other text 0"
    assert all(clean[i].startswith("<term>'s page.") and "zebulon" not in clean[i] for i in range(4))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    stems = {"north": ["ska", "jor", "vik", "und"], "south": ["ello", "ami", "ora", "ezzi"]}
    made = [(i, " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(12)), lang)
            for i in range(200) for lang in stems]
    table = spark.createDataFrame(made + [(1000, None, "north"), (1001, "12 !", None), (1002, "½ Ⅷ ①", None)], "doc_id long, text string, lang string")
    got = predict_language(table, fit_language_model(table.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == r.lang for r in got if 100 <= r.doc_id < 1000)
    assert [r.lang_pred for r in got if r.doc_id >= 1000] == ["und"] * 3
    none = fit_language_model(table.where("lang = 'no such'"))
    assert {r.lang_pred for r in predict_language(table, none).collect()} == {"und"}


def test_word_ids_of_dotted_capitals():
    """Small letters of İ end with a mark that joins the full stop after them."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(4)
    units = ["İ", "i", "I", "a", ".", ",", " ", "½", "é", "\u0301", "ß", "9", "\n"]
    texts = ["ANKARALİ. x", *("".join(rng.choices(units, k=rng.randint(1, 10))) for _ in range(5000))]
    ids, offsets = word_tokenizer(tokenizer_path()).ids(pa.array(texts))
    whole = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == whole


def test_long_texts_come_in_small_batches(spark):
    texts = spark.range(0, 6000, 1, 1).select("id", F.repeat(F.lit("text "), 1000).alias("text"))
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)]), pa.array([b.nbytes])], ["n", "size"]) for b in batches)
    found = in_small_batches(texts).mapInArrow(sizes, "n long, size long").collect()
    assert sum(row["n"] for row in found) == 6000
    assert max(row["size"] for row in found) < 8 << 20


def test_tokenizers_do_not_stay_beside_the_language_model(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "some words", "en")], "doc_id long, text string, lang string")
    model, steps = fit_language_model(texts), []
    monkeypatch.setattr(type(texts), "mapInArrow", lambda self, step, schema: steps.append(step))
    predict_language(texts, model)
    word_tokenizer(tokenizer_path())
    (found,) = steps[0]([pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words"], "lang": ["en"]})])
    assert found.column("lang_pred").to_pylist() == ["en"]
    assert not tokens._tokenizers


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (group_similar_documents(empty), remove_repeated_text(empty), mix_documents(empty),
                   pack_documents(empty, tokenizer_path()), redact_documents(empty)):
        assert result.count() == 0


def test_redaction_keeps_columns_of_any_name(spark):
    """The address is made up for the test."""
    columns = ["doc_id", "text", "row_key", "term_key", "found", "spans"]
    table = spark.createDataFrame([(1, "write to a.b@example.org", 5, 6, 7, 8), (2, None, 5, 6, 7, 8)], columns)
    assert sorted(map(tuple, redact_documents(table).collect())) == [(1, "write to <email>", 5, 6, 7, 8), (2, None, 5, 6, 7, 8)]


def test_texts_with_very_many_values(spark):
    """Addresses and numbers are made up; a card number within a phone number overlaps it."""
    parts = [("é", f"a{i}@b.example", "and", "+4111 1111 1111", "10.0.0.7", f"no {i}")[i * i % 6] for i in range(3000)]
    texts = [" ".join(parts), "x@y.example", "+411111111111 4@b.example " * 256, "\n".join(f"a{i}@b.example" for i in range(60_000))]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_documents(made).collect()}
    for row in find_personal_data(made).collect():
        text, at, expected = texts[row.id], 0, []
        for span in row.spans:
            if KINDS[span.kind] == "email":
                assert "@" in text[span.start:span.end] and " " not in text[span.start:span.end]
            if span.start >= at:
                expected += [text[at:span.start], f"<{KINDS[span.kind]}>"]
            at = max(at, span.end)
        assert clean[row.id] == "".join(expected) + text[at:]
    assert clean[3] == "\n".join(["<email>"] * 60_000)
