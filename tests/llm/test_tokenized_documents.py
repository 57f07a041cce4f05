"""Tight packing, fill-in-middle and tokenizer alignment against plain versions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from covisit.llm import token_alignment
from covisit.llm.fill_in_middle import LineIndex, fill_in_middle, restored_text
from covisit.llm.spaced_parts import ByteTokenizer, byte_alphabet
from covisit.llm.swap_packing import best_fit, pack_whole_documents, packed_bins
from covisit.llm.token_alignment import align_tokenizers
from covisit.llm.tokens import tokenizer_path

BYTES, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")

# Texts made up for these tests: white space of all kinds, marks, special strings, scripts.
TEXTS = [None, "", " ", "one", "a  b \n\n c", "line\nline\n", "\n", "x\ty  z", "it's 3.14, isn't it?", "½ Ⅷ é ｆ",
         "日本語 の　文", "a▁b", "before<|endoftext|> after", "<s> and </s>", "<P> stays", "no<M>cut\nhere", "😀 ok\n😀",
         "nul\x00 byte", "ends with space ", "word " * 3000, "long" * 2000, "\n".join(f"row {k}" for k in range(900))]


@pytest.fixture(scope="module")
def documents(spark):
    """All texts, two rows twice, with columns whose names the operators use themselves."""
    rows = [(k, text, k, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[4]], "doc_id long, text string, row long, piece string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def byte_tokenizer(plain):
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = plain
    return tokenizer


@pytest.mark.parametrize("plain", [False, True])
def test_parts_give_the_ids_of_whole_texts(plain):
    rng = np.random.default_rng(5)
    units = [" ", "  ", "\n", "\t", " ", "　", " ", "a", "'s", "É", "中", "12", ".", "<|endoftext|>", "word"]
    texts = ["".join(rng.choice(units, rng.integers(0, 15))) for _ in range(3000)] + [t or "" for t in TEXTS]
    ids, offsets = ByteTokenizer(BYTES, plain).text_ids(pa.array(texts))
    whole = [found.ids for found in byte_tokenizer(plain).encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == whole


def test_exchanges_save_a_bin_that_best_fit_needs():
    sizes = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    assert len(best_fit(sizes, 60)) == 4
    bins = packed_bins(sizes, 60)
    assert len(bins) == 3 and sorted(p for pieces in bins for p in pieces) == list(range(10))
    assert all(sizes[pieces].sum() <= 60 for pieces in bins)


def test_bins_hold_every_piece_once():
    rng = np.random.default_rng(2)
    for low, high in ((1, 100), (30, 60), (100, 101), (1, 3)):
        sizes = rng.integers(low, high, 500)
        bins = packed_bins(sizes, 100)
        assert sorted(p for pieces in bins for p in pieces) == list(range(500))
        assert max(sizes[pieces].sum() for pieces in bins) <= 100
        assert len(bins) <= len(best_fit(sizes, 100))


@pytest.mark.parametrize("group_pieces", [50_000, 5])
def test_packed_documents(spark, documents, group_pieces):
    rows = pack_whole_documents(documents, BYTES, length=64, group_pieces=group_pieces).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert zlib.crc32(np.array(row.token_ids, "<u4")) == row.ids_crc32 and len(row.token_ids) == row.length
        of[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for k, text in enumerate(TEXTS):
        ids = byte_tokenizer(False).encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if k in (3, 4) else 1
        pieces = sorted(of[k], key=lambda r: r.piece)
        assert len(pieces) == copies * -(-len(ids) // 64)
        if copies == 1:
            assert [r.piece for r in pieces] == list(range(len(pieces)))
            assert [n for r in pieces for n in r.token_ids] == ids
            assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
            assert all(r.length == 64 for r in pieces[1:])
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) <= 64
    if group_pieces > 5:
        assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_lines_are_found_in_blocks_of_any_size():
    for text in [t for t in TEXTS if t]:
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 64, 1 << 20):
            index = LineIndex(np.frombuffer(text.encode(), np.uint8), block)
            assert index.n_lines == len(units)
            for k in {0, 1, len(units) // 2, max(len(units) - 1, 0), len(units)} & set(range(len(units) + 1)):
                before = "".join(units[:k])
                assert index.after(k) == (len(before.encode()), len(before))


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    first, last = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(documents):
    found = fill_in_middle(documents)
    rows = found.withColumn("restored", restored_text(found.output, found.form)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert tuple(row)[1:6] == rearranged(row.doc_id, TEXTS[row.doc_id])
        assert row.restored == (TEXTS[row.doc_id] or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_share_of_rearranged_documents(spark):
    many = spark.range(2000).selectExpr("id doc_id", "concat('a\nb', id) text")
    forms = Counter(r.form for r in fill_in_middle(many, percent=40, suffix_first_percent=25).collect())
    assert 700 < 2000 - forms["plain"] < 900 and 150 < forms["spm"] < 250


def plain_alignment(rows):
    """Groups and links, text by text and token by token."""
    tokenizer, pieces = byte_tokenizer(True), SentencePieceProcessor(model_file=PIECES)
    byte = byte_alphabet()
    found, links, count = [], [], Counter()
    for doc_id, text in rows:
        whole, a, b = (" " + (text or "")).encode(), [], []
        for number in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids:
            a.append((number, bytes(byte[c] for c in tokenizer.id_to_token(number))))
        for number in pieces.encode(text or ""):
            piece = pieces.id_to_piece(number)
            b.append((number, bytes([int(piece[1:-1], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()))
        groups, mine, i, j = [], [], 0, 0
        if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            a_ends, b_ends = ([*np.cumsum([len(t) for _, t in side]).tolist()] for side in (a, b))
            for end in sorted(set(a_ends) & set(b_ends)):
                x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append(",".join(str(n) for n, _ in a[i:x]) + "|" + ",".join(str(n) for n, _ in b[j:y]))
                mine.append((a[x - 1][0], b[y - 1][0]))
                i, j = x, y
        else:
            a, b = [], []
        found.append((doc_id, len(a), len(b), len(groups), ";".join(groups)))
        links.append(mine)
        count.update(mine)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(doc_id, n_a, n_b, n, n, sum(count[link] == best[link[1]] for link in mine), sum(count[link] for link in mine),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
            for (doc_id, n_a, n_b, n, groups), mine in zip(found, links)]


@pytest.mark.parametrize("frequent", [1 << 16, 20])
def test_tokenizer_alignment(spark, documents, monkeypatch, frequent):
    """With few frequent pairs most links are joined, not looked up."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    got = [tuple(r) for r in align_tokenizers(documents, BYTES, PIECES).collect()]
    assert sorted(got) == sorted(plain_alignment(rows))


def test_alignment_of_several_spaces(spark):
    """Tokens may hold several spaces, also before a word and at the start of a text."""
    rows = [(k, text) for k, text in enumerate([" o", " 3", "x  3", "a   b  \n  c", "  two", " 😀  é", "one two"])]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, PIECES).collect()
    assert sorted(map(tuple, got)) == sorted(plain_alignment(rows))


def test_empty_tables_and_null_ids(spark, nothing):
    assert pack_whole_documents(nothing, BYTES).count() == 0
    assert fill_in_middle(nothing).count() == 0
    assert align_tokenizers(nothing, BYTES, PIECES).count() == 0
    unnamed = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert pack_whole_documents(unnamed, BYTES).count() == 2
    assert fill_in_middle(unnamed).count() == 2
    assert sorted(r.n_groups > 0 for r in align_tokenizers(unnamed, BYTES, PIECES).collect()) == [False, True]


def test_whole_tables(spark, odd):
    """The reports over a table: one row for each document, or its pieces without a gap."""
    from covisit.llm import fill_in_middle as middle, swap_packing
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    n = documents.count()
    assert middle.fill_in_middle_digests(spark, odd).columns == [
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    changed = middle.fill_in_middle_digests(spark, odd).join(documents, "doc_id").where(
        "restored_sha256 != sha2(coalesce(text, ''), 256)")
    assert changed.count() == 0
    packed = swap_packing.tightly_packed_sequences(spark, odd)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.where("piece = 0").count() == n
    aligned = token_alignment.tokenizer_alignment(spark, odd)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert aligned.count() == n
