"""Text operators against plain-Python versions of their rules, on small made-up texts with odd rows."""

import collections
import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import license_scan, ngram_join, packing, personal_data, piece_encoding, quality_rules, repeated_passages, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated lines, personal data, and odd rows."""
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeéßñ"), rng.integers(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary, n))

    base, shared = prose(120), prose(30)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), f"{prose(70)}\n{shared} {prose(40)}", f"{prose(50)} {shared}\n\n{prose(60)}"]
    texts += ["same line here\n" * 30, "a b c " * 40, prose(3000), prose(8), "one two three", "one two three", "", None, " \n\t ", "日本語 \xa0  text 😀 ▁ \0 end"]
    texts += ["write to a.b-c@mail.example.com, call +1 (555) 010-9999 or 10.0.0.255; card 4111 1111 1111 1111, not 999.1.1.1 nor a@b"]
    texts += ["ftp://name:word@host.example/x password=abc123def x@y.z@w.example 1.2.3.4.5.6.7.8 Released under the MIT License. " + prose(60)]
    texts += ["a  <|endoftext|> b<|endoftext|>\xa0 c"]
    out = [(n, t, f"k{n}", None if t is None else len(t)) for n, t in enumerate(texts)]
    return [*out, out[0], (None, base, None, 5), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(empty):
    ranks, model = packing.tokenizer_ranks(), _model()
    for result in (
        quality_rules.score(empty), quality_rules.keep_good(empty), personal_data.find(empty), personal_data.mask(empty), packing.pack(empty, ranks), piece_encoding.encode(empty, model),
        repeated_passages.digests(empty), repeated_passages.without_repeats(empty), ngram_join.near_duplicates(empty), ngram_join.first_of_each_class(empty), license_scan.scan(empty),
    ):
        assert result.collect() == []


def test_columns_with_names_used_inside_stay(docs):
    names = ("id", "_id", "key", "spans", "component", "set_key", "class_id", "_later", "task", "ids")
    wide = docs.select("*", *(F.concat(F.lit(name), F.col("kept")).alias(name) for name in names))
    for stage in (quality_rules.keep_good, ngram_join.first_of_each_class, repeated_passages.without_repeats, personal_data.mask):
        result = stage(wide)
        assert result.columns == wide.columns
        assert all(r[name] == (r.kept and name + r.kept) for r in result.collect() for name in names)
    assert packing.pack(wide, packing.tokenizer_ranks()).count() == packing.pack(docs, packing.tokenizer_ranks()).count()


def test_quality_counts(docs, rows):
    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed

    got = sorted((r.doc_id is None, r.doc_id or 0, *r[1:7]) for r in quality_rules.score(docs).collect())
    assert got == sorted((i is None, i or 0, *expected(t)) for i, t, *_ in rows)
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    assert {0, 2, 3, 4, 7} <= {r.doc_id for r in kept.collect()} and not {5, 6, 8, 11, 12} & {r.doc_id for r in kept.collect()}


def base_spans(text):
    """The four base kinds by regular expressions over the whole text."""
    patterns = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: personal_data.valid_card(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"[^0-9]", "", m)) <= 15),
    )
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p, good) in enumerate(patterns) for m in re.finditer(p, text) if good(m.group())]
    return ",".join(s for *_, s in sorted(found))


def test_personal_data(docs, rows):
    found = {r.doc_id: r for r in personal_data.find(docs).collect()}
    for i, text, *_ in rows:
        if i is not None:
            assert found[i].base_sha256 == hashlib.sha256(base_spans(text or "").encode()).hexdigest()
    assert (found[15].n_email, found[15].n_ip, found[15].n_card, found[15].n_phone) == (1, 1, 1, 1)
    assert "address:0:" in found[16].spans and "account:" in found[16].spans
    masked = {r.doc_id: r for r in personal_data.mask(docs).collect()}
    assert masked[15].text.startswith("write to <email>, call <phone> or <ip>; card <card>, not")
    assert masked[15].n_chars == len(masked[15].text) and masked[12].text is None and masked[0].text == rows[0][1]


def test_personal_data_after_cues_and_in_addresses():
    """All values are made up for the test; the account number is a published example."""
    account = "DE89 3704 0044 0532 0130 00"
    finds = {
        '{"password": "hunter22x"}': "hunter22x",
        "apiKey=abc123def456": "abc123def456",
        "ApiKey: 'abc123def456'": "abc123def456",
        f"IBAN {account} PLEASE PAY": account,
        f"iban: {account}": account,
        "averyveryverylongscheme://u:pw@host.x": "averyveryverylongscheme://u:pw@host.x",
        "(git+ssh://user@host)": "git+ssh://user@host)",
        "1http://u@h": "http://u@h",
        "no password: here": None,
        "IBAN DE89 3704 0044 0532 0130 01 PLEASE": None,
        "http://host/u@h": None,
    }
    finder = personal_data.Finder()
    for text, want in finds.items():
        assert [text[a:b] for a, b, kind in finder.spans(text) if kind in ("address", "account")] == ([want] if want else []), text


def test_personal_data_on_random_characters():
    rng = np.random.default_rng(0)
    finder = personal_data.Finder()
    for _ in range(3000):
        text = "".join(rng.choice(list("aZ1290.@+- ()%_é"), 60))
        spans = [s for s in finder.spans(text) if s[2] in personal_data.BASE_KINDS]
        assert personal_data.listed(spans) == base_spans(text), repr(text)


def test_repeated_passages(docs, rows):
    ordered = sorted({(i is None, i or 0, t or "") for i, t, *_ in rows})
    seen, expected = set(), {}
    for missing, i, text in ordered:
        words = WORD.findall(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[missing, i, len(words)] = (sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    result = repeated_passages.digests(docs).collect()
    assert len(result) == len(rows)
    for r in result:
        assert (r.n_removed, r.kept_sha256) == expected[r.doc_id is None, r.doc_id or 0, r.n_words]
    left = {r.doc_id: r for r in repeated_passages.without_repeats(docs).where("doc_id IS NOT NULL").collect()}
    assert left[1].text == "" and left[1].n_chars == 0 and left[0].text == rows[0][1] and left[12].text is None
    assert rows[3][1] == left[3].text and "\n\n" in left[4].text and len(WORD.findall(left[4].text)) == 110


def test_runs_of_words_are_hashed_in_little_memory():
    letters = np.random.default_rng(5).choice(np.frombuffer(b"abcdefg ", np.uint8), 4 << 20)
    part = pa.record_batch({"text": [letters[at : at + 4096].tobytes().decode() for at in range(0, len(letters), 4096)]})
    tracemalloc.start()
    text, start, hashes, _ = repeated_passages._hashed_runs(part, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * len(letters)
    words = word_hashes.Words(part.column("text"))
    first, whole = words.windows(repeated_passages.WORDS)
    assert (hashes == whole).all() and (words.word_at[text] + start == first).all()


def test_near_duplicates(docs, rows):
    result = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: (r.class_id, r.n_links) for i, r in result.items() if r.n_links} == {0: (0, 2), 1: (0, 2), 2: (0, 2), 9: (9, 1), 10: (9, 1)}
    kept = ngram_join.first_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3


def test_large_clusters_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK", 7)
    words = [f"w{n}" for n in range(80)]
    texts = [(n, " ".join([*words[:40], f"x{n}", *words[41:]])) for n in range(30)]
    result = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = [{tuple(t.split()[k : k + 5]) for k in range(76)} for _, t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in result) == [(n, 0, links[n]) for n in range(30)] and links[0] == 29


def test_packing(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.tokenizer_ranks()).collect()
    ids = {(i, len(x)): x for i, t, *_ in rows for x in [[*model.encode(t or "", add_special_tokens=False).ids, 0]]}
    assert sum(p.length for p in pieces) == sum(len([*model.encode(t or "", add_special_tokens=False).ids, 0]) for _, t, *_ in rows)
    sequences = collections.defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert len(own) == p.length and zlib.crc32(np.array(own, "<u4").tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def _model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE), "rb") as f:
        return f.read()


def test_piece_encoding(docs, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_proto=_model())
    plain = {r.doc_id: r.ids for r in piece_encoding.encode(docs.where("doc_id IS NOT NULL"), _model(), dropout=0).collect()}
    for i, text, *_ in rows:
        if i is not None and text is not None and "▁" not in text:
            assert plain[i] == library.encode(text)
    for dropout in (0.1, 1.0):
        encoded = piece_encoding.encode(docs, _model(), dropout=dropout)
        back = piece_encoding.decode(encoded, _model()).collect()
        assert collections.Counter((r.doc_id, r.text) for r in back) == collections.Counter((i, t) for i, t, *_ in rows)
    first, again, other = ({r.doc_id: r.ids for r in piece_encoding.encode(docs, _model(), seed=s).collect()} for s in (1, 1, 2))
    assert first == again != other


def test_words_side_by_side_equal_words_alone():
    model = piece_encoding.PieceModel(_model())
    words = [" there", "thing", "\nnew", " ñandú", "x" * 39, " " * 5 + "deep", "😀", " a▁b", "end\0", " internationally"]
    for dropout in (0, 0.3, 1):
        known, skips = piece_encoding.Segmentations(model), piece_encoding.Skips(7, dropout)
        keys = skips.keys(np.repeat(np.arange(50), len(words)), np.tile(np.arange(len(words)), 50))
        ids, sizes = known.cut(np.tile(known.roots(words), 50), keys, skips)
        alone = [model.one(w.translate(piece_encoding.SWAPPED), skips.of_word(key, len(w)))[0].tolist() for w, key in zip(words * 50, keys)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def test_each_occurrence_of_a_word_is_cut_anew(spark):
    texts = spark.createDataFrame([(n, "internationally " * 200) for n in range(4)], "doc_id long, text string")
    pieces = {r.doc_id: r.ids for r in piece_encoding.encode(texts, _model()).collect()}
    model = piece_encoding.PieceModel(_model())
    cuts = {n: re.findall(rb"(?: [^ ]+)", b"|".join(model.bytes[i] for i in ids).replace(b"| ", b" ")) for n, ids in pieces.items()}
    assert all(len(cut) == 200 and len(set(cut)) > 5 for cut in cuts.values())
    assert len({tuple(cut) for cut in cuts.values()}) == 4


def test_encoded_documents_are_decoded_again(docs, rows, spark, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = piece_encoding.documents_encoded(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.unchanged for r in found)


def test_license_notices(docs, spark):
    assert [(r.doc_id, r.license) for r in license_scan.scan(docs).collect()] == [(16, "MIT")]
    filler = "some other words stand around it here and there "
    texts = [(n, filler * (n % 5) + " x" * (n % 7) + f" {text} " + filler) for n, (_, text) in enumerate(license_scan.NOTICES)]
    found = {(r.doc_id, r.license) for r in license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {(n, name) for n, (name, _) in enumerate(license_scan.NOTICES)}


def test_headers_and_whole_texts_of_licences(spark):
    conditions = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    end = "in the documentation and/or other materials provided with the distribution."
    disclaimer = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {}"
    texts = {
        header.format("", 3): "GPL-3.0", header.format("", 2) + " of the License": "GPL-2.0", header.format("Lesser ", 2.1): "LGPL-2.1", "Licensed under the MIT License": "MIT",
        conditions + end + disclaimer: "BSD-2-Clause", conditions + end + " 3. Neither the name of the holder may be used." + disclaimer: "BSD-3-Clause", conditions: "BSD-2-Clause OR BSD-3-Clause",
    }
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts.values()))


def test_words_that_polynomials_modulo_a_power_of_two_confuse():
    # Made-up words: a sequence of two letters whose signed powers cancel, and the same with the letters swapped.
    one = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    words = word_hashes.Words(pa.array([f"{one} {one.translate(str.maketrans('ab', 'ba'))} {one}"]))
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
    assert len(set(words.hashes.tolist())) == 2


def test_runs_of_words_hash_alike_wherever_they_are():
    words = word_hashes.Words(pa.array(["x y z a b c d e f g", None, "a b c d e f g", "é a b c d e g f", "a b"]))
    spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    for n in range(1, 9):
        first, hashes = words.windows(n)
        runs = [tuple(spelled[i : i + n]) for i in first.tolist()]
        assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))
        assert len(first) == sum(max(0, size - n + 1) for size in (10, 7, 8, 2))


def test_packed_pieces_hold_all_ids(spark):
    texts = {1: "one two three " * 900, 2: "", 3: None, 4: "a\u00a0 b <|endoftext|>"}
    ranks = packing.tokenizer_ranks()
    pieces = packing.pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ranks).collect()
    model = packing.Tokenizer(ranks).model
    for doc_id, text in texts.items():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*model.encode(text or "", allowed_special="all"), 0]
    assert all(len(p.ids) == 4 * p.length for p in pieces)
