"""Each corpus operator against a brute-force version, an exact round trip or known texts."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tavola.llm import chat, language, licenses, mixing, packing, quality, simhash, token_files, topk, web_text
from tavola.llm.components import components
from tavola.llm.tokens import TextEncoder, tokenizer_file

SPACE = " \t\n\x0b\x0c\r"
#: Made up for the tests: rows with nulls, blanks, repeats, other scripts and a very long text.
ODD_TEXTS = [None, "", " \n ", "one", "one two three", "one two three", "Ünï çödé 日本語 😀", "a  b\n\n c\td ", "x y z " * 30_000]
DOCS = "doc_id long, text string, source string, lang string, hash string, size int"


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, text, sources[i % len(sources)], None, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file("byte_bpe_50k.json")


def test_encoder_agrees_with_the_tokenizer(spec):
    encoder, whole = TextEncoder(spec, limit=50), Tokenizer.from_str(spec)
    pick = random.Random(1)
    parts = ["a", "Zß", "é", " ", "  ", "\n", "\n\n", "\t", ".", ",", "'s", "1", " ", " ", "日本", "\x1c", "ǅ"]
    for text in ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)] + ODD_TEXTS[1:]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("line", ["word", "https://example.com/a?b=1", "日本語の文。"])
def test_encoder_takes_long_runs_of_lines(spec, line):
    text = "\n".join(f"{line}{i}" for i in range(5000))
    assert TextEncoder(spec).encode(f"a {text}").tolist() == Tokenizer.from_str(spec).encode(f"a {text}", add_special_tokens=False).ids


def test_token_files_round_trip(spark, spec, tmp_path):
    docs = documents(spark, ODD_TEXTS)
    token_files.write_tokens(docs, str(tmp_path / "t"), spec)
    found = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    whole, start = Tokenizer.from_str(spec), 0
    for row, (doc, text) in zip(found, [(None, "no id"), *enumerate(ODD_TEXTS)], strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), spec)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_control_strings_in_texts(spec):
    text, whole = "one<|endoftext|> two", Tokenizer.from_str(spec)
    assert TextEncoder(spec, control_strings=True).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    plain = TextEncoder(spec).encode(text).tolist()
    assert whole.token_to_id("<|endoftext|>") not in plain and whole.decode(plain) == text


def test_rank_coding():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_packing_covers_each_document(spark, spec):
    rows = packing.pack_by_length(documents(spark, ODD_TEXTS), spec, longest=64).collect()
    whole = Tokenizer.from_str(spec)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc, text in [(None, "no id"), *enumerate(ODD_TEXTS)]:
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert all(r.length in (1, 2, 4, 8, 16, 32, 64) and len(r.ids) == 4 * r.length for r in pieces)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]


def test_packing_numbers_sequences_within_lengths(spark, spec, tmp_path):
    packed = packing.pack_by_length(documents(spark, ODD_TEXTS).coalesce(1), spec, longest=64)
    rows = sorted(packed.collect(), key=lambda r: r.sequence_id)
    assert [r.length for r in rows] == sorted(r.length for r in rows)
    first = {r.length: r.sequence_id for r in reversed(rows)}
    sizes = Counter(r.length for r in rows)
    assert [r.sequence_id - first[r.length] for r in rows] == [i for length in sorted(sizes) for i in range(sizes[length])]
    packing.write_buckets(packed, str(tmp_path / "b"))
    assert dict(map(tuple, spark.read.parquet(str(tmp_path / "b")).groupBy("length").count().collect())) == sizes


def test_top_k_agrees_with_all_scores(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-4, 5, (700, 6)).tolist()
    vectors[10:400] = [vectors[10]] * 390  # many ties
    rows = [(i, [x / 64 for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9020, [float("nan")] * 6), (9040, [1.0, None]), (None, [1.0] * 6), (9060, []), (9061, [1.0])]
    found = topk.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=20, k=5).collect()
    padded = {**dict(enumerate(vectors)), 9060: [0] * 6, 9061: [64] + [0] * 5}
    expected = set()
    for q in (i for i in padded if i % 20 == 0):
        best = sorted((-int(np.dot(padded[q], v)), i) for i, v in padded.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_top_k_keeps_k_others_when_the_query_id_repeats(spark):
    rows = [(1, [9]), (1, [8]), (1, [7]), *[(i, [6 - i % 3]) for i in range(2, 12)]]
    table = spark.createDataFrame(rows, "id long, terms array<long>")
    found = topk.top_k(table, table.filter("terms[0] = 9"), 5).collect()
    assert [(r.rank, r.id, r.score) for r in sorted(found)] == [(1, 3, 54), (2, 6, 54), (3, 9, 54), (4, 4, 45), (5, 7, 45)]


def test_scores_of_earlier_ranges_close_later_ones():
    pick = np.random.default_rng(4)
    queries, terms = pick.integers(-9, 9, (7, 6)), pick.integers(-9, 9, (3000, 6))
    terms[1500:] //= 20  # weak documents
    ids = np.arange(3000)
    (_, _, first), least = topk.search_range(np.full(7, -1), queries, ids[:1500], terms[:1500], 10)
    (_, _, later), after = topk.search_range(np.full(7, -1), queries, ids[1500:], terms[1500:], 10, least)
    assert len(first) == 70 and len(later) == 0 and (after == least).all()


def test_small_terms_travel_as_single_bytes(spark):
    rows = [(i, [i % 7 - 3] * 64) for i in range(300)] + [(300, [])]
    stored = topk._gather(spark.createDataFrame(rows, "id long, terms array<long>").coalesce(1), 4096, "test-ranges").collect()
    assert [(row.width, row.size, len(row.terms)) for row in stored] == [(64, 1, 301 * 64)]
    empty = spark.createDataFrame([(20, []), (21, []), (22, [])], "id long, terms array<long>")
    assert [tuple(r) for r in topk.top_k(empty, empty.filter("id = 20"), 5).collect()] == [(20, 1, 21, 0), (20, 2, 22, 0)]


def test_licences(spark):
    texts = [
        "Released under the MIT License. mit LICENSE", "the mit licenses", None,
        "Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 3", "Licensed under CC BY-NC 4.0.",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licences(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 3, 5, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels, rows[1].score, rows[2].n_words) == (0, None, "", 0, 0)
    assert [rows[i].base_labels for i in (3, 4, 5)] == ["apache", "gpl", ""]
    assert rows[3].labels == "Apache-2.0,apache" and rows[5].labels == "CC-BY-NC-4.0"


@pytest.mark.parametrize("text, labels", [
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of", "LGPL-2.1,gpl"),
    ("under the GNU Affero General Public License, version 3", "AGPL-3.0,gpl"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of", "GPL-3.0,gpl"),
    ("// SPDX-License-Identifier: MIT\nint main() {}", "MIT"),
    ("# SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0) AND MIT-0", "Apache-2.0,GPL-2.0,MIT-0"),
    ("SPDX-License-Identifier: LicenseRef-own", ""),
    ("the free charge is hereby of any permission granted", ""),
])
def test_labels_of_licences(spark, text, labels):
    assert licenses.scan_licences(documents(spark, [text])).filter("doc_id = 0").first().labels == labels


def test_base_phrases_agree_with_a_plain_search(spark):
    pick = random.Random(3)
    parts = ["mit", "MIT", "license", "License,", "apache", "general", "public", "é", "-", "\n", "x1"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(300)]
    rows = {r.doc_id: r for r in licenses.scan_licences(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = [
            i for i in range(len(words)) for phrase in ("mit license", "apache license", "general public license")
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (rows[doc].n_words, rows[doc].n_base, rows[doc].first_word, rows[doc].last_word) == (
            len(words), len(starts), min(starts, default=None), max(starts, default=None)
        )


def test_chats_read_back(spark):
    # Made-up turns: some spell the template's own marks, some have nulls or share a role.
    forged = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_sep|>", "<\\\\|", None, "", "a\nb"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "user", "assistant", "assistant", None, "a\nb"], forged))]
    turns += [(2, 0, "assistant", "hi"), (2, 0, "assistant", "hi"), (None, None, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(frame)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns[:6])
    assert rows[1].n_turns == 6 and rows[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(forged[2].encode()).hexdigest()
    assert (rows[2].n_turns, rows[2].loss_chars, rows[None].n_turns) == (2, 4, 1)


def test_languages(spark):
    # Made-up languages of random syllables.
    pick = random.Random(3)
    syllables = {"aa": "ka lo mi ta ru".split(), "bb": "sch ung ein ver ö".split(), "cc": "eau que é tre ou".split()}
    make = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30))
    texts = [(lang, make(lang)) for lang in syllables for _ in range(60)]
    model = language.fit([t for _, t in texts[::2]], [x for x, _ in texts[::2]])
    assert model.predict([t for _, t in texts[1::2]])[0] == [x for x, _ in texts[1::2]]
    assert model.predict([None, "", "12 %"]) == (["und"] * 3, [0.0] * 3)
    unlabelled = documents(spark, ODD_TEXTS)
    assert {r.lang_pred for r in language.identify_with_own_labels(unlabelled).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, ODD_TEXTS + ["12 %"])
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.lang) for r in kept.collect()) == [(False, i, None) for i in range(3, 9)] + [(True, 0, None)]
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") < 8, "xx"))
    assert {r.lang for r in language.keep_known_languages(labelled).collect()} == {"xx"}


def test_quality_measures(spark):
    pick = random.Random(5)
    texts = ODD_TEXTS + ["".join(pick.choices(["a ", "b ", "c\n", "# ", "| "], k=pick.randint(0, 80))) for _ in range(60)]
    rows = {r.doc_id: r for r in quality.quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(rf"[^{SPACE}]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == expected
    good = "\n".join(f"Sentence{i} number{i} says{i} a{i} thing{i} of its own." for i in range(12))
    menu = "\nHome | News | About | Contact | Help |"
    kept = quality.keep_good_documents(documents(spark, [good + menu, good, menu * 20, None])).collect()
    assert {r.doc_id: r.text for r in kept} == {0: good, 1: good}


def test_quality_of_menus_and_tables(spark):
    # Made-up pages: menus and headlines one to a line, tables, code, wrapped lines.
    prose = "\n\n".join(f"Sentence{i} number{i} says{i} a{i} thing{i} of its own." for i in range(12))
    menu = "Home\nAbout us\n\nOur products\nContact\nSign in"
    places = "\n".join(f"Place{i} Street{i}" for i in range(40))
    headlines = "\n".join(f"Mayor{i} opens new{i} bridge{i} over river{i} today" for i in range(12))
    table = "\n".join(["| a | b | c |", "|---|---|---|", *(f"| x{i} | y{i} | z{i} |" for i in range(20))])
    wrapped = "\n".join(f"the word{i} of line{i}, which goes{i}\non here{i} and there{i}" for i in range(12))
    blank_first = f"\n \n{prose}\n\n"
    texts = [f"{menu}\n{prose}", places, headlines, table, wrapped, f"A title\n\n{prose}\n\n{table}", blank_first, "m\n" * 100_000]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(documents(spark, texts)).collect()}
    assert kept == {0: prose, 3: table, 4: wrapped, 5: texts[5], 6: blank_first}


def test_quality_spares_poems_recipes_and_lists(spark):
    # Made-up texts: short lines that are no menus.
    poem = "\n".join(f"The wind{i} went over hill{i} and sea{i}\nI heard{i} it sing{i} to me" for i in range(8))
    steps = " ".join(f"Stir{i} the dough{i} for {i} minutes." for i in range(8))
    recipe = "Apple Cake\n" + "\n".join(f"{amount} of thing{i} and some{i}" for i, amount in enumerate(["two cups", "A pinch", "a spoon", "half a glass"] * 4)) + f"\n{steps}"
    prose = "\n".join(f"Sentence{i} number{i} says{i} a{i} thing{i} of its own." for i in range(12))
    later = "\n".join(f"Remark{i} piece{i} tells{i} one{i} tale{i} to all." for i in range(12))
    menu = "Home\nProducts\nContact\nImprint"
    texts = [poem, recipe, f"{prose}\nBread\nMilk\nFresh Eggs\n{later}", f"{menu}\n{prose}\n{menu}"]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(documents(spark, texts)).collect()}
    assert kept == {0: poem, 1: recipe, 2: texts[2], 3: prose}


def test_mix_meets_its_targets(spark):
    pick = random.Random(7)
    texts = ["w " * pick.randint(0, 40) for _ in range(1500)]
    sources = ["a"] * 12 + ["b", "c", None]
    docs = documents(spark, texts, sources)
    rows = mixing.taken_words(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs.repartition(7)).collect()))
    by_source = {}
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source.setdefault(row.source_size, [row.target, 0])[1] += row.taken
    assert all(abs(taken - target) <= 40 and target <= 2 * size for size, (target, taken) in by_source.items())
    assert sum(target for target, _ in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.taken_words(docs.limit(0)).count() == 0


def test_near_duplicates_agree_with_all_pairs(spark):
    pick = random.Random(9)
    base = [pick.choice("abcdefghijklmnop") * pick.randint(1, 5) for _ in range(400)]
    texts = ODD_TEXTS[:-1] + [" ".join(base[:at] + [str(at)] + base[at + 1 :]) for at in range(0, 400, 4)] + [" ".join(base)] * 5
    docs = documents(spark, texts)
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.fingerprint & (2**64 - 1) for r in rows}
    root = {x: x for x in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            root[find(a)] = find(b)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            group = find(r.fingerprint & (2**64 - 1))
            first[group] = min(first.get(group, r.doc_id), r.doc_id)
    assert all(r.component_id == first.get(find(r.fingerprint & (2**64 - 1))) for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({find(x) for x in prints})


def test_large_cells_are_compared_in_blocks(spark):
    cells = [(0, 7, i) for i in range(400)] + [(0, 8, i) for i in range(30)] + [(1, 7, 5)]
    met = {}
    for row in simhash.block_pairs(spark.createDataFrame(cells, "choice int, cell long, fingerprint long"), 50).collect():
        met.setdefault((row.choice, row.cell, row.pair), []).append(row.fingerprint)
    assert max(map(len, met.values())) < 200
    pairs = {(choice, cell, *two) for (choice, cell, _), rows in met.items() for two in combinations(sorted(rows), 2)}
    assert len(pairs) == 400 * 399 // 2 + 30 * 29 // 2 and met[1, 7, 0] == [5]


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One <b>bold</b>\n word.<p>Two&nbsp;x<br>y</article><footer>(c)</footer>",
     "Title\nOne bold word.\nTwo x y"),
    ("<div class='post'><p>" + "Long text. " * 20 + "</p><p>Short.</p></div><div class='comments'><p>" + "First! " * 90 + "</p></div>",
     ("Long text. " * 20).strip() + "\nShort."),
    ("<article><p>Kept</p><script>if (a<b) '</p>'</script><aside>Ad</aside><form><p>Name</form><p>Also", "Kept\nAlso"),
    ("<body><p class=notice>Note<p>One two three.<p>Four five six.", "One two three.\nFour five six."),
    ("<ul><li class='nav-item'>Home<li>About</ul><article><p>One two three.<p>Four five six.</article>", "One two three.\nFour five six."),
    ("<head><title>T</title><p>No end tag of the head.", "No end tag of the head."),
    *((f"<nav><a href=/>Home</a></nav><{tag}><h1>Title</h1><p>One two three.<p>Four five six.</{tag.split()[0]}>", "Title\nOne two three.\nFour five six.")
      for tag in ("div class='content has-sidebar'", "div class=elementor-widget", "div class='post comments-open'", "form action=/", "div id=comments")),
    ("<div class='x-widget'><p>" + "Long text. " * 20 + "</div><div class='x-widget'><p>More.</div><div class=sidebar><p>Aside.</div>",
     ("Long text. " * 20).strip() + "\nMore."),
    ("<div><article><p>One two three.<p>Four five six.<p>Seven.</article><article><p>Eight <a href=/>nine</a>.<p>Ten.</article></div>",
     "One two three.\nFour five six.\nSeven.\nEight nine.\nTen."),
    # Short parts beside the main block, and names that only look like those of notices.
    ("<nav><a href=/>Home</a></nav><h1>Title</h1><div><p>" + "Long text. " * 20 + "<p>More text here.</div><p>Last words.</p><div class=ad>Buy</div>",
     "Title\n" + ("Long text. " * 20).strip() + "\nMore text here.\nLast words."),
    ("<header><a href=/>Site</a></header><main><header><h1>Title</h1></header><p>One two three.<p>Four five six.</main>", "Title\nOne two three.\nFour five six."),
    ("<article><p>Run this:<pre><span class='hljs-comment'># twice</span>\nx = 1 <span class='token comment'># once</span></pre><p>Done.</article>",
     "Run this:\n# twice x = 1 # once\nDone."),
    *((f"{start}<p>One two three four.<p class='share-price'>It rose by <a class=popup href=/>two</a> percent.<p>Five six.", "One two three four.\nIt rose by two percent.\nFive six.")
      for start in ("<article>", "<div>")),
])
def test_main_text(html, text):
    assert web_text.main_text(html) == text
