"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import bpe, embedding_links, exact_dedup, gru, language, licences, mixing, sharding, simhash, token_counts, warc
from roadlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, bucket string, kept string"
SPACE = r"[\x20\x09-\x0D]+"

# Made-up texts: copies, white-space variants, odd characters, special strings, empty and long ones.
TEXTS = [
    None,
    "",
    " \t ",
    "The quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "The quick  brown fox\njumps over the lazy dog near the river bank today",
    "The quick brown fox jumps over the lazy dog near the river bank today",
    "one",
    "ONE",
    "日本語のテキスト 🙂 naïve café xᲀ",
    "<|endoftext|> and <s> </s> \x00 \x1f ▁ ▁▁ ﻿",
    "12345 67,89 !!! ... '''s 'll\r\n\r\n   end   ",
    "word " * 30_000,
]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, ("en", "fr", None)[i % 3], ("a", "b", None, "Z", "é")[i % 5]) for i, text in enumerate(TEXTS * 3)]
    made += [(3, TEXTS[3], "en", "a"), (3, TEXTS[3], "en", "a"), (None, TEXTS[3], None, None), (None, "no id", "en", "b")]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, None, "size", "key", "bucket", "kept") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_bpe_equals_the_library_and_decodes(docs, rows, nothing):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir(), bpe.VOCABULARY))
    vocabulary = bpe.vocabulary_file(bpe.VOCABULARY)
    encoded = bpe.encode_texts(docs, vocabulary)
    expected = Counter((i, tuple(library.encode(text or "", add_special_tokens=False).ids)) for i, text, *_ in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == expected
    assert counted(bpe.decode_tokens(encoded, vocabulary)) == Counter((i, text or "") for i, text, *_ in rows)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = Counter((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(list(ids), skip_special_tokens=False))) for (i, ids) in expected.elements())
    assert counted(bpe.round_trip_digests(docs, vocabulary)) == digests
    assert bpe.round_trip_digests(nothing, vocabulary).isEmpty()


def test_token_counts_equal_the_library(docs, rows, nothing):
    import sentencepiece

    model = bpe.vocabulary_file(token_counts.VOCABULARY, tokenizer_dir())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = Counter((i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t, *_ in rows)
    assert counted(token_counts.count_tokens(docs, model)) == expected
    assert token_counts.count_tokens(nothing, model).isEmpty()


def test_smallest_capacity_is_the_least_that_fits():
    draw = np.random.default_rng(1)
    for _ in range(200):
        sizes, shards = draw.integers(1, 30, draw.integers(1, 9)).tolist(), int(draw.integers(1, 5))

        def best(rest: tuple, left: int) -> int:
            if left == 1:
                return sum(rest)
            return min(max(sum(rest[:i]), best(rest[i:], left - 1)) for i in range(len(rest) + 1))

        least = best(tuple(sizes), shards)
        assert sharding.smallest_capacity(sizes, shards) == least
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == least


def test_shards_keep_equal_texts_together_and_number_rows(docs, rows, nothing):
    found = sharding.assign_shards(docs, 4).collect()
    sizes = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == sizes
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in shards.values()) and set(slots) <= set(range(4))
    assert sharding.assign_shards(nothing).isEmpty()


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(SPACE, " ", text or "")].append(i)
    expected, keeps = Counter(), Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        keeps[keep] += 1
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    found = exact_dedup.find_copies(docs)
    assert counted(found.drop("kept")) == expected
    assert Counter(r.doc_id for r in found.where("kept").collect()) == keeps
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and Counter(r.doc_id for r in left.collect()) == keeps
    assert exact_dedup.find_copies(nothing).isEmpty() and exact_dedup.drop_copies(nothing).isEmpty()


def test_directory_splits_overfull_buckets_into_ranges():
    buckets = exact_dedup.bucket_of_slot({0: 5, 1: 5, 2: 1, 7: 30}, capacity=6, bits=3)
    assert buckets == [0, 1, 2, 2, 3, 3, 4, 5]
    assert exact_dedup.bucket_of_slot({}, bits=3) == [0] * 8


def plain_fingerprint(text: str | None) -> int:
    words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots_of(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups(docs, rows, nothing):
    prints = {text: plain_fingerprint(text) for _, text, *_ in rows}
    distinct = sorted(set(prints.values()))
    roots = roots_of(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 4])
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[roots[prints[text]]] = min(i, smallest.get(roots[prints[text]], i))
    expected = Counter((i, f"{prints[t]:016x}", smallest.get(roots[prints[t]])) for i, t, *_ in rows)
    assert counted(simhash.near_duplicates(docs)) == expected
    assert simhash.near_duplicates(nothing).isEmpty() and simhash.keep_one_per_group(nothing).isEmpty()


def test_near_pairs_miss_none(spark):
    draw = np.random.default_rng(3)
    prints = {0, 1, 2**63, 2**64 - 1}
    for seed in draw.integers(0, 2**63, 60).tolist():
        prints |= {seed ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 7), replace=False)) for _ in range(8)}
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    expected = {tuple(sorted((signed[a], signed[b]))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4}
    found = counted(simhash.near_pairs(spark.createDataFrame([(p,) for p in signed.values()], "print long")))
    assert found == Counter(expected) and len(expected) > 100


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = defaultdict(set)
    for node, root in found.items():
        groups[root].add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 160)), [200, 201, 202]]


def test_network_gradient_is_the_slope_of_the_loss():
    net = {name: value.astype(np.float64) for name, value in gru.new_network(3).items()}
    draw = np.random.default_rng(0)
    symbols, labels = draw.integers(0, 256, (7, 4)), np.array([0, 1, 2, 1])
    symbols[5:, 1] = gru.PAD
    _, found = gru.gradients(net, symbols, labels)
    for name, value in net.items():
        at = (1, int(symbols[2, 0])) if name.endswith("byte") else (0,) * value.ndim
        losses = []
        for step in (1e-4, -1e-4):
            moved = {**net, name: value.copy()}
            moved[name][at] += step
            losses.append(gru.gradients(moved, symbols, labels)[0])
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3, abs=1e-7)


def test_language_learns_from_labels_and_predicts_held_out_texts(spark, nothing):
    # Made-up words: each invented language has its own syllables.
    draw = np.random.default_rng(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erz", "ung", "pf"], "cc": ["é", "ille", "eau", "qu"]}

    def text(lang: str) -> str:
        return " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(40))

    made = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    odd = [(1000, None, "aa"), (1001, "123 ...", "bb"), (1002, "", None), (None, text("aa"), None)]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    held = [(i, lang) for i, _, lang in made if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(found[i].held_out for i, _ in held) and sum(r.held_out for r in found.values()) >= len(held)
    assert np.mean([found[i].lang_pred == lang for i, lang in held]) > 0.95
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_languages(nothing).isEmpty() and language.keep_known_languages(nothing).isEmpty()
    kept = {r.doc_id: r.lang for r in language.keep_known_languages(docs).collect()}
    assert set(kept) == set(found) - {1000, 1001, 1002} and kept[None] == "aa" and kept[0] == "aa"
    unlabelled = language.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("false or lang is null"))
    assert {r.lang_pred for r in unlabelled.collect()} <= {"und"}


def test_targets_share_what_full_sources_leave():
    targets = mixing.share_targets([10, 100, 100, 0], [5, 2, 1, 5], 315)
    assert targets == [20, 590 / 3, 295 / 3, 0]
    assert mixing.share_targets([], [], 0) == []


def test_mix_meets_each_target_exactly(docs, rows, nothing):
    found = mixing.mix_counts(docs).collect()
    words = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"]) for r in found) == words
    taken = defaultdict(list)
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[r.source_size, r.target].append(r.taken)
    assert all(abs(sum(own) - target) <= len(own) for (_, target), own in taken.items())
    assert sum(map(sum, taken.values())) == pytest.approx(1.5 * sum(n * k for (_, n), k in words.items()), abs=len(rows))
    assert counted(mixing.mix_counts(docs)) == Counter(map(tuple, found))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    assert total == sum(map(sum, taken.values()))
    assert mixing.mix_counts(nothing).isEmpty() and mixing.mix_documents(nothing).isEmpty()


def test_mix_takes_all_passes_of_a_target_just_below_them(spark):
    made = [(i, "word", "a") for i in range(10)] + [(i, "word", "b") for i in range(10, 13)]
    found = mixing.mix_counts(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in found:
        taken[r.source_size] += r.taken
    assert taken == {10: 14, 3: 6}


def test_pipeline_mixes_entire_documents(spark):
    made = [(i, " ".join(f"w{i}" for _ in range(5 + i % 7)), "abc"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= set(made)
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    sizes = Counter()
    for _, text, source in made:
        sizes[source] += len(text.split())
    targets = mixing.share_targets([sizes[s] for s in "abc"], list(mixing.WEIGHTS), mixing.VOLUME * sum(sizes.values()))
    assert all(abs(words[s] - target) <= 6 for s, target in zip("abc", targets))


def test_licences_are_found_by_entire_text(spark, nothing):
    known = licences.known_licences(spark)
    texts = {r.licence: r.text for r in known.collect()}
    mit = texts["MIT"].replace("<year> <copyright holders>", "2021 Some Person").upper()
    made = [
        (1, mit, "MIT"),
        (2, mit.split("\n", 2)[2].replace("\n", "\r\n   * "), "MIT"),
        (3, texts["ISC"].replace("notice", "notice,"), "ISC"),
        (4, texts["MIT"] + " and more", None),
        (5, texts["BSD-2-Clause"], "BSD-2-Clause"),
        (6, "Released under the MIT License.", None),
        (7, None, None),
        (8, "", None),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string, licence string")
    found = licences.scan_licences(docs, known).collect()
    assert {r.doc_id: r.licence for r in found} == {i: name for i, _, name in made} and len(found) == len(made)
    assert licences.scan_licences(nothing, known).isEmpty()


def test_licences_are_found_under_any_heading_and_holder(spark):
    known = licences.known_licences(spark)
    texts = {r.licence: r.text for r in known.collect()}
    terms = texts["MIT"].split("\n\n", 2)[2]
    # Made-up holders.
    headings = [
        "The MIT License (MIT)\n\nCopyright (c) 2021 Some Person\n\n",
        "The MIT License\n===============\n\nCopyright Some Foundation and other contributors\n\n",
        "MIT License\nCopyright The Example Authors\n",
        "Copyright Some Person\n    and Another Person\nAll rights reserved.\n\n",
        "Copyright 2020 Some Person\nCopyright Example Ltd, https://example.org/\n\n",
        "",
    ]
    made = [(i, heading + terms, "MIT") for i, heading in enumerate(headings)]
    made += [(100, "Copyright notices must be kept.\n\n" + terms, None), (101, "Copyright holders agree.\n" + terms, None)]
    # Line breaks anywhere in the terms, so that lines begin with any word. Titles and notices keep their lines.
    for name, text in texts.items():
        paragraphs = re.split(r"\n\s*\n", text)
        for width in range(20, 90, 3):
            fixed = [i < 2 or re.search(r"(?i)copyright\s+\W", p) for i, p in enumerate(paragraphs)]
            wrapped = [p if keep else textwrap.fill(p, width, break_long_words=False) for keep, p in zip(fixed, paragraphs)]
            made.append((len(made) + 1000, "\n\n".join(wrapped), name))
    docs = spark.createDataFrame(made, "doc_id long, text string, licence string")
    found = {r.doc_id: r.licence for r in licences.scan_licences(docs, known).collect()}
    assert [(i, name, found[i]) for i, _, name in made if found[i] != name] == []


def test_long_licences_are_found_in_their_usual_forms(spark):
    known = licences.known_licences(spark)
    texts = {r.licence: r.text for r in known.collect()}
    names = "Apache-2.0 Artistic-1.0-Perl CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
    moved = re.sub(r"51 Franklin Street, Fifth Floor,\s+Boston, MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", texts["GPL-2.0"])
    made = [(name, texts.get(name), name) for name in names] + [
        ("terms only", texts["Apache-2.0"].split("END OF TERMS")[0], "Apache-2.0"),
        ("filled in", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Example Ltd"), "Apache-2.0"),
        ("old address", moved, "GPL-2.0"),
        ("old links", texts["GPL-3.0"].replace("https:", "http:"), "GPL-3.0"),
        ("heading", texts["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE\n", "# GNU GENERAL PUBLIC LICENSE\n\n", 1), "GPL-3.0"),
        ("half", texts["GPL-3.0"][:20_000], None),
    ]
    assert moved != texts["GPL-2.0"]
    found = licences.scan_licences(spark.createDataFrame(made, "doc_id string, text string, licence string"), known)
    assert {r.doc_id: r.licence for r in found.collect()} == {i: name for i, _, name in made}


def test_archives_return_what_was_written(spark, tmp_path):
    long, longer = "<p>" + "x" * 200, "é" * 3_000_000
    made = [
        (5, "http://a/5", long), (2, "http://a/2 b\r\nX: y", long), (2, "http://a/2", long), (9, None, long), (3, "u", longer),
        (4, "u", ""), (6, "u", None), (7, "u", "short"), (8, "u", "short"), (10, "u", "a\r\n\r\nb\x00"), (None, "u", "no id"),
    ]
    pages = spark.createDataFrame([(*row, "clash") for row in made], "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archive")
    manifest = warc.write_archives(pages, folder, most_bytes=400)
    files = {r.file: r.bytes for r in manifest.collect()}
    assert len(files) > 1 and {f for f in os.listdir(folder) if f.endswith(".gz")} == set(files)
    found = warc.read_archives(manifest, folder).collect()
    payloads = Counter((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in made)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == payloads
    assert Counter((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == Counter([(2, 2), (5, 2), (9, 2)])
    assert all(r.html == dict((i, h or "") for i, _, h in made)[r.page_id] for r in found if r.record_type == "response")
    again = str(tmp_path / "again")
    warc.write_archives(pages, again, most_bytes=400)
    assert all(open(f"{folder}/{f}", "rb").read() == open(f"{again}/{f}", "rb").read() for f in files)
    nothing = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(nothing, str(tmp_path / "none")).isEmpty()


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", 40)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 64))
    vectors = np.concatenate([c + draw.normal(size=(12, 64)) * draw.uniform(0.05, 0.5) for c in centres]).astype(np.float32)
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    made += [(1000 + i, vectors[0].tolist()) for i in range(5)] + [(3000, (vectors[0] * 7).tolist()), (3000, vectors[40].tolist())]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63]
    made += [(2000 + i, v) for i, v in enumerate(odd)] + [(4000, [1.0, 2.0]), (4001, [2.0, 4.1])]
    valid = [k for k, (i, v) in enumerate(made) if not 2000 <= i < 3000]
    unit = {k: np.array(made[k][1]) / np.linalg.norm(made[k][1]) for k in valid}
    links = [(a, b) for a in valid for b in valid if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    counts, roots = Counter(a for a, _ in links), roots_of(range(len(made)), links)
    smallest = {}
    for k, (i, _) in enumerate(made):
        smallest[roots[k]] = min(i, smallest.get(roots[k], i))
    expected = Counter((i, counts[k], smallest[roots[k]], i == smallest[roots[k]]) for k, (i, _) in enumerate(made))
    frame = spark.createDataFrame([(i, v, 1, "clash") for i, v in made], "vec_id long, embedding array<float>, label int, node string")
    assert counted(embedding_links.link_vectors(frame)) == expected and len(links) > 500
    assert embedding_links.link_vectors(frame.limit(0)).isEmpty()


def test_dense_vector_groups_are_counted_without_listing_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", 500)
    listed = []
    monkeypatch.setattr(embedding_links, "connected_components", lambda links: listed.append(links.count()) or connected_components(links))
    draw = np.random.default_rng(3)
    near = draw.normal(size=64) + draw.normal(size=(1200, 64)) * 0.01
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "vec_id long, embedding array<double>")
    assert counted(embedding_links.link_vectors(frame)) == Counter((i, 1199, 0, i == 0) for i in range(1200))
    assert listed[0] < 60_000


def test_different_vectors_with_equal_hashes_are_not_linked(spark):
    made = [(1, [1.0, 0.5]), (2, [-2.0, 2.9667592321979246e-286])]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    assert frame.selectExpr("xxhash64(embedding)").distinct().count() == 1
    assert counted(embedding_links.link_vectors(frame)) == Counter([(1, 0, 1, True), (2, 0, 2, True)])


def test_newer_characters_split_words_as_in_the_library():
    from tokenizers import Tokenizer

    vocabulary = bpe.vocabulary_file(bpe.VOCABULARY, tokenizer_dir())
    library, own = Tokenizer.from_str(vocabulary.decode()), bpe.codec(vocabulary)
    newer = [chr(i) for i in [0x558, 0x88F, 0xA7F1, 0x10940, 0x11DE0, 0x12550, 0x187F8, 0x323B0, 0x3FC3F]]
    for text in [f"{a}{c}{b}" for c in newer for a in ("a", "1", "!", " ", "é") for b in ("a", "1", "!", " x", "")]:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_near_pairs_do_not_depend_on_how_many_blocks_agree(spark):
    draw = np.random.default_rng(4)
    made = {int(v) for v in draw.integers(-(2**62), 2**62, 40)}
    made |= {v ^ int(sum(1 << int(b) for b in draw.choice(63, draw.integers(1, 6), replace=False))) for v in list(made) for _ in range(5)}
    prints = spark.createDataFrame([(v,) for v in made], "print long")
    near = {(a, b) for a in made for b in made if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    for agree in (2, 3, 4):
        assert {tuple(r) for r in simhash.near_pairs(prints, agree=agree).collect()} == near
    assert [simhash.agreeing_blocks(n) for n in (1, 10**6, 10**8, 10**9, 10**11)] == [2, 2, 3, 4, 6]


def test_stages_keep_columns_of_any_name(spark, docs):
    names = "dropped_id repeated_id digest_of_text repeat_of_row kept_sha256 any all group_size keep_id print component_id node root".split()
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names]).drop("kept")
    for drop in (exact_dedup.drop_copies, simhash.keep_one_per_group):
        left = drop(wide)
        assert left.columns == wide.columns and counted(left.select(*docs.drop("kept").columns)) == counted(drop(docs.drop("kept")))
