"""The corpus operators against plain single-process versions, round trips and held-out rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorium.llm import (
    byte_bpe,
    exact_copies,
    licenses,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    toxicity,
    web_archive,
    word_hashes,
)
from sensorium.llm.common import numbered
from sensorium.llm.components import connected_components
from sensorium.operators import materialize
from tests.llm import brute
from tests.llm.conftest import prose, store


def key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def same(found, expected) -> None:
    assert sorted(map(tuple, found), key=key) == sorted(map(tuple, expected), key=key)


# Mixing of sources


def test_mix_targets_and_taken_words(docs, rows):
    sizes, taken = mixing.mix_sources(docs, block_words=4096)
    words = {r["row"]: r["w"] for r in taken.groupBy("row").agg(F.sum("words").alias("w")).collect()}
    found = sizes.collect()
    same(
        [(r["doc_id"], r["source"], r["size"]) for r in found],
        [(d, s, len(brute.WORD.findall(t or ""))) for d, s, t in rows],
    )
    totals = Counter()
    for _, source, text in rows:
        totals[source] += len(brute.WORD.findall(text or ""))
    targets, got = brute.source_targets(totals), Counter()
    for r in found:
        assert r["source_size"] == totals[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert words.get(r["row"], 0) <= 2 * r["size"]
        got[r["source"]] += words.get(r["row"], 0)
    assert all(abs(got[s] - targets[s]) <= 1 for s in targets)


def test_mix_is_the_same_again_and_empty_tables_give_no_rows(docs, no_docs):
    first, again = (sorted(map(tuple, mixing.mix_sources(docs)[1].collect())) for _ in range(2))
    assert first == again
    assert all(table.count() == 0 for table in mixing.mix_sources(no_docs))


def test_schedule_spreads_each_source_evenly(spark):
    goals = spark.createDataFrame([(0, 600.0), (1, 300.0), (2, 100.0), (3, 0.0)], "nth int, target double")
    slots = sorted((r["slot"], r["nth"], r["turn"]) for r in mixing.schedule(goals, 1).collect())
    share = {0: 0.6, 1: 0.3, 2: 0.1}
    seen = Counter()
    for i, (_, nth, turn) in enumerate(slots, 1):
        assert turn == seen[nth]
        seen[nth] += 1
        assert all(abs(seen[n] - share[n] * i) < 8 for n in share)


# Near copies


def test_fingerprints_and_components(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = [brute.fingerprint(t) for _, _, t in rows]
    roots = brute.components(prints)
    least = defaultdict(lambda: None)
    for (doc, _, _), p in zip(rows, prints):
        if doc is not None and (least[roots[p]] is None or doc < least[roots[p]]):
            least[roots[p]] = doc
    same(
        [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found],
        [(d, f"{p:016x}", least[roots[p]]) for (d, _, _), p in zip(rows, prints)],
    )
    assert sum(r["kept"] for r in found) == len(set(roots.values()))


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE", 64)  # several tiles a bucket
    rng, prints = random.Random(radius), []
    for _ in range(60):
        at = rng.getrandbits(64) & ~(0xFFFF << 20)
        for _ in range(12):
            prints.append(at)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in set(prints)], "print long")
    roots = {r["node"] % 2**64: r["root"] for r in connected_components(simhash.near_links(table, radius)).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for p, root in brute.components(prints, radius).items():
        expected[root].add(p)
        groups[roots.get(p, p)].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges)
    assert found.count() == 3001 and found.where("root <> 0").count() == 0


# Exact copies


@pytest.mark.parametrize("block_bytes", [16, 8192])
def test_equal_texts_share_the_longest_original(docs, rows, block_bytes):
    if block_bytes == 16:
        docs = docs.where("doc_id is null or doc_id <> 9")
        rows = [r for r in rows if r[0] != 9]
    found = exact_copies.exact_copies(docs, block_bytes).collect()
    same(
        [(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found],
        brute.copy_groups([(d, t) for d, _, t in rows]),
    )
    bodies = {re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, _, t in rows}
    assert sum(r["kept"] for r in found) == len(bodies)


def test_names_tell_texts_apart_that_differ_in_one_block(spark):
    texts = ["a" * 64, "a" * 63 + "b", "b" + "a" * 63, "a" * 64, "a" * 80, "a" * 32 + "b" + "a" * 31]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "row long, body string, size int")
    names = {r["row"]: (r["size"], r["name"]) for r in exact_copies.text_names(table, 8).collect()}
    assert len(names) == 6 and len(set(names.values())) == 5 and names[0] == names[3]


# Quality rules


def test_quality_counts_and_verdicts(docs, rows):
    found = quality.quality_verdicts(docs, max_host_excess=1.0).collect()
    expected = []
    for doc, _, text in rows:
        counts = brute.quality_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc, *counts, failed, not failed))
    same([(r["doc_id"], *(r[c] for c in quality.COUNTS), r["base_failed"], r["kept"]) for r in found], expected)


def test_hosts_are_judged_by_shrunk_rates(spark):
    hosts = {"good": (400, 4), "bad": (400, 390), "small": (2, 2), "fair": (400, 40), None: (50, 5)}
    rows = [(h, i < bad) for h, (n, bad) in hosts.items() for i in range(n)]
    counted = spark.createDataFrame(rows, "host string, base_failed boolean")
    rates = {r["host"]: r["host_failures"] for r in quality.host_failure_rates(counted).collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.03
    assert rates["small"] < rates["bad"]
    alike = spark.createDataFrame([(h, i < 5) for h in "abcd" for i in range(50)], "host string, base_failed boolean")
    assert {round(r["host_failures"], 9) for r in quality.host_failure_rates(alike).collect()} == {0.1}


def test_good_documents_of_a_bad_host_go_with_it(spark, tmp_path):
    good, short = prose(1, 60), "too short"
    rows = [(i, "good", good + str(i)) for i in range(300)] + [(1000 + i, "good", short) for i in range(20)]
    rows += [(2000 + i, "bad", short if i % 4 else good) for i in range(80)] + [(3000, "small", short), (3001, "small", good)]
    found = quality.quality_verdicts(store(spark, rows, str(tmp_path / "hosts"))).where("not base_failed").collect()
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[d] == (d < 1000 or d == 3001) for d in kept) and not kept[2000]


# Byte-level BPE

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoding(ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(docs, rows, ranks, encoding):
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    same(
        [(r["doc_id"], hashlib.sha256(r["ids"]).hexdigest(), hashlib.sha256(r["text"]).hexdigest()) for r in found],
        [
            (d, hashlib.sha256(np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
            for d, _, t in rows
        ],
    )


def test_random_signs_split_like_the_pattern(ranks, encoding):
    rng = random.Random(5)
    signs = " \t\n\r   \x1c\x85'streemvld.,!1½٤é中\U0001f600́aZ"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += [" " * 500, "a" * 5000, "ab" * 3000, "'" * 300, "'s" * 300]
    pieces = byte_bpe.PieceIds(byte_bpe.parse_ranks(ranks))
    for text, ids in zip(texts, byte_bpe.encode_texts(iter(texts), pieces)):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text), repr(text)


# Web archives


def test_archives_come_back_in_capture_order(spark, tmp_path):
    long = "<p>" + "x" * 200 + "</p>"
    rows = [
        (5, "https://www.b.example/", long), (3, "https://a.example/x?y=1", long), (9, None, long), (4, "not a url", "short"),
        (6, "https://a.example/", "short"), (7, "https://a.example/", None), (8, "https://a.example/", ""),
        (10, "https://a.example/\r\nX: y", "é" * 60 + "\r\n\r\nWARC/1.1\r\n"), (11, "https://[odd", "y" * 300_000),
        (3, "https://a.example/again", long),
    ]
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], "page_id long, url string, html string, digest string, size string")
    pages = pages.withColumn("captured_at", F.timestamp_seconds("page_id"))
    web_archive.write_archives(pages, str(tmp_path / "archives"), records_per_file=2)
    found = web_archive.merge_index(web_archive.read_archives(spark, str(tmp_path / "archives"))).collect()
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page != 3
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    same([(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found], expected)
    headers = b"".join(gzip.open(f).read() for f in (tmp_path / "archives").glob("part-*.gz"))
    profile = f"WARC-Profile: {web_archive.SAME_PAYLOAD}\r\n".encode()
    assert headers.count(profile) == headers.count(b"WARC-Type: revisit\r\n") == sum(r[3] == "revisit" for r in expected)
    keys = [(r["url_key"] is not None, r["url_key"] or "", r["captured_at"]) for r in found]
    assert keys == sorted(keys)


def test_no_pages_give_an_empty_index(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    web_archive.write_archives(pages, str(tmp_path / "none"))
    assert web_archive.merge_index(web_archive.read_archives(spark, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_runs_of_any_number(runs):
    rng = random.Random(runs)
    parts = [sorted(((rng.randint(0, 50),), i) for _ in range(rng.randint(0, 40))) for i in range(runs)]
    assert [k for k, _ in web_archive.merge_runs(parts)] == sorted(k for part in parts for k, _ in part)


# Licences


def notice_shingles(text: str) -> list[str]:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]


def test_licences_are_found_whole_and_nearly_whole(spark, docs, tmp_path):
    rng, rows, expected = random.Random(3), [], set()
    for i, (name, notice) in enumerate(licenses.NOTICES):
        text = f"{prose(i, rng.randint(0, 90))} {notice.upper()} {prose(i + 50, 30)}"
        rows.append((i, "a", text))
        expected.add((i, name))
    other = len(rows)
    rows.append((other, "a", "Licensed under a different arrangement between the two parties. " + prose(9, 50)))
    found = licenses.scan_licenses(store(spark, rows, str(tmp_path / "licences"))).collect()
    assert expected <= {(r["doc_id"], r["license"]) for r in found}
    assert not [r for r in found if r["doc_id"] == other]
    for r in found:
        shingles = notice_shingles(rows[r["doc_id"]][2])
        known = [set(notice_shingles(n)) for name, n in licenses.NOTICES if name == r["license"]]
        assert max(len(k & set(shingles)) / len(k) for k in known if k) >= r["containment"] - 1e-9
        assert any(shingles[r["word"]] in k for k in known)
    assert licenses.scan_licenses(docs).count() == 0


def test_usual_wordings_give_the_licence_and_its_version(spark, tmp_path):
    header = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = [
        ("Licensed under the MIT License", {"MIT"}),
        ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}),
        (header.format("General", "2"), {"GPL-2.0"}),
        (header.format("Lesser General", "2.1"), {"LGPL-2.1"}),
        (header.format("Affero General", "3"), {"AGPL-3.0"}),
        ("Licensed under the Apache License, Version 2.0 (the License)", {"Apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1", set()),
        ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}),
        ("licensed under a Creative Commons Attribution 3.0 Unported License", {"CC-BY-3.0"}),
    ]
    rows = [(i, "a", f"{prose(i, 20)}. {t} {prose(i + 50, 20)}") for i, (t, _) in enumerate(texts)]
    found = licenses.scan_licenses(store(spark, rows, str(tmp_path / "wordings"))).collect()
    same([(r["doc_id"], r["license"]) for r in found], [(i, name) for i, (_, names) in enumerate(texts) for name in names])


# Lines


def expected_lines(rows) -> set[tuple]:
    """(doc_id, line) of each line that is not the first of its group, by comparing all pairs."""
    lines = [(d, n, frozenset(brute.WORD.findall(x))) for d, _, t in rows for n, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    root = list(range(len(lines)))
    for i, (_, _, words) in enumerate(lines):
        alike = {root[j] for j in range(i) if len(words & lines[j][2]) >= 0.8 * len(words | lines[j][2]) - 1e-9}
        if alike:
            root = [min(alike) if r in alike or r == i else r for r in root]
    return {(d, n) for i, (d, n, _) in enumerate(lines) if root[i] != i}


def check_lines(spark, rows, path) -> None:
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(1)
    table.write.parquet(path)
    docs = spark.read.parquet(path)
    ids = {r["row"]: r["doc_id"] for r in numbered(docs).collect()}
    found = line_dedup.repeated_lines(docs).collect()
    assert {(ids[r["row"]], r["line"]) for r in found} == expected_lines(rows)
    assert all((r["first_row"], r["first_line"]) < (r["row"], r["line"]) for r in found)


def test_lines_that_match_keep_their_first(spark, tmp_path):
    rng, rows = random.Random(8), []
    base = [prose(i, rng.randint(1, 14)).split() for i in range(30)]
    for doc in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = prose(rng.randint(0, 999), 1)
            lines.append("  ".join(words))
        rows.append((doc, "a", "\n".join(lines)))
    rows += [(100, "a", None), (101, "a", ""), (102, "a", "\n \n"), (103, "a", "menu home about\n" * 50)]
    check_lines(spark, rows, str(tmp_path / "lines"))


def test_a_large_group_of_near_copies_is_whole(spark, tmp_path):
    rng = random.Random(5)
    base = [f"word{i}" for i in range(40)]
    rows = []
    for doc in range(400):  # up to three words differ from the base, so some pairs match only through others
        words = list(base)
        for at in rng.sample(range(40), doc % 4):
            words[at] = f"new{rng.randint(0, 300)}"
        rows.append((doc, "a", " ".join(words)))
    rows += [(1000 + i, "a", " ".join(f"chain{j}" for j in range(2 * i, 2 * i + 20))) for i in range(30)]
    check_lines(spark, rows, str(tmp_path / "near"))


def test_rare_words_with_many_holders_lose_no_connection(spark, tmp_path):
    rng = random.Random(6)
    rows = [(doc, "a", f"one two three four five six seven eight own{doc % 700}") for doc in range(900)]
    for doc in range(1000, 1600):  # all share a word, and only those of the same ten belong together
        rows.append((doc, "a", " ".join(["shared", *(f"ten{doc // 10}of{i}" for i in range(9)), f"last{rng.randint(0, 3)}"])))
    check_lines(spark, rows, str(tmp_path / "crowds"))


def test_finding_repeated_lines_stores_little(spark, tmp_path):
    """The tables stored on the way stay well below the texts, however many rare words lines share."""
    rng = random.Random(7)
    rows = [(doc, "a", "\n".join(" ".join(f"word{rng.randrange(20000)}" for _ in range(60)) for _ in range(10))) for doc in range(300)]
    docs, folder = store(spark, rows, str(tmp_path / "texts")), Path(materialize.ensure_checkpoint_dir(spark).removeprefix("file:"))

    def size() -> int:
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    before = size()
    line_dedup.repeated_lines(docs).count()
    assert size() - before < 0.5 * sum(len(text) for _, _, text in rows)


def test_other_lines_stay_in_order(spark, tmp_path):
    texts = ["menu home\nfirst text\n\nlast line\n", "own words\nmenu home\n\nhome menu\nend", "menu home", None, ""]
    table = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    table.coalesce(1).write.parquet(str(tmp_path / "menus"))
    found = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "menus"))).collect()
    same([(r["doc_id"], r["text"]) for r in found], enumerate([texts[0], "own words\n\nend", "", None, ""]))
    assert {r["doc_id"]: [m["line"] for m in r["removed"]] for r in found} == {0: [], 1: [1, 3], 2: [0], 3: [], 4: []}


# Toxicity


def test_chain_tells_held_out_documents_apart(spark, tmp_path):
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        poor, toxic = i % 3 == 0, i % 6 == 0
        words = prose(i, rng.randint(30, 80)).split()
        words += ["junk" + rng.choice("abc")] * poor + ["vile" + rng.choice("abc")] * toxic
        rng.shuffle(words)
        rows.append((i, "a", " ".join(words)))
        labels.append((i, int(poor), int(toxic)))
    rows += [(None, "a", None), (1000, "a", ""), (1001, "a", "vilea")]
    docs = store(spark, rows, str(tmp_path / "toxic"))
    seen = spark.createDataFrame([x for x in labels if x[0] < 600], "doc_id long, poor int, toxic int")
    found = {r["doc_id"]: r for r in toxicity.classify(docs, seen, ["poor", "toxic"]).collect()}
    assert len(found) == len(rows)
    right = [(found[i]["toxic"] >= 0.5) == toxic for i, _, toxic in labels[600:]]
    assert np.mean(right) > 0.97


def test_without_labels_nothing_is_toxic(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.classify(docs, labels, ["toxic"])
    assert found.count() == docs.count() and found.where("toxic > 0.01").count() == 0


# Personal data; all names, numbers and addresses here are made up for the tests.

BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def base_spans(text: str) -> list[str]:
    found = []
    for nth, (kind, pattern) in enumerate(BASE.items()):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            if kind == "card":
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if not 12 <= len(digits) <= 19 or sum(d // 10 + d % 10 for d in doubled) % 10:
                    continue
            found.append((m.start(), nth, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def test_base_spans_equal_the_patterns(spark, docs, rows, tmp_path):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", ".", " ", "\n", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "+49 30 1234567", "+", "(0)", "-", "12", "é", "٤", "a", "0" * 5]
    mixed = [(i, "a", "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(1500)]
    for table, expected in ((docs, rows), (store(spark, mixed, str(tmp_path / "mixed")), mixed)):
        found = personal_data.find_personal_data(table).collect()
        same([(r["doc_id"], r["base"]) for r in found], [(d, ",".join(base_spans(t or ""))) for d, _, t in expected])
        for r in found:
            assert set(filter(None, r["base"].split(","))) <= set(filter(None, r["spans"].split(",")))


def test_later_mentions_of_a_number_get_its_kind(spark, tmp_path):
    rows = []
    for i in range(200):
        number = f"{30 + i % 7} {2_000_000 + 7919 * i}"
        rows.append((i, "a", f"{prose(i, 20)} call +49 {number} or write. {prose(i + 1, 15)} again 0{number} any time, order 20250101 today"))
    repeated = [(1000 + i, "a", f"+49 30 {3_000_000 + i} or +49 (30) {3_000_000 + i}") for i in range(50)]
    found = personal_data.find_personal_data(store(spark, rows + repeated, str(tmp_path / "phones"))).where("doc_id < 1000").collect()
    for r in found:
        text = rows[r["doc_id"]][2]
        spans = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in r["spans"].split(","))]
        number = f"{30 + r['doc_id'] % 7} {2_000_000 + 7919 * r['doc_id']}"
        assert spans == [f"+49 {number}", f"0{number}"]


def test_a_number_mentioned_once_is_told_by_its_shape(spark, tmp_path):
    # All numbers are made up for the test.
    known = [(i, "a", f"{prose(i, 9)} +1 202 555 {1000 + i} {prose(i, 9)}") for i in range(150)]
    dated = [(200 + i, "a", f"{prose(i, 9)} 2025-01-{10 + i % 20} {prose(i, 9)}") for i in range(150)]
    single = [(400, "a", "call 1 202 555 0123 today"), (401, "a", "call 1 202 555 0124 or 1 202 555 0124"), (402, "a", "part 1234 5678 9012 3456")]
    found = personal_data.find_personal_data(store(spark, known + dated + single, str(tmp_path / "single"))).where("doc_id >= 200").collect()
    expected = {400: "phone:5:19", 401: "phone:5:19,phone:23:37"}
    assert {r["doc_id"]: r["spans"] for r in found if r["spans"]} == expected


def test_empty_tables_give_empty_results(spark, no_docs, ranks):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (
        simhash.near_duplicates(no_docs), exact_copies.exact_copies(no_docs), quality.quality_verdicts(no_docs),
        byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks), licenses.scan_licenses(no_docs),
        line_dedup.repeated_lines(no_docs), toxicity.classify(no_docs, labels, ["toxic"]), personal_data.find_personal_data(no_docs),
    ):
        assert found.count() == 0


def test_equal_words_have_equal_hashes_wherever_they_stand():
    long = b"x" * (3 * word_hashes.STEP)
    text = b"\x0b one two\tone " + long + b" \x00 two\x00 two\n" + b"word " * word_hashes.STEP + long
    starts, hashes = word_hashes.hashed_words(text)
    words = text.split()
    assert [text[s : s + len(w)] for s, w in zip(starts, words, strict=True)] == words
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert all(len(x) == 0 for x in word_hashes.hashed_words(b""))
