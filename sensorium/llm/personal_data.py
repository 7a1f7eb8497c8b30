"""Personal data in texts: fixed patterns, and further mentions by a skip-chain random field."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import ROW, numbered, slices, stored

KINDS = ["email", "ip", "card", "phone"]
NONE = len(KINDS)

# Searched in words with an @ only.  A word part is taken as a whole, with or without a domain
# behind it, so that no character is tried twice.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?P<domain>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Other runs that may be a number of a person: digits with single signs between them.
NUMBER = re.compile(r"(?<![\w+])[(0-9](?:[()0-9]|[ .-](?=[(0-9]))*+")

# Digits at the end of two mentions that make them similar; more are not compared.
SHARED_DIGITS = 7
PHONE_DIGITS = 15
# Stands for all shapes in which the patterns find nothing.
OTHER = ""
MENTION = "start int, stop int, kind int, shape string, digits string"


def find_personal_data(docs: DataFrame, rounds: int = 5, least_belief: float = 0.9) -> DataFrame:
    """One row per document: ``row, doc_id, n_email, n_ip, n_card, n_phone, base, spans``.

    ``base`` lists the mentions that the fixed patterns find, as ``kind:start:end`` in code
    points, and the counts are theirs.  ``spans`` adds mentions that the patterns miss, such
    as a phone number without its country code: every number-like run is a node of a random
    field, with potentials for its shape, between neighbours, and between runs of one text
    that end in the same digits.  A run gets the kind that message passing believes in by
    at least ``least_belief``.  Only phones can be told without a similar mention that a pattern
    finds: a number without dots is no address, and one with a wrong check digit no card.  The potentials are the log odds of what the patterns find in
    all texts.  Null and empty texts have no mentions.  ``docs`` must read the same each
    time, as stored tables do; ``row`` is the number that ``numbered`` gives.
    """
    mentions = stored(find_mentions(docs))
    shapes, near, similar = learn_potentials(mentions)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, spans = [], [], []
            for found in batch.column("mentions").to_pylist():
                known = [m for m in found if m["kind"] != NONE]
                counts.append([sum(m["kind"] == k for m in known) for k in range(NONE)])
                base.append(_listed(known))
                if len(known) < len(found):
                    known = known + _believed(found, shapes, near, similar, rounds, least_belief)
                spans.append(_listed(known))
            columns = np.array(counts, np.int64).reshape(-1, NONE).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(c.copy()) for c in columns), pa.array(base, pa.string()), pa.array(spans, pa.string())],
                ["row", "doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"],
            )

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return mentions.mapInArrow(labelled, f"{ROW}, doc_id {kind}, {counts}, base string, spans string")


def find_mentions(docs: DataFrame) -> DataFrame:
    """``row, doc_id, mentions, agree, differ``: personal data and other number-like runs of each text.

    ``agree`` counts the later mentions that have the kind of an earlier one with the same
    digits at the end, and ``differ`` those that have another.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.int32()), ("shape", pa.string()), ("digits", pa.string())])
        for batch in slices(batches):
            mentions = [text_mentions(t.as_py() or "") for t in batch.column("text")]
            agree, differ = np.array([_agreement(m) for m in mentions], np.int64).reshape(-1, 2).T.copy()
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(mentions, pa.list_(item)), pa.array(agree), pa.array(differ)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "mentions", "agree", "differ"])

    texts = numbered(docs.select("doc_id", "text")).select("row", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(found, f"{ROW}, doc_id {kind}, mentions array<struct<{MENTION.replace(' ', ':').replace(',:', ',')}>>, agree long, differ long")


def text_mentions(text: str) -> list[dict]:
    """Mentions by start; those of no known kind overlap no other."""
    spans = [(*s, 0) for s in _emails(text)]
    spans += [(*m.span(), 1) for m in IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
    spans += [(*m.span(), 2) for m in CARD.finditer(text) if is_card(m[0])]
    if "+" in text:
        spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= PHONE_DIGITS]
    taken, nth, covered = sorted(spans), 0, 0
    for m in NUMBER.finditer(text):
        run = m[0].rstrip(" ().-")
        start, end = m.start(), m.start() + len(run)
        while nth < len(taken) and taken[nth][0] < end:
            covered, nth = max(covered, taken[nth][1]), nth + 1
        if covered <= start and len(_digits(run)) >= SHARED_DIGITS and not text[end : end + 1].isalnum():
            spans.append((start, end, NONE))
    return [
        {"start": a, "stop": b, "kind": k, "shape": _shape(text[a:b]), "digits": _digits(text[a:b])}
        for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def _agreement(mentions: list[dict]) -> tuple[int, int]:
    firsts, counts = {}, [0, 0]
    for m in mentions:
        if m["kind"] != NONE and len(m["digits"]) >= SHARED_DIGITS:
            first = firsts.setdefault(m["digits"][-SHARED_DIGITS:], m)
            if first["stop"] <= m["start"]:
                counts[first["kind"] != m["kind"]] += 1
    return counts[0], counts[1]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("@")
    while at >= 0:
        start = at
        while start and not text[start - 1].isspace():
            start -= 1
        end = at
        while end < len(text) and not text[end].isspace():
            end += 1
        yield from (m.span() for m in EMAIL.finditer(text, start, end) if m["domain"])
        at = text.find("@", end)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def is_card(text: str) -> bool:
    digits = _digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _shape(text: str) -> str:
    """The lengths of the digit groups; an address has none."""
    return "@" if "@" in text else "-".join(str(len(g)) for g in re.findall("[0-9]+", text)[:8])


def learn_potentials(mentions: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Log potentials for shapes, neighbours and similar runs, from counts over all texts.

    Each factor is fitted by itself, for which the counts suffice.  That of similar runs
    comes from the mentions that the patterns find, since a run that they miss says nothing
    about its kind.  Only shapes that the patterns give a kind come to the driver; the
    lengths of their groups bound their number.  All others are counted together.
    """
    each = mentions.select(F.explode("mentions").alias("m")).select("m.*")
    counted = each.groupBy("shape").agg(*[F.sum((F.col("kind") == k).cast("long")).alias(f"k{k}") for k in range(NONE + 1)])
    known = counted.where(" + ".join(f"k{k}" for k in range(NONE)) + " > 0")
    shapes = {r["shape"]: _log_odds(np.array(r[1:], float)) for r in known.toLocalIterator()}
    others = counted.where(" + ".join(f"k{k}" for k in range(NONE)) + " = 0").agg(F.sum(f"k{NONE}")).first()[0]
    shapes[OTHER] = _log_odds(np.array([0] * NONE + [others or 0], float))
    following = F.slice("mentions", F.lit(2), F.greatest(F.size("mentions") - 1, F.lit(0)))
    pairs = F.zip_with("mentions", following, lambda x, y: F.struct(x["kind"].alias("a"), y["kind"].alias("b")))
    near = np.ones((NONE + 1, NONE + 1))
    for a, b, n in mentions.select(F.inline(pairs)).where("b is not null").groupBy("a", "b").count().collect():
        near[[a, b], [b, a]] += n
    agree, differ = mentions.agg(F.sum("agree"), F.sum("differ")).first()
    similar = np.eye(NONE + 1) * np.log(((agree or 0) + 1) / ((differ or 0) + 1))
    return shapes, _association(near), similar


def _log_odds(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def _association(counts: np.ndarray) -> np.ndarray:
    """How much more often two kinds meet than their frequencies alone would have it."""
    return np.log(counts * counts.sum() / np.outer(counts.sum(1), counts.sum(0)))


def _believed(found, shapes, near, similar, rounds, least) -> list[dict]:
    """The mentions of no known kind that get one, by loopy belief propagation.

    Known kinds are fixed.  Similar runs are linked in a ring instead of all with all, so
    the work is linear in the text's mentions.
    """
    links = [(i, i + 1, near) for i in range(len(found) - 1)]
    alike = defaultdict(list)
    for i, m in enumerate(found):
        if len(m["digits"]) >= SHARED_DIGITS:
            alike[m["digits"][-SHARED_DIGITS:]].append(i)
    own = np.stack([shapes.get(m["shape"], shapes[OTHER]) for m in found])
    possible = np.zeros((len(found), NONE + 1), bool)
    for i, m in enumerate(found):
        possible[i, m["kind"]] = True
        if m["kind"] == NONE:
            possible[i, KINDS.index("phone")] = len(m["digits"]) <= PHONE_DIGITS
    for ring in alike.values():
        missed = [i for i in ring if found[i]["kind"] == NONE]
        if not missed or len(ring) == 1:
            continue
        links += [(i, j, similar) for i, j in pairwise(ring)]
        if len(missed) < len(ring):
            # Each run of no known kind also meets the first known one.
            known = next(i for i in ring if found[i]["kind"] != NONE)
            links += [(known, i, similar) for i in missed]
            possible[np.ix_(missed, sorted({found[i]["kind"] for i in ring}))] = True
        if any(found[i]["shape"] in shapes for i in ring):
            # The similar run tells more than a shape that the patterns do not know.
            own[[i for i in missed if found[i]["shape"] not in shapes]] = 0.0
    for i, m in enumerate(found):
        if m["kind"] != NONE:
            own[i] = 0.0
    own = np.where(possible, own, -50.0)
    if not links:
        belief = np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))
        return _labelled(found, belief, least)
    a, b = np.array([(i, j) for i, j, _ in links]).T
    source, target = np.concatenate((a, b)), np.concatenate((b, a))
    factor = np.stack([f for *_, f in links] + [f.T for *_, f in links])
    back = np.roll(np.arange(len(source)), len(a))
    sent = np.zeros((len(source), NONE + 1))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, sent)
        sent = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + factor, axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, sent)
    belief = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
    return _labelled(found, belief, least)


def _labelled(found: list[dict], belief: np.ndarray, least: float) -> list[dict]:
    kinds = belief.argmax(1)
    return [
        m | {"kind": int(kinds[i])}
        for i, m in enumerate(found)
        if m["kind"] == NONE and kinds[i] != NONE and belief[i, kinds[i]] >= least
    ]


def _listed(mentions: list[dict]) -> str:
    ordered = sorted(mentions, key=lambda m: (m["start"], m["kind"]))
    return ",".join(f"{KINDS[m['kind']]}:{m['start']}:{m['stop']}" for m in ordered)
